"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, for buckets of width ``seconds``."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def shift_day(iso_date: str, days: int) -> str:
    """Add ``days`` to an ISO date string."""
    return (date.fromisoformat(iso_date) + timedelta(days)).isoformat()
