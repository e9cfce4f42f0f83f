"""Time-based train/test splitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyweave.functions.days import SECONDS_PER_DAY, time_bucket


def split_latest_days(
    df: DataFrame, timestamp_col: str, days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, holding out the ``days`` UTC days that end on the date of the latest timestamp.

    The cutoff is computed eagerly so that both filters use a literal and can be pushed down to the scan.
    """
    (last_day,) = df.agg(time_bucket(F.max(timestamp_col), SECONDS_PER_DAY)).first()
    cutoff = timestamp_seconds(lit(((last_day or 0) + 1 - days) * SECONDS_PER_DAY))
    return df.filter(col(timestamp_col) < cutoff), df.filter(
        col(timestamp_col) >= cutoff
    )
