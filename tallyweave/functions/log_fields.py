"""Parse the fields of a Common Log Format line into typed values.

    192.0.2.1 - - [12/Feb/2024:08:27:55 -0500] "GET /index.html?q=1 HTTP/1.1" 200 16908

Every function returns null for a malformed value instead of raising, so one bad line cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    try_to_timestamp,
    when,
)

SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Matches fields 4 and 5, capturing the text between the brackets. Stricter than Spark's parser, which
# for example matches month names case-insensitively.
REQUEST_TIME_PATTERN = (
    r"\A *+(?:[^ ]++ ++){3}"
    r"\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" ++[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800))\](?: |\z)"
)
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ssxx"

# Matches field 7, capturing the path without the query string.
REQUEST_PATH_PATTERN = r"\A *+(?:[^ ]++ ++){6}([^ ?]*)"


def parse_strict_int(field: Column) -> Column:
    """Parse the field as a 32-bit integer. Unlike a plain cast, this rejects surrounding whitespace."""
    return when(field.rlike(SIGNED_INTEGER_PATTERN), field.try_cast("int"))


def parse_request_time(line: Column | str) -> Column:
    """Return the request timestamp, or null if it is missing or invalid."""
    timestamp_str = replace(regexp_extract(line, REQUEST_TIME_PATTERN, 1), lit(" "))
    # The parser would also reject an empty string, but at the cost of an exception per line.
    return try_to_timestamp(nullif(timestamp_str, lit("")), lit(REQUEST_TIME_FORMAT))


def parse_request_path(line: Column | str) -> Column:
    """Return the undecoded request path without its query string, or an empty string if the line is too short."""
    return regexp_extract(line, REQUEST_PATH_PATTERN, 1)
