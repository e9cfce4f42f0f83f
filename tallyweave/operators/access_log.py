"""Parse web server access logs and separate out malformed lines.

There are two parsing modes. Lenient parsing extracts only the host and response size from the first and
last fields, and works for any log format that ends in a number. Strict parsing extracts a fully typed request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    isnull,
    lit,
    nullif,
    substr,
    substring_index,
    when,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.log_fields import (
    SIGNED_INTEGER_PATTERN,
    parse_request_time,
    parse_strict_int,
)
from tallyweave.functions.text import fields, first_field, last_field
from tallyweave.operators.grouping import count_by


def with_host_and_bytes(log: DataFrame, *, line: str = "line") -> DataFrame:
    """Add ``host`` (the first field) and ``bytes`` (the last field, or null if it is not a 32-bit integer)."""
    return log.withColumns(
        {
            "host": first_field(line),
            "bytes": evaluate_once(parse_strict_int(last_field(line))),
        }
    )


def parse_access_log(log: DataFrame, *, line: str = "line") -> DataFrame:
    """Return the lines that end in a valid size, with ``host`` and ``bytes`` added."""
    return with_host_and_bytes(log, line=line).filter("bytes is not null")


def rejected_log_lines(log: DataFrame, *, line: str = "line") -> DataFrame:
    """Return the rows rejected by ``parse_access_log``, with their last field, if any, added as ``raw``."""
    rejected = log.filter(parse_strict_int(last_field(line)).isNull())
    return rejected.withColumn("raw", nullif(last_field(line), lit("")))


def rejection_reasons(log: DataFrame) -> DataFrame:
    """Count ``parse_access_log`` rejections as ``(site, reason, n, share)``, with shares of each site's total lines.

    A site that logs the referrer and user agent after the size has all its lines rejected and is reported here.
    """
    raw_size = last_field("line")
    reason = (
        when(parse_strict_int(raw_size).isNotNull(), None)
        .when(raw_size.isNull() | (raw_size == ""), "blank line")
        .when(raw_size == "-", "no body")
        .when(raw_size.rlike(SIGNED_INTEGER_PATTERN), "size beyond 32 bits")
        .when(F.size(fields("line")) > 10, "more than ten fields")
        .otherwise("not a whole number")
    )
    reason_counts = count_by(log, ["site", reason.alias("reason")])
    return reason_counts.selectExpr(
        "*", "n / sum(n) over (partition by site) as share"
    ).filter("reason is not null")


def parse_timestamped_lines(log: DataFrame) -> DataFrame:
    """Return the lines that have a valid timestamp, parsed into ``requested_at``."""
    return log.withColumn(
        "requested_at", evaluate_once(parse_request_time("line"))
    ).filter("requested_at is not null")


def parse_requests(log: DataFrame) -> DataFrame:
    """Add typed request columns and ``fault``, which holds the parse error or is null for valid lines."""
    method, target, protocol, status, size = (
        get("fields", index) for index in range(5, 10)
    )
    parse_error = (
        when(size.isNull(), "fewer than ten fields")
        .when(isnull("requested_at"), "no real time")
        .when(
            ~(method.startswith('"') & protocol.endswith('"')),
            "request is not three quoted fields",
        )
        .when(isnull("status"), "status is not three digits")
    )
    typed_cols = {
        "host": get("fields", 0),
        "requested_at": parse_request_time("line"),
        "http_method": substr(method, lit(2)),
        "path": substring_index(target, "?", 1),
        "status": when(status.rlike(r"\A[0-9]{3}\z"), status.try_cast("int")),
        "size_bytes": when(size.rlike(r"\A[0-9]{1,18}\z"), size.try_cast("bigint")),
    }
    return (
        log.withColumn("fields", fields("line"))
        .withColumns(typed_cols)
        .withColumn("fault", parse_error)
        .drop("fields")
    )
