"""Deduplicate log lines across loads, regardless of how often or how late they are redelivered.

Redelivery delay is unbounded, so a watermark cannot be used, and keeping state for every line on the executors
would grow without limit. A redelivered line is an exact duplicate, including ``received_at``. The ids are
therefore stored in a table partitioned by that day, and each load reads only the partitions for its own days.
"""

from pyspark.sql import DataFrame

from tallyweave.functions.days import utc_day
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Store, Table, collect_distinct_values

SEEN_LINES = Table(
    "seen_lines", "line_id bigint, received_day date", day_column="received_day"
)


def deduplicate_deliveries(
    store: Store, log: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Return one row of ``parsed`` per previously unseen ``line_id`` and record those ids in the store.

    ``parsed`` holds the data the job needs from ``log``, including ``line_id`` and ``received_at``. Only that data
    is shuffled.
    """
    received_day = utc_day("received_at")
    days = collect_distinct_values(log, received_day)
    deduplicated = parsed.withColumn("received_day", received_day).dropDuplicates(
        ["line_id"]
    )
    new_rows = materialize(
        deduplicated.join(store.read(SEEN_LINES, days), "line_id", "left_anti")
    )
    store.merge(SEEN_LINES, new_rows, days)
    return new_rows
