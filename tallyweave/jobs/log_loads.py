"""Incremental loads of web server logs. A batch may contain any lines, including duplicate and out-of-order ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tallyweave.functions.days import utc_day
from tallyweave.jobs.deliveries import deduplicate_deliveries
from tallyweave.operators.access_log import (
    parse_access_log,
    parse_requests,
    parse_timestamped_lines,
)
from tallyweave.operators.grouping import sum_by
from tallyweave.operators.hosts import aggregate_size_states
from tallyweave.sources.store import Store, Table, collect_distinct_values

REQUESTS = Table(
    "requests",
    "line_id bigint, site string, host string, requested_at timestamp, http_method string, path string, "
    "status int, size_bytes bigint, request_day date",
    day_column="request_day",
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "line_id bigint, site string, received_at timestamp, line string, fault string",
)
REJECTED_LINES = Table("rejected_lines", "line_id bigint, line string, raw string")
HOST_DAY_STATES = Table(
    "host_day_states",
    "host string, request_day date, total bigint, n bigint",
    day_column="request_day",
    combine=partial(sum_by, keys=["host", "request_day"], values=["total", "n"]),
)


def load_requests(store: Store, log: DataFrame) -> None:
    """Append valid requests to a typed table partitioned by day, and invalid lines to a quarantine table."""
    parsed = parse_requests(log).withColumn(
        "line", when(isnotnull("fault"), col("line"))
    )
    with store.transaction("the request load"):
        new_rows = deduplicate_deliveries(store, log, parsed)
        store.append(
            REQUESTS,
            new_rows.filter("fault is null").withColumn(
                "request_day", utc_day("requested_at")
            ),
        )
        store.append(QUARANTINED_LINES, new_rows.filter("fault is not null"))


def load_host_day_states(store: Store, log: DataFrame) -> None:
    """Merge response sizes into the sum and count per host and request day, including arbitrarily late data."""
    responses = parse_timestamped_lines(parse_access_log(log)).select(
        "line_id",
        "received_at",
        "host",
        "bytes",
        utc_day("requested_at").alias("request_day"),
    )
    with store.transaction("the host and day load"):
        new_rows = deduplicate_deliveries(store, log, responses)
        store.merge(
            HOST_DAY_STATES,
            aggregate_size_states(new_rows, ["request_day"]),
            collect_distinct_values(new_rows, "request_day"),
        )
