"""Compute per-host averages, hourly traffic, burst alerts and sessions from a stream of log lines.

Lines can arrive late or be duplicated. A watermark would drop late lines, and which ones it dropped would depend
on batch boundaries. Aggregates are therefore kept in state tables, which accept arbitrarily late data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window

from tallyweave.functions.days import utc_day, utc_hour
from tallyweave.functions.text import first_field
from tallyweave.jobs.deliveries import deduplicate_deliveries
from tallyweave.jobs.log_loads import REJECTED_LINES
from tallyweave.operators.access_log import (
    parse_access_log,
    rejected_log_lines,
    parse_timestamped_lines,
    with_host_and_bytes,
)
from tallyweave.operators.grouping import count_by, sum_by
from tallyweave.operators.hosts import aggregate_size_states, with_avg_bytes
from tallyweave.operators.visits import join_visits, build_partial_sessions
from tallyweave.sources.store import Store, Table, collect_distinct_values
from tallyweave.streaming.runner import StreamJob

LATENESS_THRESHOLD = "2 hours"
BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_MIN_LINES = 10

HOST_STATES = Table(
    "host_states",
    "host string, total bigint, n bigint",
    bucket_by=("host",),
    combine=partial(sum_by, keys=["host"], values=["total", "n"]),
)
HOURLY_STATES = Table(
    "hourly_states",
    "request_day date, site string, hour_start timestamp, total bigint, n bigint, n_late bigint",
    day_column="request_day",
    combine=partial(
        sum_by,
        keys=["request_day", "site", "hour_start"],
        values=["total", "n", "n_late"],
    ),
)
LATE_LINES = Table(
    "late_lines", "line_id bigint, site string, received_at timestamp, line string"
)
WINDOW_SCHEMA = "window_day date, host string, window_start timestamp, n bigint"
WINDOW_COUNTS = Table(
    "window_counts",
    WINDOW_SCHEMA,
    day_column="window_day",
    combine=partial(sum_by, keys=["window_day", "host", "window_start"]),
)
BURST_ALERTS = Table("burst_alerts", WINDOW_SCHEMA, day_column="window_day")
SESSIONS = Table(
    "sessions",
    "host string, started_at timestamp, ended_at timestamp, n_lines bigint, total bigint",
    bucket_by=("host",),
    combine=join_visits,
)


def update_host_states(store: Store, log: DataFrame) -> None:
    """Update the sum and count of response sizes per host, and quarantine lines without a size."""
    parsed = with_host_and_bytes(log).selectExpr(
        "line_id",
        "received_at",
        "host",
        "bytes",
        "if(bytes is null, line, null) as line",
    )
    deduplicated = deduplicate_deliveries(store, log, parsed)
    store.merge(
        HOST_STATES, aggregate_size_states(deduplicated.filter("bytes is not null"))
    )
    store.merge(
        REJECTED_LINES, rejected_log_lines(deduplicated.filter("bytes is null"))
    )


def update_hourly_traffic(store: Store, log: DataFrame) -> None:
    """Update sums and counts per site and request hour, and quarantine lines past the lateness threshold."""
    is_late = expr(f"received_at > requested_at + interval {LATENESS_THRESHOLD}")
    responses = (
        parse_timestamped_lines(parse_access_log(log))
        .withColumn("late", is_late)
        .drop("host")
    )
    deduplicated = deduplicate_deliveries(
        store, log, responses.withColumn("line", expr("if(late, line, null)"))
    )
    hourly = deduplicated.groupBy(
        utc_day("requested_at").alias("request_day"),
        "site",
        utc_hour("requested_at").alias("hour_start"),
    ).agg(
        expr("sum(if(late, 0, bytes)) as total"),
        expr("count_if(not late) as n"),
        expr("count_if(late) as n_late"),
    )
    store.merge(
        HOURLY_STATES,
        hourly,
        collect_distinct_values(deduplicated, utc_day("requested_at")),
    )
    store.merge(LATE_LINES, deduplicated.filter("late"))


def update_burst_alerts(store: Store, log: DataFrame) -> None:
    """Update line counts per host and sliding window, and write an alert for each that reaches the burst threshold."""
    requests = parse_timestamped_lines(log).select(
        "line_id", "received_at", first_field("line").alias("host"), "requested_at"
    )
    window_start = window("requested_at", BURST_WINDOW, BURST_SLIDE)["start"].alias(
        "window_start"
    )
    windowed = deduplicate_deliveries(store, log, requests).select("host", window_start)
    windowed = windowed.withColumn("window_day", utc_day("window_start"))
    days = collect_distinct_values(windowed, "window_day")
    store.merge(
        WINDOW_COUNTS, count_by(windowed, ["window_day", "host", "window_start"]), days
    )
    store.replace(
        BURST_ALERTS,
        store.read(WINDOW_COUNTS, days).filter(col("n") >= BURST_MIN_LINES),
        days,
    )


def update_sessions(store: Store, log: DataFrame) -> None:
    """Update each host's sessions. An arbitrarily late line can extend a stored session or merge two sessions."""
    lines = with_host_and_bytes(parse_timestamped_lines(log)).select(
        "line_id", "received_at", "host", "requested_at", "bytes"
    )
    store.merge(
        SESSIONS, build_partial_sessions(deduplicate_deliveries(store, log, lines))
    )


def _read_hourly_means(store: Store) -> DataFrame:
    return with_avg_bytes(store.read(HOURLY_STATES)).select(
        "site", "hour_start", "n", "n_late", "avg_bytes"
    )


HOST_MEAN_BYTES = StreamJob(
    "access_log",
    update_host_states,
    lambda store: with_avg_bytes(store.read(HOST_STATES)),
)
HOURLY_TRAFFIC = StreamJob("access_log", update_hourly_traffic, _read_hourly_means)
HOST_BURSTS = StreamJob(
    "access_log",
    update_burst_alerts,
    lambda store: store.read(BURST_ALERTS).drop("window_day"),
)
HOST_SESSIONS = StreamJob(
    "access_log", update_sessions, lambda store: store.read(SESSIONS)
)
