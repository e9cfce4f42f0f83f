"""Sessionize each host's requests. A session (visit) ends when the inactivity gap exceeds a timeout.

With a window function or ``session_window``, a continuously active host would send all its lines to one task.
Instead, time is split into buckets as wide as the timeout, so a host's lines in one bucket share a session.
Lines are pre-aggregated to one row per host and bucket (48 a day by default), and only those rows are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_seconds, when, zeroifnull

from tallyweave.functions.days import time_bucket
from tallyweave.functions.log_fields import parse_request_path
from tallyweave.functions.text import first_field
from tallyweave.operators.access_log import parse_timestamped_lines, with_host_and_bytes
from tallyweave.operators.grouping import join_skewed_lookup, sum_by
from tallyweave.operators.histories import count_history_pairs
from tallyweave.sources.scratch import materialize

MAX_GAP_SECONDS = 1_800


def sessionize_by_host(log: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return ``(host, started_at, ended_at, n_lines, total)`` per session. Redelivered lines are deduplicated."""
    lines = (
        with_host_and_bytes(parse_timestamped_lines(log))
        .select("line_id", "host", "requested_at", "bytes")
        .distinct()
    )
    return join_visits(build_partial_sessions(lines, max_gap), max_gap)


def build_partial_sessions(
    lines: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate lines into one partial session per host and time bucket."""
    aggregates = count("*").alias("n_lines"), zeroifnull(F.sum("bytes")).alias("total")
    return _aggregate_time_buckets(
        lines.withColumn("slot", time_bucket("requested_at", max_gap)), *aggregates
    ).drop("slot")


def join_visits(visits: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge each host's sessions that overlap or are at most ``max_gap`` seconds apart. The columns are unchanged."""
    by_session = _with_session_start(visits, max_gap).groupBy(
        "host", col("visit_start").alias("started_at")
    )
    return by_session.agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("total").alias("total"),
    )


def sessionize_page_views(log: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return ``(line_id, host, requested_at, page, started_at)``: page views with their session's start time."""
    pages = parse_timestamped_lines(log).select(
        "line_id",
        first_field("line").alias("host"),
        "requested_at",
        parse_request_path("line").alias("page"),
    )
    views = materialize(pages.filter(col("page").startswith("/")).distinct())
    views = views.withColumn("slot", time_bucket("requested_at", max_gap))
    session_starts = _with_session_start(
        _aggregate_time_buckets(views), max_gap
    ).selectExpr("host", "slot", "visit_start as started_at")
    return join_skewed_lookup(views, session_starts, ["host", "slot"]).drop("slot")


def count_page_pairs(views: DataFrame) -> DataFrame:
    """Return ``(u, v, n)``: within-session page pair counts, summed over all sessions."""
    return count_history_pairs(
        views,
        history=["host", "started_at"],
        order=["requested_at", "line_id"],
        item="page",
    )


def count_entries_and_exits(views: DataFrame) -> DataFrame:
    """Return ``(page, n_entries, n_exits, n_bounces)`` per page. A bounce is a session with a single page view."""
    sessions = views.groupBy("host", "started_at").agg(
        expr("min_by(page, struct(requested_at, line_id)) as first_page"),
        expr("max_by(page, struct(requested_at, line_id)) as last_page"),
        expr("int(count(*) = 1) as bounced"),
    )
    unpivot_expr = "stack(2, first_page, 1, 0, bounced, last_page, 0, 1, 0) as (page, n_entries, n_exits, n_bounces)"
    return sum_by(
        sessions.selectExpr(unpivot_expr),
        ["page"],
        ["n_entries", "n_exits", "n_bounces"],
    )


def _aggregate_time_buckets(lines: DataFrame, *aggregates: Column) -> DataFrame:
    time_bounds = F.min("requested_at").alias("started_at"), F.max(
        "requested_at"
    ).alias("ended_at")
    return lines.groupBy("host", "slot").agg(*time_bounds, *aggregates)


def _with_session_start(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Add ``visit_start``, the start time of the session containing each ``[started_at, ended_at]`` interval."""
    host_window = Window.partitionBy("host").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_seconds("started_at") - unix_seconds(max_previous_end)
    with_boundaries = intervals.withColumn(
        "visit_start", when(gap.isNull() | (gap > max_gap), col("started_at"))
    )
    return with_boundaries.withColumn(
        "visit_start", F.max("visit_start").over(host_window)
    )
