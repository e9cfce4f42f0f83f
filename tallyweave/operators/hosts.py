"""Response size statistics per client host.

Means are stored as a sum ``total`` and a count ``n`` until the final step. These states merge exactly across
tasks, batches and days, which avoids averaging averages and allows map-side aggregation of high-traffic hosts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    try_divide,
    unix_date,
    zeroifnull,
)

from tallyweave.functions.days import utc_day
from tallyweave.operators.access_log import with_host_and_bytes
from tallyweave.operators.grouping import count_by, join_skewed_lookup
from tallyweave.operators.ordering import with_running_totals
from tallyweave.sources.scratch import materialize, materialize_with_metrics

# Sizes are 32-bit values. Blocks of 2^16 sizes bound both the rows per block and the blocks per host.
SIZE_BLOCK_BITS = 16


def aggregate_size_states(
    responses: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the sum and count of response sizes as ``(host, *group_cols, total, n)``."""
    return responses.groupBy("host", *group_cols).agg(
        F.sum("bytes").alias("total"), count("*").alias("n")
    )


def with_avg_bytes(states: DataFrame) -> DataFrame:
    """Add ``avg_bytes``, which is null when the count is zero."""
    return states.withColumn("avg_bytes", try_divide("total", "n"))


def avg_bytes_by_host(responses: DataFrame) -> DataFrame:
    """Return the mean response size per host as ``(host, avg_bytes)``."""
    return with_avg_bytes(aggregate_size_states(responses)).select("host", "avg_bytes")


def merge_avg_states(states: DataFrame) -> DataFrame:
    """Merge states with one row per batch and host into ``(host, total, n, n_batches, avg_bytes)``."""
    merged = states.groupBy("host").agg(
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
        count("*").alias("n_batches"),
    )
    return with_avg_bytes(merged)


def get_top_hosts(responses: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(place, host, total, n, avg_bytes, share)`` for the top ``k`` hosts by total response bytes."""
    states, metrics = materialize_with_metrics(
        aggregate_size_states(responses), all_bytes=F.sum("total")
    )
    order = [desc("total"), col("host")]
    return with_avg_bytes(states.orderBy(*order).limit(k)).select(
        row_number().over(Window.orderBy(*order)).cast("bigint").alias("place"),
        "*",
        try_divide("total", lit(metrics["all_bytes"])).alias("share"),
    )


def compute_size_profile(responses: DataFrame) -> DataFrame:
    """Compute each host's count, range, mean, standard deviation, exact median and exact 95th percentile.

    Percentiles are derived from cumulative counts over the host's distinct sizes, so no task ever holds all
    of a host's responses.
    """
    histogram = materialize(count_by(responses, ["host", "bytes"], "times"))
    states = histogram.groupBy("host").agg(
        expr("sum(times * bytes) as total"), F.sum("times").alias("n")
    )
    block = shiftright("bytes", SIZE_BLOCK_BITS)
    cumulative = with_running_totals(
        histogram,
        {"at_most": col("times")},
        keys=["host"],
        block=block,
        order=["bytes"],
    )
    profile = (
        join_skewed_lookup(cumulative, with_avg_bytes(states), ["host"])
        .groupBy("host", "n", "avg_bytes")
        .agg(
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
            expr("sum(times * pow(bytes - avg_bytes, 2)) as squared_deviations"),
            expr("min(bytes) filter (where 100 * at_most >= 50 * n) as p50_bytes"),
            expr("min(bytes) filter (where 100 * at_most >= 95 * n) as p95_bytes"),
        )
    )
    stddev = expr(
        "if(min_bytes = max_bytes, 0, sqrt(squared_deviations / n)) as stddev_bytes"
    )
    return profile.select(
        "host",
        "n",
        "min_bytes",
        "max_bytes",
        "avg_bytes",
        stddev,
        "p50_bytes",
        "p95_bytes",
    )


def find_oversized_responses(responses: DataFrame, factor: int = 10) -> DataFrame:
    """Return ``(line_id, host, bytes, avg_bytes)`` for responses above ``factor`` times their host's positive mean.

    The threshold uses integer arithmetic, so a size of exactly ``factor`` times the mean is not flagged.
    """
    threshold = expr(f"cast(total as decimal(20)) * {factor} div n")
    means = with_avg_bytes(
        aggregate_size_states(responses).filter("total > 0")
    ).withColumn("bound", threshold)
    flagged = join_skewed_lookup(
        responses.select("line_id", "host", "bytes"), means, ["host"]
    ).filter("bytes > bound")
    return flagged.select("line_id", "host", "bytes", "avg_bytes").distinct()


def compute_rolling_means(responses: DataFrame) -> DataFrame:
    """Return ``(host, request_day, n, avg_bytes, n_7d, avg_bytes_7d)`` from responses with a ``requested_at``.

    The 7-day window runs over daily aggregates, so even the busiest host has only one row per day.
    """
    daily_states = aggregate_size_states(
        responses.withColumn("request_day", utc_day("requested_at")), ["request_day"]
    )
    window_7d = (
        Window.partitionBy("host").orderBy(unix_date("request_day")).rangeBetween(-6, 0)
    )
    n_7d = F.sum("n").over(window_7d)
    total_7d = F.sum("total").over(window_7d)
    return (
        with_avg_bytes(daily_states)
        .withColumns({"n_7d": n_7d, "avg_bytes_7d": total_7d / n_7d})
        .drop("total")
    )


def compute_traffic_rollup(log: DataFrame) -> DataFrame:
    """Aggregate lines, rejected lines, exact distinct hosts and sizes per site and day, per site, per day and overall.

    ``grain`` identifies the aggregation level, distinguishing a subtotal from a null site. Lines are
    pre-aggregated by site, day and host before the cube expands them into its four grouping sets.
    """
    valid_host = expr("if(bytes is null, null, host) as host")
    per_host = (
        with_host_and_bytes(log)
        .groupBy("site", utc_day("received_at").alias("received_day"), valid_host)
        .agg(
            count("*").alias("n_lines"),
            count("bytes").alias("n"),
            F.sum("bytes").alias("total"),
        )
    )
    traffic_cube = per_host.cube("site", "received_day").agg(
        expr("array('site_day', 'site', 'day', 'all')[int(grouping_id())] as grain"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n"),
        count_distinct("host").alias("n_hosts"),
        zeroifnull(F.sum("total")).alias("total"),
    )
    return with_avg_bytes(traffic_cube).selectExpr(
        "grain",
        "site",
        "received_day",
        "n_lines",
        "n_lines - n as n_rejected",
        "n_hosts",
        "total",
        "avg_bytes",
    )
