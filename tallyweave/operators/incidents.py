"""Incident detection: periods in which a site had a high server error rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    row_number,
    timestamp_seconds,
)

from tallyweave.functions.days import time_bucket
from tallyweave.operators.access_log import parse_requests
from tallyweave.operators.grouping import join_skewed_lookup, sum_by
from tallyweave.sources.scratch import materialize

TIME_BUCKET_SECONDS = 600
MIN_ERROR_PERCENT = 10


def detect_error_incidents(
    log: DataFrame,
    bucket_seconds: int = TIME_BUCKET_SECONDS,
    min_error_percent: int = MIN_ERROR_PERCENT,
) -> DataFrame:
    """Return ``(site, started_at, ended_at, n_lines, n_errors, n_hosts)`` per run of consecutive unhealthy buckets.

    A time bucket is unhealthy if at least ``min_error_percent`` of a site's lines in it have a 5xx status. Lines
    without a valid timestamp or a status are skipped, redelivered lines are deduplicated, and null sites form
    their own group. Only buckets are sorted, so a high-traffic site does not skew the window.
    """
    requests = parse_requests(log).filter(
        "requested_at is not null and status is not null"
    )
    failed_host = expr("if(status div 100 = 5, host, null) as failed_host")
    lines = requests.select(
        "line_id",
        "site",
        time_bucket("requested_at", bucket_seconds).alias("slot"),
        failed_host,
    )
    per_host = lines.distinct().groupBy("site", "slot", "failed_host")
    counts = materialize(
        per_host.agg(
            count("*").alias("n_lines"), count("failed_host").alias("n_errors")
        )
    )

    bucket_totals = sum_by(counts, ["site", "slot"], ["n_lines", "n_errors"])
    unhealthy_buckets = bucket_totals.filter(
        100 * col("n_errors") >= min_error_percent * col("n_lines")
    )
    run_id = col("slot") - row_number().over(Window.partitionBy("site").orderBy("slot"))
    incident_counts = join_skewed_lookup(
        counts,
        unhealthy_buckets.select("site", "slot", run_id.alias("run")),
        ["site", "slot"],
    )
    incidents = incident_counts.groupBy("site", "run").agg(
        timestamp_seconds(F.min("slot") * bucket_seconds).alias("started_at"),
        timestamp_seconds((F.max("slot") + 1) * bucket_seconds).alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_errors").alias("n_errors"),
        count_distinct("failed_host").alias("n_hosts"),
    )
    return incidents.drop("run")
