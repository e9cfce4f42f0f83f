"""Adapt a full table to the input format a job expects: text files, daily loads or a stream."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyweave.functions.days import SECONDS_PER_DAY, time_bucket, utc_day
from tallyweave.jobs.reports import run_report
from tallyweave.operators.grouping import get_parallelism
from tallyweave.sources.scratch import new_scratch_path
from tallyweave.sources.store import Store
from tallyweave.sources.tables import read_table, table_path
from tallyweave.sources.text_files import write_batched_lines, write_lines
from tallyweave.streaming.runner import StreamJob, run_available_now

NUM_LOADS = 3
NUM_STREAM_BATCHES = 3


def export_and_run_report(
    lines: DataFrame,
    job_name: str,
    output: str | None,
    partition_col: str | None = None,
    shards: int | None = None,
) -> Store:
    """Export lines as text files and run a report job on them.

    If ``partition_col`` is set, the export is partitioned by that column and the UTC day of ``received_at``.
    """
    spark = lines.sparkSession
    path = new_scratch_path(spark, "lines")
    if partition_col:
        write_batched_lines(lines, path, [partition_col, utc_day("received_at")])
    else:
        write_lines(lines, path)
    return run_report(
        spark,
        job_name,
        path,
        output or new_scratch_path(spark, "report"),
        shards or get_parallelism(lines),
    )


def split_into_daily_loads(
    df: DataFrame, max_loads: int = NUM_LOADS
) -> list[DataFrame]:
    """Split ``df`` by ``received_at`` into at most ``max_loads`` ranges of whole UTC days, oldest first."""
    day = time_bucket("received_at", SECONDS_PER_DAY)
    min_day, max_day = df.agg(F.min(day), F.max(day)).first()
    if min_day is None:
        return []
    days_per_load = math.ceil((max_day + 1 - min_day) / max_loads)
    start_days = range(min_day, max_day + 1 + days_per_load, days_per_load)
    bounds = [timestamp_seconds(lit(start * SECONDS_PER_DAY)) for start in start_days]
    received_at = col("received_at")
    return [
        df.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


def replay_table_as_stream(
    spark: SparkSession,
    tables: str,
    job: StreamJob,
    n_batches: int = NUM_STREAM_BATCHES,
    in_order: bool = False,
) -> DataFrame:
    """Replay the job's full input table through a new stream in micro-batches and return the result.

    The table is read in place if it has at least ``n_batches`` files, unless ``in_order`` requires ``received_at``
    order. Otherwise, date ranges are appended to a staging directory, oldest first, and the stream runs after each.
    """
    source_df = read_table(spark, tables, job.source)
    output = new_scratch_path(spark, "stream")
    if not in_order and (n_files := len(source_df.inputFiles())) >= n_batches:
        return run_available_now(
            spark, job, table_path(tables, job.source), output, n_files // n_batches
        )
    staging_path = new_scratch_path(spark, "arrivals")
    for batch_df in split_into_daily_loads(source_df, n_batches):
        batch_df.hint("rebalance").write.mode("append").parquet(staging_path)
        run_available_now(spark, job, staging_path, output)
    return job.result(Store(spark, output))
