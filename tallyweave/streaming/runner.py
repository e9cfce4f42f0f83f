"""Write a stream to a store with exactly-once semantics.

Spark replays a micro-batch with the same batch ID if it cannot confirm that the batch completed. The ID is
committed atomically with the batch's changes, so a replay either sees the ID and is skipped, or sees the
tables as they were before the batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.sources.store import STORE_DIR, Store
from tallyweave.sources.tables import SCHEMAS

STREAM_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads the input table ``source`` and writes each micro-batch to a store with ``apply``.

    ``result`` reads the current result from the store.
    """

    source: str
    apply: Callable[[Store, DataFrame], None]
    result: Callable[[Store], DataFrame]


def start_stream(
    spark: SparkSession,
    job: StreamJob,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job. Poll for new files every ``interval`` if set; otherwise process available files and stop."""
    store = Store(spark, output_dir)
    reader = spark.readStream.schema(SCHEMAS[job.source])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.parquet(input_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 if the checkpoint is lost. The query then gets a new ID, which the store rejects.
        with store.transaction(
            f"stream {spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY)}"
        ):
            if batch_id > store.progress.get("batch_no", -1):
                job.apply(store, batch_df)
                store.progress["batch_no"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/{STORE_DIR}/stream_checkpoint")
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    spark: SparkSession,
    job: StreamJob,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all unprocessed files and return the job's result."""
    start_stream(
        spark, job, input_dir, output_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return job.result(Store(spark, output_dir))
