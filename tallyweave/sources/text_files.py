"""Read and write directories of UTF-8 text files, one record per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, xxhash64

from tallyweave.sources.files import FileSystem
from tallyweave.sources.store import Store

LINE_SCHEMA = "line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob pattern or directory (recursively) into a ``line`` column, one row per line.

    LF, CRLF and CR are all line terminators. Compression is detected from the file extension. For a job's output
    directory, only the latest committed output is read.
    """
    committed_paths = (
        Store(spark, path).top_paths()
        if FileSystem(spark, path).is_folder(path)
        else []
    )
    return spark.read.schema(LINE_SCHEMA).text(
        committed_paths or path, recursiveFileLookup=True
    )


def read_batched_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(batch, line)`` rows, where ``batch`` is the path of the source file's parent directory."""
    file_path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    parent_dir = left(file_path, length(file_path) - length(file_name) - 1)
    return read_lines(spark, path).select(parent_dir.alias("batch"), "line")


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to a new directory. Nulls are written as empty lines."""
    lines_df.select("line").write.text(output_dir)


def write_batched_lines(
    lines_df: DataFrame, output_dir: str, batch_by: Sequence[Column | str]
) -> None:
    """Write the ``line`` column to a new directory, partitioned by a hash of ``batch_by``.

    Values are hashed because Spark's partition directory names conflate null with the empty string and fail on long
    values. Rebalancing writes one file per small batch and splits large batches, without a sampling pass.
    """
    batched_df = lines_df.select(xxhash64(*batch_by).alias("batch"), "line")
    batched_df.hint("rebalance", "batch").write.partitionBy("batch").text(output_dir)
