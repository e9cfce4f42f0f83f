"""Utilities for operators that run NumPy or Arrow code in Python workers."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyweave.sources.shipping import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's code in Python workers.

    Sets a small Arrow batch size unless one is already configured. Several copies of a batch are held off-heap
    at once, so with long texts Spark's default would exhaust the executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks to bound a task's memory usage. Nulls become empty strings.

    Individual texts are never split, so a text larger than ``max_bytes`` gets its own chunk.
    """
    texts = texts.fill_null("")
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        length = int(min(max(rows_within_limit, 1), max_rows))
        yield texts.slice(start, length)
        start += length


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Lazily convert rows to Arrow record batches of at most ``max_rows`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, max_rows)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
