"""A sparse matrix cached in row blocks, for iterative jobs that supply new row and column values each iteration.

A join would replicate a column's value to each of its entries and shuffle them all. Instead, the value is sent once
to each block that contains the column, and each task processes one block at a time with NumPy.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, pmod, xxhash64

from tallyweave.sources.shipping import ship_library

ENTRIES_PER_BLOCK = 3_000_000
# Blocks are hash partitioned. Extra partitions make it less likely that two blocks share a task.
TASKS_PER_BLOCK = 3


def num_blocks_for(n_entries: int) -> int:
    """Return the number of blocks needed for ``n_entries``. Block count grows with the data; block size does not."""
    return max(math.ceil(n_entries / ENTRIES_PER_BLOCK), 1)


def block_id(key: str, n_blocks: int) -> Column:
    """Hash the ``key`` column to a block ID."""
    return pmod(xxhash64(key), lit(n_blocks))


def repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition rows by their ``block`` column."""
    ship_library(rows.sparkSession)
    return rows.repartition(TASKS_PER_BLOCK * n_blocks, "block")


@contextmanager
def cached_blocks(rows: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Cache rows partitioned by ``block``, so that repeated joins and cogroups do not reshuffle them."""
    cached = (
        repartition_by_block(rows, n_blocks).sortWithinPartitions("block").persist()
    )
    try:
        # Spark only recognises a cached DataFrame's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def encode(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``keys``, returning the distinct values and each key's index into them."""
    distinct = pc.unique(keys)
    return distinct, pc.index_in(keys, distinct).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, width: int) -> pa.Array:
    """Reshape flat values into an Arrow list array with ``width`` elements per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


@dataclass(frozen=True)
class Block:
    """A matrix block in coordinate (COO) format: ``values[i]`` is at ``rows[row_at[i]]``, ``columns[column_at[i]]``.

    The two tables hold the ``row`` and ``column`` keys along with the data supplied for each, or nulls if missing.
    """

    number: int
    rows: pa.Table
    columns: pa.Table
    row_at: np.ndarray
    column_at: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row_at, entry_values, len(self.rows))

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column_at, entry_values, len(self.columns))


@dataclass(frozen=True)
class BlockMatrix:
    """A sparse matrix cached as one DataFrame row per block. All entries of a matrix row are in the same block."""

    packed: DataFrame
    n_blocks: int

    def routes(self) -> DataFrame:
        """Return the routing table ``(column, blocks, n_rows)``: each column's blocks and total entry count."""
        block_counts = self.packed.selectExpr(
            "block", "inline(arrays_zip(columns, heights)) as (column, n)"
        )
        return block_counts.groupBy("column").agg(
            collect_list("block").alias("blocks"), F.sum("n").alias("n_rows")
        )

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        row_data: DataFrame,
        column_data: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block, with row data ``(row, ...)`` and column data ``(column, blocks, ...)``."""
        row_fields = row_data.columns
        column_fields = column_data.drop("blocks").columns

        def process_block(packed: pa.Table, messages: pa.Table) -> pa.Table:
            row_idx, col_idx = (
                np.frombuffer(packed[name][0].as_buffer(), np.int32)
                for name in ("row_at", "column_at")
            )
            rows = _align_to_keys(
                messages.select(row_fields).filter(messages["is_row"]),
                "row",
                packed["rows"][0].values,
            )
            column_table = messages.select(column_fields).filter(
                pc.is_null(messages["is_row"])
            )
            columns = _align_to_keys(
                column_table, "column", packed["columns"][0].values
            )
            values = np.frombuffer(packed["values"][0].as_buffer())
            block_number = packed["block"][0].as_py()
            return func(
                Block(
                    block_number,
                    rows,
                    columns,
                    row_idx.astype(np.intp),
                    col_idx.astype(np.intp),
                    values,
                )
            )

        row_messages = row_data.withColumns(
            {"block": block_id("row", self.n_blocks), "is_row": lit(True)}
        )
        column_messages = column_data.withColumn("block", explode("blocks")).drop(
            "blocks"
        )
        all_messages = repartition_by_block(
            row_messages.unionByName(column_messages, allowMissingColumns=True),
            self.n_blocks,
        )
        return (
            self.packed.groupBy("block")
            .cogroup(all_messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@contextmanager
def block_matrix(entries: DataFrame, n_entries: int) -> Iterator[BlockMatrix]:
    """Cache ``(row, column, value)`` in blocks. Materialize ``entries`` first so that lost blocks can be rebuilt."""
    (_, row_type), (_, column_type), _ = entries.dtypes
    schema = (
        f"block bigint, rows array<{row_type}>, columns array<{column_type}>, heights array<bigint>, "
        "row_at binary, column_at binary, values binary"
    )
    n_blocks = num_blocks_for(n_entries)
    partitioned = repartition_by_block(
        entries.toDF("row", "column", "value").withColumn(
            "block", block_id("row", n_blocks)
        ),
        n_blocks,
    )
    with cached_blocks(
        partitioned.groupBy("block").applyInArrow(_pack_block, schema), n_blocks
    ) as packed:
        yield BlockMatrix(packed, n_blocks)


def _pack_block(entries: pa.Table) -> pa.Table:
    (rows, row_idx), (columns, col_idx) = encode(entries["row"]), encode(
        entries["column"]
    )
    order = np.argsort(row_idx)
    lists = {"rows": rows, "columns": columns, "heights": np.bincount(col_idx)}
    buffers = {
        "row_at": row_idx,
        "column_at": col_idx,
        "values": entries["value"].to_numpy().astype(float),
    }
    return pa.table(
        {"block": entries["block"][:1]}
        | {name: to_list_array(values, len(values)) for name, values in lists.items()}
        | {name: [values[order].tobytes()] for name, values in buffers.items()}
    )


def _align_to_keys(table: pa.Table, key: str, keys: pa.Array) -> pa.Table:
    return (
        table.drop_columns(key)
        .take(pc.index_in(keys, table[key].combine_chunks()))
        .append_column(key, keys)
    )
