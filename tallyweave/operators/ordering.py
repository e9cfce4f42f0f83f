"""Order-dependent operations on groups that are too large for a single task.

Each operation splits a group into *blocks* of consecutive rows, processes the blocks in parallel, and
combines at most one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyweave.operators.grouping import count_by, join_skewed_lookup
from tallyweave.sources.scratch import materialize, materialize_with_count

# Maximum number of values collected into one array.
CHUNK_SIZE = 10_000


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in ``values``.

    ``block`` must be non-decreasing along ``order``, and each block should be small enough for one task.
    ``keys`` must not be null.
    """
    df = df.withColumn("_block", block)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = df.groupBy(*keys, "_block").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    block_offset = struct(
        *(zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in values)
    )
    offsets = block_totals.select(*keys, "_block", block_offset.alias("_before"))

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    totals = {name: col("_before")[name] + col(name) for name in values}
    return (
        local_totals.join(offsets, [*keys, "_block"])
        .withColumns(totals)
        .drop("_block", "_before")
    )


def with_row_number(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order``. With no keys, the whole table is one group."""
    sorted_df = _range_partition_and_sort(df, [*keys, *order])
    numbered = with_running_totals(
        sorted_df, {name: lit(1)}, keys=keys, block=col("_range"), order=["_position"]
    )
    return numbered.drop("_range", "_position")


def collect_in_order(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> tuple[DataFrame, DataFrame | None]:
    """Collect each group's values, sorted by ``order`` with nulls first, into arrays of at most ``chunk_size``.

    Returns the groups that fit in one array as ``(*keys, items)``, and the rest as ``(*keys, chunk, items)``
    with increasing chunk numbers that may have gaps. The second DataFrame is None if every group fits.
    ``df`` is read several times, so materialize it first if it is expensive to compute.
    """
    group_sizes = count_by(df, keys)
    large_groups, n_large_groups = materialize_with_count(
        group_sizes.filter(col("n") > chunk_size).drop("n")
    )
    if not n_large_groups:
        return _collect_sorted(df, value_col, keys, order), None

    large_group_rows = _range_partition_and_sort(
        join_skewed_lookup(df, large_groups, keys, "left_semi"), [*keys, *order]
    )
    large_group_rows = large_group_rows.withColumn(
        "chunk", expr(f"_position div {chunk_size}")
    )
    chunks = materialize(
        _collect_sorted(large_group_rows, value_col, [*keys, "chunk"], ["_position"])
    )
    return (
        _collect_sorted(
            join_skewed_lookup(df, large_groups, keys, "left_anti"),
            value_col,
            keys,
            order,
        ),
        chunks,
    )


def concat_in_order(
    df: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``(*keys, line)`` with each group's values sorted by ``order`` and separated by spaces.

    Large groups are sorted and concatenated in parallel chunks; only the resulting strings are merged in one task.
    """
    collected, chunks = collect_in_order(
        df, value_col, keys=keys, order=order, chunk_size=chunk_size
    )
    line = array_join("items", " ").alias("line")
    if chunks is not None:
        collected = collected.unionByName(
            _collect_sorted(
                chunks.select(*keys, "chunk", line), "line", keys, ["chunk"]
            )
        )
    return collected.select(*keys, line)


def _collect_sorted(
    df: DataFrame, value_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    entry = struct(*dict.fromkeys([*order, value_col]))
    return df.groupBy(*keys).agg(
        sort_array(collect_list(entry))[value_col].alias("items")
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort by ``order``, adding ``_range`` and ``_position``, which both ascend in that order.

    Spark samples the data to pick range bounds, which keeps partitions balanced for any value distribution.
    Sampling also makes the bounds nondeterministic, so the result is materialized before downstream use.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))
