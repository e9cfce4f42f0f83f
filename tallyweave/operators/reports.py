"""Sort, shard and render a result as ``key<TAB>value`` lines.

Rows are sorted before they are rendered: as text, ``(A1:x)`` would come before ``(A:x)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, left, length, substring_index
from pyspark.sql.types import ArrayType, MapType

from tallyweave.functions.rendering import render_list, render_map, render_pair


@dataclass(frozen=True)
class ReportLayout:
    """The key and value columns of a report line.

    A two-column key is written in parentheses, delimited by ``separator``. Lines with the same
    ``shard_by`` values (by default the whole key) are written to the same file.
    """

    keys: tuple[str, ...]
    value: str
    separator: str = ", "
    shard_by: tuple[str, ...] = ()


def validate_shard_count(n_shards: int) -> None:
    if n_shards < 1:
        raise ValueError(f"the shard count must be at least 1, not {n_shards}")


def sort_by_key(df: DataFrame, keys: Sequence[str], n_shards: int) -> DataFrame:
    """Sort rows globally by ``keys`` into at most ``n_shards`` range partitions."""
    validate_shard_count(n_shards)
    return df.repartitionByRange(n_shards, *keys).sortWithinPartitions(*keys)


def shard_by_key(
    df: DataFrame, n_shards: int, *, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Hash-partition rows on ``by`` into ``n_shards`` partitions, each sorted by ``order``."""
    validate_shard_count(n_shards)
    return df.repartition(n_shards, *by).sortWithinPartitions(*order)


def format_report(result: DataFrame, layout: ReportLayout) -> DataFrame:
    """Add ``key`` and ``value`` as strings. The input value may be a number, a map or an array."""
    key = (
        render_pair(*layout.keys, layout.separator)
        if len(layout.keys) == 2
        else col(*layout.keys)
    )
    match result.schema[layout.value].dataType:
        case MapType():
            value = render_map(layout.value)
        case ArrayType():
            value = render_list(layout.value)
        case _:
            value = col(layout.value).cast("string")
    return result.withColumns({"key": key, "value": value})


def with_report_line(result: DataFrame, layout: ReportLayout) -> DataFrame:
    """Add ``line``, the row formatted as ``key<TAB>value``."""
    return (
        format_report(result, layout)
        .withColumn("line", concat_ws("\t", "key", "value"))
        .drop("key", "value")
    )


def parse_number_report(
    lines: DataFrame, layout: ReportLayout, value_type: str
) -> DataFrame:
    """Replace a report's ``line`` with its single key column and numeric value. The key may contain tabs."""
    value = substring_index("line", "\t", -1)
    key = left("line", length("line") - length(value) - 1)
    return lines.select(
        key.alias(*layout.keys), value.cast(value_type).alias(layout.value), "*"
    ).drop("line")
