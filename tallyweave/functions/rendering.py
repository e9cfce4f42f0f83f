"""Format pairs, maps and lists as strings for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    map_keys,
    map_values,
    size,
    when,
    zip_with,
)


def render_pair(first: Column | str, second: Column | str, separator: str) -> Column:
    """Format a pair as ``(first<separator>second)``."""
    return concat(lit("("), first, lit(separator), second, lit(")"))


def render_list(values: Column | str) -> Column:
    """Format an array as ``[ x, y ]`` in element order, or ``[ ]`` if empty."""
    return when(size(values) == 0, "[ ]").otherwise(_join_and_wrap(values, "[ ", " ]"))


def render_map(entries: Column | str) -> Column:
    """Format a map as ``{ k=v, k=v }`` in entry order, or ``{ }`` if empty.

    Doubles keep full precision, as in ``0.25`` or ``1.0E-4``.
    """
    items = zip_with(
        map_keys(entries), map_values(entries), lambda k, v: concat_ws("=", k, v)
    )
    return when(size(entries) == 0, "{ }").otherwise(_join_and_wrap(items, "{ ", " }"))


def _join_and_wrap(items: Column | str, prefix: str, suffix: str) -> Column:
    return concat(lit(prefix), array_join(items, ", "), lit(suffix))
