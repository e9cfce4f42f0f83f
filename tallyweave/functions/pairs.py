"""Canonical ordering for unordered pairs of names."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least


def ordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Return two columns as ``a`` and ``b`` with ``a <= b``, regardless of argument order."""
    return [
        least(left_col, right_col).alias("a"),
        greatest(left_col, right_col).alias("b"),
    ]
