"""Search functions for sorted arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when


def count_less_than(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` using binary search.

    The array must be sorted in ascending order and have at most ``max_size`` elements.
    """

    def search_step(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    steps = ", ".join(
        str(1 << power) for power in reversed(range(max_size.bit_length()))
    )
    return aggregate(expr(f"array({steps})"), lit(0), search_step)
