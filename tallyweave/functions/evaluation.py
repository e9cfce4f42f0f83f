"""Helpers to prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream steps reuse the resulting column.

    Spark otherwise inlines the expression into each filter or lambda that references it. A generator acts as
    an optimization barrier.
    """
    return explode(array(expr))
