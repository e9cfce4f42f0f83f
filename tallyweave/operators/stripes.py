"""Stripes: one map per item ``u``, from each follower ``v`` to its count or relative frequency, sorted by key.

Maps are built last, from fully aggregated pair counts. A stripe therefore holds one entry per distinct follower,
however often its item was bought, and all summing uses Spark's partial aggregation on flat rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    map_from_entries,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.operators.followers import explode_later_items
from tallyweave.operators.grouping import count_by


def count_stripes(sequences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, u, stripe)`` of follower counts for every item that occurs before a sequence's last position.

    An item that is only ever followed by itself gets an empty stripe.
    """
    follower = nullif("v", "u").alias("v")
    counts = count_by(
        explode_later_items(sequences, by).select(*by, "u", follower), [*by, "u", "v"]
    )
    return counts.groupBy(*by, "u").agg(_stripe_agg())


def pairs_to_stripes(counts: DataFrame) -> DataFrame:
    """Aggregate ``(u, v, n)`` into ``(u, stripe)`` of follower counts."""
    return counts.groupBy("u").agg(_stripe_agg())


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Sum each item's count stripes element-wise into ``(u, n_stripes, stripe)``. ``n_stripes`` includes empty ones."""
    entries = stripes.select("u", posexplode_outer("stripe").alias("entry", "v", "n"))
    is_stripe_start = zeroifnull("entry") == 0
    counts = entries.groupBy("u", "v").agg(
        F.sum("n").alias("n"), count_if(is_stripe_start).alias("started")
    )
    return counts.groupBy("u").agg(F.sum("started").alias("n_stripes"), _stripe_agg())


def with_relative_freqs(stripes: DataFrame) -> DataFrame:
    """Add ``shares``, the count stripe divided by its total."""
    total = expr("aggregate(map_values(stripe), 0L, (total, n) -> total + n)")
    relative_freqs = expr("transform_values(stripe, (v, n) -> n / total)")
    return (
        stripes.withColumn("total", evaluate_once(total))
        .withColumn("shares", relative_freqs)
        .drop("total")
    )


def _stripe_agg() -> Column:
    entry = when(col("v").isNotNull(), struct("v", "n"))
    return map_from_entries(sort_array(collect_list(entry))).alias("stripe")
