"""Skew-tolerant joins, grouped aggregations and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    pmod,
    row_number,
    xxhash64,
)

ROWS_PER_SALT = 256
MAX_BROADCAST_ROWS = 250_000
# About 100 MB in the hash table of an aggregation.
ROWS_PER_TASK = 1_000_000


def get_parallelism(rows: DataFrame, requested: int | None = None) -> int:
    """Return the task count for a high fan-out step, where input size does not reflect the workload.

    Uses ``spark.sql.shuffle.partitions`` if set, otherwise the default parallelism. ``requested`` can lower
    the result, but not below 2, because Spark does not reuse a single partition for a join.
    """
    spark = rows.sparkSession
    parallelism = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return parallelism if requested is None else min(parallelism, max(requested, 2))


def get_partition_count(rows: DataFrame, n_rows: int) -> int:
    """Return :func:`get_parallelism`, raised if needed so each task's share of ``n_rows`` narrow rows fits in memory."""
    return max(get_parallelism(rows), n_rows // ROWS_PER_TASK + 1)


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. In a plain equi-join, a side that was just grouped by the join key does not. Null-safe keys are
    hashed differently, which forces a shuffle of both sides so that hot keys are always split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if the row count bound ``at_most`` is small enough.

    This avoids shuffling the other side of a join. AQE would also detect the size, but only after it has
    started shuffling both sides.
    """
    return broadcast(rows) if at_most <= MAX_BROADCAST_ROWS else rows


def hint_shuffle_hash_if_fits(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a shuffle hash join hint if each partition of narrow ``rows`` is known to fit in memory.

    The probe side is then streamed without sorting, so it never spills, regardless of its size.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.hint("shuffle_hash") if at_most <= n_partitions * ROWS_PER_TASK else rows
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner join for join keys with high fan-out.

    AQE sizes tasks by their input and would assign such a key to a single task. Instead, left rows are salted
    by a hash of ``salt_by``, with a salt count that scales with the key's row count. Right rows are
    replicated to each salt, and the partition count is fixed.

    If left row counts are already known, pass ``crowded`` as ``(*keys, n)`` for keys with at least ``ROWS_PER_SALT``
    rows. This saves a pass over ``left`` and, provided there are few such keys, a shuffle of both sides.
    """
    n_partitions = get_parallelism(left)

    def get_salt_count(count_expr: str) -> Column:
        return expr(
            f"least({count_expr} div {ROWS_PER_SALT} + 1, {4 * n_partitions}) as _salts"
        )

    def with_salt_count(rows: DataFrame) -> DataFrame:
        if crowded is None:
            return join_skewed_lookup(
                rows, left.groupBy(*keys).agg(get_salt_count("count(*)")), keys
            )
        return join_skewed_lookup(
            rows, crowded.select(*keys, get_salt_count("n")), keys, "left"
        ).fillna(1, "_salts")

    salted_left = with_salt_count(left).withColumn(
        "_salt", pmod(xxhash64(*salt_by), "_salts")
    )
    replicated_right = with_salt_count(right).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    salted_keys = [*keys, "_salt", "_salts"]
    joined = salted_left.repartition(n_partitions, *salted_keys).join(
        replicated_right.hint("merge"), salted_keys
    )
    return joined.drop("_salt", "_salts")


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value: str = "n", name: str = "total"
) -> DataFrame:
    """Add the sum of ``value`` over each row's group. A window would send the whole group to one task."""
    return join_skewed_lookup(
        rows, rows.groupBy(*keys).agg(F.sum(value).alias(name)), keys
    )


def grand_total(rows: DataFrame, value: Column | str = "n") -> Column:
    """Return the sum of ``value`` over all rows as a scalar subquery."""
    return rows.agg(F.sum(value)).scalar()


def sum_by(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum ``values`` per key, preserving the column names. Used to merge partial counts."""
    return rows.groupBy(*keys).agg(*(F.sum(value).alias(value) for value in values))


def count_by(
    rows: DataFrame, keys: Sequence[Column | str], name: str = "n"
) -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, with a 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at most
    ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k = rows.withColumn("place", rank).filter(col("place") <= k)
    return top_k.withColumn("place", col("place").cast("bigint"))
