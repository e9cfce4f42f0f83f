"""Pair count metrics: lift, reverse-pair counts and week-over-week drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyweave.operators.grouping import grand_total, join_skewed_lookup, sum_by
from tallyweave.sources.scratch import materialize


def with_lift(counts: DataFrame, min_count: int) -> DataFrame:
    """Return ``(u, v, n, u_total, v_total, lift)`` for pairs with a count of at least ``min_count``.

    Lift is the observed count divided by the count expected if ``u`` and ``v`` were independent. Pairs below
    ``min_count`` still contribute to the totals.
    """
    u_totals = sum_by(counts, ["u"]).withColumnRenamed("n", "u_total")
    v_totals = sum_by(counts, ["v"]).withColumnRenamed("n", "v_total")
    frequent = join_skewed_lookup(
        join_skewed_lookup(counts.filter(col("n") >= min_count), u_totals, ["u"]),
        v_totals,
        ["v"],
    )
    lift = expr("double(n)") * grand_total(counts) / expr("double(u_total) * v_total")
    return frequent.withColumn("lift", lift)


def compute_pair_lift(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``(u, v, n, lift, reverse_n)``, where ``reverse_n`` is the count of the reversed pair ``(v, u)``."""
    counts = materialize(counts)
    reverse_counts = counts.selectExpr("v as u", "u as v", "n as reverse_n")
    joined = with_lift(counts, min_count).join(reverse_counts, ["u", "v"], "left")
    return joined.selectExpr(
        "u", "v", "n", "lift", "coalesce(reverse_n, 0) as reverse_n"
    )


def compute_weekly_drift(weekly_counts: DataFrame) -> DataFrame:
    """Compute ``(u, week_start, total, previous_total, drift)`` from pair counts per ``week_start``.

    Drift is the total variation distance between an item's follower distributions in a week and the previous
    week: 0 if they are identical, 1 if they have no follower in common. Both weeks must have counts.
    """
    stacked_counts = weekly_counts.selectExpr(
        "u",
        "v",
        "stack(2, week_start, n, 0L, week_start + 7, 0L, n) as (week_start, n, previous_n)",
    )
    aligned_counts = sum_by(
        stacked_counts, ["u", "week_start", "v"], ["n", "previous_n"]
    )
    totals = (
        aligned_counts.groupBy("u", "week_start")
        .agg(F.sum("n").alias("total"), F.sum("previous_n").alias("previous_total"))
        .filter("total > 0 and previous_total > 0")
    )
    return (
        join_skewed_lookup(aligned_counts, totals, ["u", "week_start"])
        .groupBy("u", "week_start", "total", "previous_total")
        .agg(expr("sum(abs(n / total - previous_n / previous_total)) / 2 as drift"))
    )
