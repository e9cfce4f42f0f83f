"""Recommend items from follower relative frequencies, and evaluate how well followers predict the next purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    desc,
    explode,
    expr,
    inline,
    zeroifnull,
)

from tallyweave.operators.followers import pair_counts, transition_counts
from tallyweave.operators.grouping import (
    count_by,
    join_skewed_lookup,
    get_partition_count,
    top_k_per_group,
)
from tallyweave.sources.scratch import materialize


def with_candidate_items(owned: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``proposed``, the array of candidates for each row's item ``u``, given a few ``(u, v, weight)`` per item."""
    per_item = candidates.groupBy("u").agg(
        expr("collect_list(struct(v as item, weight)) as proposed")
    )
    return join_skewed_lookup(owned, per_item, ["u"], "left")


def score_unowned_items(owned: DataFrame, owner_col: str) -> DataFrame:
    """Return ``(owner_col, item, score)``: summed candidate weights per owner, excluding items they already own.

    ``owned`` is ``(owner_col, u, proposed)``. Each item is added to its own candidates with a null weight, which
    flags it as owned without another join.
    """
    owned_marker = "struct(u as item, double(null) as weight)"
    return (
        owned.selectExpr(
            owner_col,
            f"inline(concat(array({owned_marker}), coalesce(proposed, array())))",
        )
        .groupBy(owner_col, "item")
        .agg(F.sum("weight").alias("score"), expr("bool_or(weight is null) as owned"))
        .filter("not owned")
        .drop("owned")
    )


def recommend_for_sequences(
    sequences: DataFrame, followers: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(line_id, place, item, score)``: each sequence's top ``k`` unowned items by summed relative frequency.

    ``followers`` holds each item's top followers as ``(u, v, rel_freq)``. Scores are compared to nine decimals so
    that floating-point summation order does not break ties.

    A task holds one sum per line and candidate, so the partition count scales with the number of candidates.
    """
    followers = materialize(followers)
    (max_followers,) = count_by(followers, ["u"]).agg(zeroifnull(F.max("n"))).first()
    (n_owned,) = sequences.agg(
        zeroifnull(F.sum(array_size(array_distinct("items"))))
    ).first()
    n_partitions = get_partition_count(sequences, n_owned * (max_followers + 1))
    owned = sequences.select("line_id", explode(array_distinct("items")).alias("u"))
    with_candidates = with_candidate_items(
        owned, followers.withColumnRenamed("rel_freq", "weight")
    )
    # Repartition before exploding the arrays so that the aggregation and the ranking share one shuffle.
    scores = score_unowned_items(
        with_candidates.repartition(n_partitions, "line_id"), "line_id"
    )
    top_items = top_k_per_group(
        scores, ["line_id"], [F.round("score", 9).desc(), "item"], k
    )
    return top_items.select("line_id", "place", "item", "score")


def follower_hit_rate(
    training: DataFrame, test: DataFrame, k_values: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Return ``(k, n_cases, n_hits, hit_rate)``: how often the next item is among an item's top ``k`` followers.

    Followers come from the training sequences. A case is a transition between two different items in a test sequence.
    """
    followers = top_k_per_group(
        pair_counts(training), ["u"], [desc("n"), "v"], max(k_values)
    ).drop("n")
    cases = transition_counts(test).filter("u <> v").join(followers, ["u", "v"], "left")
    hits = [
        expr(f"struct({k} as k, coalesce(sum(if(place <= {k}, n, 0)), 0) as n_hits)")
        for k in k_values
    ]
    totals = cases.agg(
        zeroifnull(F.sum("n")).alias("n_cases"), array(*hits).alias("hits")
    )
    per_k = totals.select("n_cases", inline("hits"))
    return per_k.selectExpr(
        "k", "n_cases", "n_hits", "try_divide(n_hits, n_cases) as hit_rate"
    )
