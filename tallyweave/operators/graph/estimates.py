"""Approximate graph metrics that are much cheaper to compute than their exact values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    zeroifnull,
)

from tallyweave.functions.pairs import ordered_pair
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.graph.triangles import build_oriented_adjacency
from tallyweave.operators.grouping import join_skewed_lookup
from tallyweave.sources.scratch import materialize_with_metrics

# Sampling this many triangles gives a standard error of at most 1%.
TARGET_SAMPLED_TRIANGLES = 10_000
# 2^11 registers give a standard error of 2.3% in at most 2 KB per person.
REACH_HLL_PRECISION = 11


def estimate_triangles(
    graph: FriendGraph, to_find: int = TARGET_SAMPLED_TRIANGLES
) -> DataFrame:
    """Return one row of ``(n_friendships, n_wedges, approx_triangles, approx_transitivity)`` using wedge sampling.

    Each triangle corresponds to exactly one neighbour pair in the oriented adjacency lists. One in ``stride`` of
    those pairs is checked for a closing edge. The stride decreases until the sample contains ``to_find``
    triangles or the stride reaches 1, where the count is exact.
    """
    adjacency, metrics = materialize_with_metrics(
        build_oriented_adjacency(graph).selectExpr(
            "*", "bigint(size(above)) * (size(above) - 1) div 2 as n_pairs"
        ),
        pairs=zeroifnull(F.sum("n_pairs")),
    )
    stride = max(1, metrics["pairs"] // (10 * to_find))
    while True:
        n_closed = (
            _sample_pairs(adjacency, stride)
            .join(graph.friendships, ["a", "b"], "left_semi")
            .count()
        )
        if n_closed >= to_find or stride == 1:
            break
        stride = max(1, stride * max(n_closed, 10) // (2 * to_find))

    totals = graph.people.selectExpr(
        "coalesce(sum(n_friends), 0) div 2 as n_friendships",
        "coalesce(sum(n_friends * (n_friends - 1) div 2), 0) as n_wedges",
        f"{n_closed * stride}L as approx_triangles",
    )
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(3 * approx_triangles, n_wedges), 0) as approx_transitivity",
    )


def estimate_two_hop_reach(graph: FriendGraph) -> DataFrame:
    """Estimate the number of other people within two hops, returning ``(person, n_friends, approx_reach)``.

    Merges HyperLogLog sketches of each friend's neighbourhood. The sketches stay small even for hubs.
    """
    self_loops = graph.people.selectExpr("person", "person as friend")
    neighbourhoods = graph.arcs.unionByName(self_loops).groupBy("person")
    sketches = neighbourhoods.agg(hll_sketch_agg("friend", REACH_HLL_PRECISION)).toDF(
        "friend", "circle"
    )
    reach = (
        join_skewed_lookup(graph.arcs, sketches, ["friend"])
        .groupBy("person")
        .agg(
            count("*").alias("n_friends"),
            hll_sketch_estimate(hll_union_agg("circle")).alias("n_seen"),
        )
        .selectExpr(
            "person", "n_friends", "greatest(n_seen - 1, n_friends) as approx_reach"
        )
    )
    return reach.unionByName(
        graph.people.filter("n_friends = 0").selectExpr("*", "0L as approx_reach")
    )


def _sample_pairs(adjacency: DataFrame, stride: int) -> DataFrame:
    """Sample one ``(a, b)`` pair, chosen by hash, from every ``stride`` pairs in each adjacency list.

    Pairs are indexed by their circular offset in the list: first all pairs at offset 1, then offset 2,
    and so on. Only the sampled indices are expanded into pairs.
    """
    return (
        adjacency.filter("n_pairs > 0")
        .selectExpr("*", f"explode(sequence(0, n_pairs - 1, {stride}L)) as first_no")
        .selectExpr(
            "above",
            "n_pairs",
            f"first_no + pmod(xxhash64(person, first_no), {stride}L) as pair_no",
        )
        .filter("pair_no < n_pairs")
        .selectExpr(
            "above[int(pair_no % size(above))] as one",
            "above[int((pair_no + 1 + pair_no div size(above)) % size(above))] as other",
        )
        .select(*ordered_pair("one", "other"))
    )
