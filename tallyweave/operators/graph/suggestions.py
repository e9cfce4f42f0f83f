"""Friend recommendations based on mutual friend counts.

Generating all pairs of a person's friends is quadratic in their degree, so it is done only for non-hubs. The result
is still exact: pairs with a mutual non-hub friend have their mutual hubs added to the count, and pairs that share
only hubs are ranked once per *set* of hubs instead of once per person.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyweave.operators.graph.friendships import FriendGraph, map_column_values
from tallyweave.operators.grouping import (
    join_skewed_lookup,
    broadcast_if_small,
    salted_join,
    get_partition_count,
    top_k_per_group,
)
from tallyweave.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# People with more friends than this are hubs.
HUB_DEGREE_THRESHOLD = 256
# Added to hub IDs while counting pairs so that hubs sort after all non-hubs.
HUB_FLAG = 1 << 62


@dataclass(frozen=True)
class CandidateScoring:
    """Ranks candidates by a ``score`` expression over ``n_mutual``, ``person_traits`` and ``candidate_traits``.

    The last two come from ``traits``, which is ``(person, traits)`` for every person and should have low cardinality.
    For fixed traits, the score must be non-decreasing in ``n_mutual``.
    """

    score: Column
    traits: DataFrame | None = None

    def with_traits(self, df: DataFrame, join_key: str) -> DataFrame:
        """Add a ``{join_key}_traits`` column with the traits of the people in the ``join_key`` column."""
        if self.traits is None:
            return df.withColumn(f"{join_key}_traits", lit(0))
        return join_skewed_lookup(
            df, self.traits.toDF(join_key, f"{join_key}_traits"), [join_key]
        )


def suggest_friends(
    graph: FriendGraph, k: int = 10, hub_threshold: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return ``(person, place, candidate, n_mutual)`` for the top ``k`` non-friends by mutual friends (minimum two)."""
    return get_top_candidates(
        graph, CandidateScoring(col("n_mutual")), k, hub_threshold
    ).drop("score")


def get_top_candidates(
    graph: FriendGraph,
    scoring: CandidateScoring,
    k: int,
    hub_threshold: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return ``(person, place, candidate, n_mutual, score)`` for the top ``k`` non-friends with ``n_mutual >= 2``."""
    graph, name_lookup = graph.numbered()
    if scoring.traits is not None:
        traits = map_column_values(
            scoring.traits.toDF("person", "traits"),
            name_lookup.select("name", "number"),
            "person",
        )
        scoring = CandidateScoring(scoring.score, materialize(traits))
    # Each person's few rows are co-located after ranking, so a plain join avoids reshuffling them.
    top_candidates = rank_candidates(graph, scoring, k, hub_threshold).join(
        name_lookup.toDF("person", "name"), "person"
    )
    return map_column_values(
        top_candidates.selectExpr(
            "name as person", "place", "candidate", "n_mutual", "score"
        ),
        name_lookup,
        "candidate",
    )


def rank_candidates(
    graph: FriendGraph,
    scoring: CandidateScoring,
    k: int,
    hub_threshold: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Rank candidates as in :func:`get_top_candidates`, but on numeric IDs and including both people's traits."""
    hubs = graph.people.filter(col("n_friends") > hub_threshold).toDF(
        "friend", "hub_size"
    )
    hubs = broadcast_if_small(*materialize_with_count(hubs))
    hubs_by_degree = sort_array(collect_list(struct("hub_size", "friend")))["friend"]
    hub_sets, metrics = materialize_with_metrics(
        join_skewed_lookup(graph.arcs, hubs, ["friend"])
        .groupBy("person")
        .agg(hubs_by_degree.alias("hubs")),
        with_several=count_if(size("hubs") > 1),
        entries=zeroifnull(F.sum(size("hubs"))),
    )

    non_hub_arcs = join_skewed_lookup(graph.arcs, hubs, ["friend"], "left_anti")
    arcs_with_hub_sets = join_skewed_lookup(
        non_hub_arcs,
        broadcast_if_small(hub_sets, metrics["entries"]),
        ["person"],
        "left",
    )
    pair_batches, n_pairs = _generate_non_hub_pairs(
        _flag_hubs(arcs_with_hub_sets, hubs, "person"), 2 * graph.n_friendships
    )
    hub_adjacency = join_skewed_lookup(
        hub_sets, hubs.toDF("person", "hub_size"), ["person"], "left_semi"
    )
    extra_pairs = hub_adjacency.selectExpr(
        "person as a", "explode(hubs) as b", "true as are_friends"
    ).filter("a < b")
    if metrics["with_several"]:
        hub_only_candidates = _generate_hub_only_candidates(
            graph, hub_sets.filter(size("hubs") > 1), scoring, k, hub_threshold
        )
        extra_pairs = extra_pairs.unionByName(
            hub_only_candidates.toDF("a", "b", "n_hubs"), allowMissingColumns=True
        )
    canonical_columns = {"a": least("a", "b"), "others": array(greatest("a", "b"))}
    extra_pairs = (
        _flag_hubs(extra_pairs, hubs, "a", "b").withColumns(canonical_columns).drop("b")
    )

    pairs = _count_mutual_friends(
        pair_batches.unionByName(extra_pairs, allowMissingColumns=True),
        n_pairs + graph.n_friendships,
    )
    pairs_with_traits = scoring.with_traits(
        scoring.with_traits(pairs, "person"), "candidate"
    )
    symmetrize_expr = """
        stack(2, person, person_traits, candidate, candidate_traits, candidate, candidate_traits, person, person_traits)
        as (person, person_traits, candidate, candidate_traits)
    """
    scored = pairs_with_traits.selectExpr(symmetrize_expr, "n_mutual").withColumn(
        "score", scoring.score
    )
    return top_k_per_group(scored, ["person"], [desc("score"), "candidate"], k)


def _flag_hubs(df: DataFrame, hubs: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        flagged_id = expr(f"{column} + nvl2(hub_size, {HUB_FLAG}, 0)")
        df = (
            join_skewed_lookup(df, hubs.toDF(column, "hub_size"), [column], "left")
            .withColumn(column, flagged_id)
            .drop("hub_size")
        )
    return df


def _generate_non_hub_pairs(arcs: DataFrame, n_arcs: int) -> tuple[DataFrame, int]:
    """Return ``(a, others, n_ordinary, n_hubs, are_friends)`` for pairs with a mutual non-hub friend, and their count.

    ``a`` shares that friend with everyone in ``others``, all of whom have larger IDs. Pairs that also share hubs get
    an extra row. A non-hub ``a`` also gets one row, flagged ``are_friends``, listing its friends with larger IDs.
    """
    neighbourhoods = arcs.repartition(
        get_partition_count(arcs, n_arcs), "friend"
    ).groupBy("friend")
    neighbourhoods, metrics = materialize_with_metrics(
        neighbourhoods.agg(
            sort_array(collect_list("person")).alias("circle"),
            expr(
                "collect_list(struct(person, hubs)) filter (where hubs is not null) as with_hubs"
            ),
        ),
        n_pairs=expr(
            "zeroifnull(sum(bigint(size(circle)) * (size(circle) - 1) div 2))"
        ),
    )
    non_hub_pairs = (
        neighbourhoods.select("circle", posexplode("circle").alias("pos", "a"))
        .filter("pos + 1 < size(circle)")
        .selectExpr(
            "a", "slice(circle, pos + 2, size(circle)) as others", "1 as n_ordinary"
        )
    )
    shared_hubs = (
        neighbourhoods.select("with_hubs", inline("with_hubs").alias("a", "a_hubs"))
        .select("a", "a_hubs", inline("with_hubs").alias("b", "b_hubs"))
        .filter("a < b and arrays_overlap(a_hubs, b_hubs)")
        .selectExpr(
            "a", "array(b) as others", "size(array_intersect(a_hubs, b_hubs)) as n_hubs"
        )
    )
    friends = neighbourhoods.selectExpr(
        "friend as a",
        "filter(circle, b -> b > friend) as others",
        "true as are_friends",
    )
    pair_batches = non_hub_pairs.unionByName(shared_hubs, allowMissingColumns=True)
    return (
        pair_batches.unionByName(
            friends.filter("size(others) > 0"), allowMissingColumns=True
        ),
        metrics["n_pairs"],
    )


def _count_mutual_friends(pair_batches: DataFrame, n_pairs: int) -> DataFrame:
    """Return ``(person, candidate, n_mutual)`` once per pair of non-friends with at least two mutual friends.

    Pairs are shuffled as arrays and exploded after partitioning by ``a``, which is a hub only if ``b`` is too.
    """
    return (
        pair_batches.repartition(get_partition_count(pair_batches, n_pairs), "a")
        .withColumn("b", explode("others"))
        .groupBy("a", "b")
        .agg(
            expr("count(n_ordinary) + zeroifnull(max(n_hubs)) as n_mutual"),
            F.max("are_friends").alias("friends"),
        )
        .filter("n_mutual > 1 and friends is null")
        .selectExpr(
            f"a % {HUB_FLAG} as person", f"b % {HUB_FLAG} as candidate", "n_mutual"
        )
    )


def _generate_hub_only_candidates(
    graph: FriendGraph,
    hub_sets: DataFrame,
    scoring: CandidateScoring,
    k: int,
    hub_threshold: int,
) -> DataFrame:
    """Return ``(person, candidate, n_mutual)`` for potential top-``k`` candidates, counting only mutual hubs.

    People with the same hubs and traits share one ranking. Each takes enough rows to leave ``k`` after excluding
    themselves and their friends, so candidates with identical hubs and traits are pruned to the first few.
    A hub has too many friends for this, so it is the ``owner`` of a separate ranking that excludes them up front.
    """
    max_candidates = k + 1 + hub_threshold
    members = (
        scoring.with_traits(hub_sets.join(graph.people, "person"), "person")
        .withColumn("owner", when(col("n_friends") > hub_threshold, col("person")))
        .withColumn(
            "ranking", sha2(to_json(struct("hubs", "owner", "person_traits")), 256)
        )
    )
    all_candidates = scoring.with_traits(
        hub_sets.toDF("candidate", "their_hubs"), "candidate"
    )
    pruned_candidates = top_k_per_group(
        all_candidates,
        ["their_hubs", "candidate_traits"],
        ["candidate"],
        max_candidates,
    ).drop("place")
    candidates = pruned_candidates.withColumn("owned", lit(False)).union(
        all_candidates.withColumn("owned", lit(True))
    )

    # Prefix filtering: sets that share two hubs match on the smallest shared hub, which is never last in either set.
    prefix_template = "explode(slice({0}, 1, size({0}) - 1)) as hub"
    candidates = candidates.selectExpr("*", prefix_template.format("their_hubs"))
    rankings = members.selectExpr(
        "ranking", "owner", "owner is not null as owned", "hubs", "person_traits"
    ).distinct()
    matches = (
        salted_join(
            candidates,
            rankings.selectExpr("*", prefix_template.format("hubs")),
            ["hub", "owned"],
            ["candidate"],
        )
        .withColumn("shared", array_intersect("hubs", "their_hubs"))
        .filter("size(shared) > 1 and get(shared, 0) = hub")
        .filter("not (owned and array_contains(their_hubs, owner))")
        .withColumn("n_mutual", size("shared").cast("bigint"))
        .select("ranking", "candidate", "n_mutual", scoring.score.alias("score"))
    )
    ranked = top_k_per_group(
        matches, ["ranking"], [desc("score"), "candidate"], max_candidates
    )

    max_rank_expr = f"{k} + 1 + if(owner is null, n_friends, 0)"
    required_ranks = members.selectExpr(
        "person", "ranking", f"explode(sequence(1, {max_rank_expr})) as place"
    )
    selected = join_skewed_lookup(required_ranks, ranked, ["ranking", "place"])
    return selected.filter("person <> candidate").select(
        "person", "candidate", "n_mutual"
    )
