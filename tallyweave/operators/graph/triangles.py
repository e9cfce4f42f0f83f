"""Triangle enumeration and triangle-based graph metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    collect_list,
    explode,
    expr,
    size,
    sort_array,
)

from tallyweave.functions.pairs import ordered_pair
from tallyweave.operators.graph.friendships import FriendGraph, map_column_values
from tallyweave.operators.graph.waves import run_until_converged
from tallyweave.operators.grouping import (
    count_by,
    join_skewed_lookup,
    get_partition_count,
)
from tallyweave.sources.scratch import materialize, materialize_with_count


def build_oriented_adjacency(graph: FriendGraph) -> DataFrame:
    """Return ``(person, above)``, where ``above`` lists the neighbours that rank higher by degree, then by name.

    Each triangle appears in the list of its lowest-ranked vertex. No list is longer than sqrt(2E) for E edges,
    and a hub's list is nearly empty, which avoids enumerating all pairs of its neighbours.
    """
    oriented_edges = graph.friendships_with_degrees().selectExpr(
        "if(a_friends <= b_friends, a, b) as person",
        "if(a_friends <= b_friends, b, a) as friend",
    )
    return oriented_edges.groupBy("person").agg(
        sort_array(collect_list("friend")).alias("above")
    )


def list_triangles(graph: FriendGraph) -> DataFrame:
    """Return one ``(x, y, z)`` row per triangle, with ``x < y < z``."""
    adjacency = materialize(build_oriented_adjacency(graph))
    edges = adjacency.select("person", "above", explode("above").alias("friend"))
    triangles = join_skewed_lookup(
        edges, adjacency.toDF("friend", "further"), ["friend"]
    ).select(
        "person", "friend", explode(array_intersect("above", "further")).alias("third")
    )
    vertices = triangles.select(
        sort_array(array("person", "friend", "third")).alias("corners")
    )
    return vertices.selectExpr("corners[0] as x", "corners[1] as y", "corners[2] as z")


def find_common_neighbours(graph: FriendGraph) -> DataFrame:
    """Return ``(a, b, mutual)`` for every edge, with the common neighbours sorted ascending."""
    triangle_edges = explode_triangle_edges(list_triangles(graph))
    common_neighbours = triangle_edges.groupBy("a", "b").agg(
        sort_array(collect_list("opposite")).alias("mutual")
    )
    return graph.friendships.join(common_neighbours, ["a", "b"], "left").withColumn(
        "mutual", coalesce("mutual", array())
    )


def compute_friendship_strength(graph: FriendGraph) -> DataFrame:
    """Return ``(a, b, n_mutual, overlap)``, where ``overlap`` is the Jaccard similarity of the pair's other friends."""
    edge_stats = (
        graph.friendships_with_degrees()
        .join(_count_edge_support(list_triangles(graph)), ["a", "b"], "left")
        .fillna(0)
    )
    overlap_expr = "coalesce(try_divide(n_mutual, a_friends + b_friends - 2 - n_mutual), 0) as overlap"
    return edge_stats.selectExpr("a", "b", "n_mutual", overlap_expr)


def count_triangles_per_person(graph: FriendGraph) -> DataFrame:
    """Return triangle counts and local clustering coefficients as ``(person, n_friends, n_triangles, clustering)``."""
    vertices = list_triangles(graph).selectExpr("stack(3, x, y, z) as person")
    triangle_counts = graph.people.join(
        count_by(vertices, ["person"], "n_triangles"), "person", "left"
    ).fillna(0)
    clustering = expr(
        "coalesce(try_divide(2 * n_triangles, n_friends * (n_friends - 1)), 0)"
    )
    return triangle_counts.withColumn("clustering", clustering)


def compute_truss(graph: FriendGraph, min_mutual: int = 2) -> DataFrame:
    """Return ``(a, b, n_mutual)`` for the maximal subgraph whose edges are each in at least ``min_mutual`` triangles.

    Triangles are enumerated once, and each edge stores its common neighbours. An edge with insufficient support
    notifies the other edges of its remaining triangles, so no iteration has to scan all triangles.
    """
    if min_mutual < 1:
        raise ValueError("min_mutual must be at least 1")
    graph, name_lookup = graph.numbered()
    triangles, n_triangles = materialize_with_count(list_triangles(graph))
    has_low_support = size("mutual") < min_mutual

    def send_triangle_removals(pruned_edges: DataFrame, _: int) -> DataFrame:
        removed_triangles = pruned_edges.select(
            "a", "b", explode("mutual").alias("opposite")
        )
        affected_edges = removed_triangles.selectExpr(
            "opposite", "stack(2, a, b, b, a) as (kept, lost)"
        )
        return affected_edges.select(*ordered_pair("kept", "opposite"), "lost")

    def apply_triangle_removals(removals: DataFrame, edges: DataFrame) -> DataFrame:
        removals_by_edge = removals.groupBy("a", "b").agg(
            collect_list("lost").alias("lost")
        )
        affected_edges = edges.filter(~has_low_support).join(
            removals_by_edge, ["a", "b"]
        )
        return affected_edges.select(
            "a", "b", array_except("mutual", "lost").alias("mutual")
        )

    triangle_edges = explode_triangle_edges(triangles).repartition(
        get_partition_count(triangles, 3 * n_triangles), "a", "b"
    )
    initial_state = triangle_edges.groupBy("a", "b").agg(
        collect_list("opposite").alias("mutual")
    )
    active = has_low_support & (size("mutual") > 0)
    final_state = run_until_converged(
        initial_state,
        ["a", "b"],
        active=active,
        send=send_triangle_removals,
        receive=apply_triangle_removals,
    )
    return map_column_values(
        final_state.filter(~has_low_support).selectExpr(
            "a", "b", "bigint(size(mutual)) as n_mutual"
        ),
        name_lookup,
        "a",
        "b",
    )


def explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Explode each triangle into three ``(a, b, opposite)`` rows, one per edge with its opposite vertex."""
    return triangles.selectExpr(
        "stack(3, x, y, z, x, z, y, y, z, x) as (a, b, opposite)"
    )


def _count_edge_support(triangles: DataFrame) -> DataFrame:
    return count_by(explode_triangle_edges(triangles), ["a", "b"], "n_mutual")
