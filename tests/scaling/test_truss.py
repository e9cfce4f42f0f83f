"""Tests that each k-truss peeling iteration needs only the edges being removed."""

from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import triangles
from tallyweave.operators.graph.friendships import FriendGraph
from tests.support import brute_force
from tests.support.compare import assert_rows, recorded_plans
from tests.support.tables import create_lines_df


def test_triangles_are_scanned_once_across_peeling_iterations(spark):
    lines = ["k1 k2 k3 k4", "k2 k3 k4", "k3 k4", "s1 k3 k4", "s2 s1 k4", "s3 s2 s1"]
    graph = FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, lines)))
    with recorded_plans() as plans:
        truss_edges = triangles.compute_truss(graph)
    assert_rows(truss_edges, brute_force.k_truss(brute_force.build_graph(lines), 2))
    assert sum("FileScan parquet [x#" in plan for plan in plans) == 1
