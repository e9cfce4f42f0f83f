"""Tests that iterative graph contraction runs only on the edges between a hub's neighbors."""

from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import components
from tallyweave.operators.graph.friendships import FriendGraph
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import create_lines_df


def test_circles_match_reference_and_only_hub_ego_networks_are_contracted(
    spark, monkeypatch
):
    lines = [
        "hub a b c d e f g h",
        "a b",
        "b c",
        "me p3 p0 p4 p1 p2",
        "p3 p0",
        "p0 p4",
        "p4 p1",
        "p1 p2",
    ]
    edge_counts = []
    contract_graph = components.contract_graph
    monkeypatch.setattr(
        components,
        "contract_graph",
        lambda edges, n: edge_counts.append(n) or contract_graph(edges, n),
    )
    adjacency = brute_force.build_graph(lines)
    expected = []
    for person, friends in adjacency.items():
        ego_network = {friend: adjacency[friend] & friends for friend in friends}
        circles = {
            friend: brute_force.shortest_distances(ego_network, friend)
            for friend in friends
        }
        expected += [
            (person, friend, min(circle), len(circle))
            for friend, circle in circles.items()
        ]
    graph = FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, lines)))
    assert_rows(components.personal_circles(graph, max_friends=5), expected)
    assert edge_counts == [2]
