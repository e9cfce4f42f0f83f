"""Tests that a decreased core number bound is stored only for the neighbors it affects."""

from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import propagation
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.sources import scratch
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import create_lines_df


def test_lowering_hub_bound_does_not_rewrite_leaves(spark, monkeypatch):
    lines = [f"leaf{n} hub" for n in range(30)]
    graph = FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, lines)))
    update_counts = []
    original_materialize = scratch.materialize

    def materialize_spy(df, path=None):
        materialized = original_materialize(df, path)
        if "is_new" in materialized.columns:
            update_counts.append(materialized.filter("is_new").count())
        return materialized

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    expected = [
        (person, len(friends), 1)
        for person, friends in brute_force.build_graph(lines).items()
    ]
    assert_rows(propagation.core_numbers(graph), expected)
    assert update_counts == [31, 31, 0]
