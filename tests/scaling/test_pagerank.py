"""Tests that PageRank iterations shuffle one array per pair of blocks."""

from tallyweave.operators import blocks
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import ranking
from tallyweave.operators.graph.friendships import FriendGraph
from tests.support import brute_force
from tests.support.compare import assert_rows, recorded_plans
from tests.support.tables import create_lines_df


def test_multi_block_iterations_do_not_explode_edges(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 40)
    lines = ["loner", *(f"p{n} hub p{(n * n + 1) % 20}" for n in range(20))]
    graph = FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, lines)))
    with recorded_plans() as plans:
        scores = ranking.compute_friend_pagerank(graph)
    expected = brute_force.pagerank(
        {
            p: dict.fromkeys(friends, 1)
            for p, friends in brute_force.build_graph(lines).items()
        }
    )
    assert_rows(scores, expected.items(), tolerance=1e-3)
    assert not any("Generate" in plan for plan in plans)
