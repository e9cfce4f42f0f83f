"""Tests that friend-of-friend pairs are shuffled as arrays of numeric IDs."""

import re
from itertools import combinations

import pytest

from tallyweave.operators import grouping
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import suggestions
from tallyweave.operators.graph.friendships import FriendGraph
from tests.support import brute_force
from tests.support.compare import (
    assert_rows,
    get_executed_plan,
    recorded_plans,
    settings,
)
from tests.support.tables import create_df, create_lines_df

HUB_THRESHOLD = 40
# Two cliques and three hubs connected to both. Two of the hubs are also connected to each other.
LINES = [
    *(
        f"{clique}{m} {clique}{n}"
        for clique in "pq"
        for m, n in combinations(range(30), 2)
    ),
    *(f"hub{hub} p{n} q{n}" for hub in range(3) for n in range(hub, 22 + hub)),
    "hub0 hub1",
]
FRIENDS = brute_force.build_graph(LINES)


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def graph(spark):
    return FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, LINES)))


def test_does_not_shuffle_one_row_per_pair(spark):
    lines = [f"p{n} p{(n + 1) % 12} p{(n + 3) % 12}" for n in range(12)]
    result = suggestions.suggest_friends(
        FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, lines))), 3
    )
    assert not re.search(
        r"hashpartitioning\((a|person)#\w+, (b|candidate)#", get_executed_plan(result)
    )
    assert_rows(result, brute_force.suggestions(brute_force.build_graph(lines), 3))


def test_deduplicates_edges_before_adding_reverse_edges(spark):
    pairs = [("x", "y"), ("y", "x"), ("x", "y"), ("x", "x"), ("z", "z"), ("w", None)]
    with recorded_plans() as plans:
        graph = FriendGraph.from_pairs(create_df(spark, pairs, "a string, b string"))
    assert plans[0].index("Generate stack") < plans[0].index("Aggregate")
    assert_rows(graph.arcs, [("x", "y"), ("y", "x")])
    assert_rows(graph.people, [("w", 0), ("x", 1), ("y", 1), ("z", 0)])


def test_id_assignment_uses_sort_merge_join_only_when_names_exceed_task_limit(
    graph, no_broadcasts, monkeypatch
):
    for rows_per_task, join_strategy in [
        (len(FRIENDS), "ShuffledHashJoin"),
        (1, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
        with recorded_plans() as plans:
            indexed_graph, names = graph.numbered()
        assert plans[-1].count(join_strategy) == 2
        node_ids = {name: node_id for node_id, name in names.collect()}
        assert_rows(
            indexed_graph.arcs,
            [
                (node_ids[p], node_ids[f])
                for p, friends in FRIENDS.items()
                for f in friends
            ],
        )


def test_ranking_does_not_rescan_edges_and_shuffles_result_once(graph, no_broadcasts):
    result = suggestions.suggest_friends(graph, 3, HUB_THRESHOLD)
    plan = get_executed_plan(result)
    assert "ReadSchema: struct<a:bigint,b:bigint>" not in plan
    assert plan[: plan.index("Window")].count("Exchange") == 1
    assert_rows(result, brute_force.suggestions(FRIENDS, 3))
