"""Test that mutual friend results do not depend on which lists are shuffled and which are looked up."""

import random

import pytest

from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.intersections import mutual_friends, split_lists
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import EDGE_CASE_FRIENDS, create_df, create_lines_df

RANDOM = random.Random(3)
NAMES = [str(number) for number in range(25)]
LINES = [
    *EDGE_CASE_FRIENDS,
    *(" ".join(RANDOM.choices(NAMES, k=RANDOM.randrange(1, 25))) for _ in range(30)),
    *(" ".join(["busy", "1", "2", *RANDOM.sample(NAMES, 3)]) for _ in range(20)),
]


@pytest.mark.parametrize(
    "max_length, max_lists", [(100, 100), (8, 100), (100, 2), (0, 0)]
)
def test_results_are_independent_of_heavy_list_thresholds(spark, max_length, max_lists):
    lists_df = parse_adjacency(create_lines_df(spark, LINES))
    assert_rows(
        mutual_friends(lists_df, max_length=max_length, max_lists=max_lists),
        brute_force.mutual_friends(LINES),
    )


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["A C B"], [("A", "B", 1, ["B", "C"]), ("A", "C", 1, ["B", "C"])]),
        (["A A B"], [("A", "A", 1, ["A", "B"]), ("A", "B", 1, ["A", "B"])]),
        (
            ["A B B C", "A B", "B A C"],
            [("A", "B", 3, []), ("A", "C", 1, ["B", "C"]), ("B", "C", 1, ["A", "C"])],
        ),
    ],
    ids=["one-sided", "self-listing", "several lines"],
)
def test_irregular_lists(spark, lines, expected):
    assert_rows(
        mutual_friends(parse_adjacency(create_lines_df(spark, lines))), expected
    )


def test_many_long_lists_use_lookup_instead_of_replication(spark):
    leaves = [f"leaf{n}" for n in range(1_500)]
    hub_lists = {
        f"head{n}": [
            *(f"head{m}" for m in range(40)),
            *random.Random(n).sample(leaves, 960),
        ]
        for n in range(40)
    }
    leaf_lists = {
        leaf: [hub for hub, friends in hub_lists.items() if leaf in friends]
        for leaf in leaves
    }
    lines = [
        " ".join([person, *friends])
        for person, friends in (hub_lists | leaf_lists).items()
    ]
    lists_df = parse_adjacency(create_lines_df(spark, lines))
    assert split_lists(lists_df)[1].count() == 40
    assert_rows(mutual_friends(lists_df), brute_force.mutual_friends(lines))


def test_nulls_produce_no_pairs(spark):
    lists_df = create_df(
        spark,
        [(None, ["A"]), ("A", None), ("A", [None, "B"])],
        "person string, friends array<string>",
    )
    assert_rows(mutual_friends(lists_df), [("A", "B", 1, ["B"])])
