"""Tests that the shuffle partition count scales with the size of the replicated friend lists."""

from tallyweave.operators import grouping
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.intersections import mutual_friends
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.tables import create_lines_df


def test_partition_count_scales_with_replicated_list_size(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    lines = [
        " ".join(f"p{(n + offset) % 25}" for offset in (0, -2, -1, 1, 2))
        for n in range(25)
    ]
    pairs = mutual_friends(parse_adjacency(create_lines_df(spark, lines)))
    assert_rows(pairs, brute_force.mutual_friends(lines))
    assert pairs.rdd.getNumPartitions() >= 10
