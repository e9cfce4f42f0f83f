"""Tests that nodes are assigned to communities without reshuffling the edge blocks."""

import re
from itertools import permutations

import pytest

from tallyweave.operators import blocks
from tallyweave.operators.graph import modularity
from tallyweave.operators.grouping import sum_by
from tests.support.compare import recorded_plans, collect_rows
from tests.support.tables import create_df


def test_multi_block_local_moving_reports_exact_modularity_without_grouping_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 15)
    edges = [
        (a, b, 5) for clique in ("abcd", "wxyz") for a, b in permutations(clique, 2)
    ]
    edges += [("a", "z", 1), ("z", "a", 1), ("b", "b", 4)]
    edges_df = create_df(spark, edges, "node string, other string, n bigint")
    total_weight = sum(n for *_, n in edges)
    with recorded_plans() as plans:
        assignments, score = modularity._run_local_moving(
            sum_by(edges_df, ["node"]).toDF("node", "weight"),
            edges_df,
            total_weight,
            0.05,
        )
    communities = dict(collect_rows(assignments))
    internal_fraction = (
        sum(n for a, b, n in edges if communities[a] == communities[b]) / total_weight
    )
    null_model_fraction = sum(
        (sum(n for a, _, n in edges if communities[a] == label) / total_weight) ** 2
        for label in set(communities.values())
    )
    assert score == pytest.approx(internal_fraction - null_model_fraction)
    assert len(set(communities.values())) < len(communities) == 8
    assert not any(re.search(r"keys=\[node#\d+, joined#", plan) for plan in plans)
