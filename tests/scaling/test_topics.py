"""Tests that the topic model is fitted without reshuffling the count matrix blocks."""

import math

import numpy as np

from tallyweave.models import topics
from tallyweave.operators import blocks
from tests.support.compare import assert_rows, recorded_plans
from tests.support.tables import create_df


def test_multi_block_em_matches_reference_without_joins(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 40)
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 3, (12, 14))
    mixtures = rng.dirichlet([1, 1], 12)
    entries = [
        (int(file_id), f"w{word_id}", int(counts[file_id, word_id]))
        for file_id, word_id in np.argwhere(counts)
    ]
    initial_mixtures = create_df(
        spark, list(enumerate(mixtures.tolist())), "row bigint, mixture array<double>"
    )
    with blocks.block_matrix(
        create_df(spark, entries, "file_id bigint, word string, n bigint"), len(entries)
    ) as matrix:
        words = matrix.routes().selectExpr("*", "0.5D as rarity")
        with recorded_plans() as plans:
            fitted, _, n_iterations = topics._run_em(
                matrix,
                initial_mixtures,
                words,
                topics=2,
                smoothing=0.1,
                tolerance=math.e,
            )

    expected_counts = counts.T / 2 @ mixtures
    for _ in range(n_iterations):
        probabilities = (expected_counts + 0.1) / (expected_counts + 0.1).sum(axis=0)
        mixtures = (
            mixtures
            * (counts / (mixtures @ probabilities.T) @ probabilities)
            / counts.sum(axis=1)[:, None]
        )
        expected_counts = probabilities * (
            (counts / 2 / (mixtures @ probabilities.T)).T @ mixtures
        )
    assert_rows(
        fitted.selectExpr("file_id", "mixture[0]"), enumerate(mixtures[:, 0].tolist())
    )
    assert matrix.n_blocks > 2 and n_iterations == 2
    assert not any("Join" in plan for plan in plans)
