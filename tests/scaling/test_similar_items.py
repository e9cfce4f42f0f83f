"""Tests that exact cosine similarities are computed without shuffling a row per candidate and follower."""

import re

from tallyweave.operators import blocks, similar_items
from tests.support import brute_force
from tests.support.compare import assert_rows, get_executed_plan
from tests.support.tables import create_df


def test_multi_block_dot_products_do_not_join_on_follower(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 70)
    monkeypatch.setattr(similar_items, "FOLLOWERS_PER_PART", 4)
    vectors = {
        f"item{n}": {
            f"own{n}": 1,
            **{f"{n % 3}-{m}": 5 + (n * m) % 2 for m in range(10 + n % 2)},
        }
        for n in range(15)
    }
    entries = [(u, *entry) for u, vector in vectors.items() for entry in vector.items()]
    result = similar_items.find_similar_items(
        create_df(spark, entries, "u string, v string, n bigint"), min_total=1
    )
    assert not re.search(r"Join \[.*\bv#", get_executed_plan(result))
    assert_rows(
        result,
        [
            (*pair, cosine)
            for pair, cosine in brute_force.similar_items(vectors, 0.8).items()
        ],
    )
