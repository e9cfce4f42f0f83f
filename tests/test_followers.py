"""Test each follower count implementation against the forward window definition."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import posexplode

from tallyweave.operators import followers, patterns, stripes, windows
from tallyweave.operators.histories import count_history_pairs
from tests.support import brute_force
from tests.support.compare import assert_rows, settings
from tests.support.tables import EDGE_CASE_SEQUENCES, create_df, create_lines_df

RANDOM = random.Random(7)
LINES = [
    *EDGE_CASE_SEQUENCES,
    *(" ".join(RANDOM.choices("ABCDEFG", k=RANDOM.randrange(15))) for _ in range(60)),
    " ".join(f"i{int(RANDOM.paretovariate(0.4)) % 200}" for _ in range(500)),
]
SEQUENCES = [brute_force.fields(line) for line in LINES]
PAIR_COUNTS = [(u, v, n) for (u, v), n in brute_force.pair_counts(SEQUENCES).items()]


@pytest.fixture(scope="module")
def sequences(spark):
    return followers.parse_sequences(create_lines_df(spark, LINES))


def test_parse_sequences(sequences):
    assert_rows(sequences, enumerate(SEQUENCES))


def test_window_ends_before_next_occurrence_of_item(spark):
    pairs = windows.build_neighbor_pairs(
        followers.parse_sequences(create_lines_df(spark, ["A B A C"]))
    )
    assert_rows(pairs.select("pos", "v_pos"), [(0, 1), (1, 2), (1, 3), (2, 3)])


def test_pair_counts(sequences):
    assert_rows(followers.pair_counts(sequences), PAIR_COUNTS)
    assert_rows(
        windows.build_neighbor_pairs(sequences).groupBy("u", "v").count(), PAIR_COUNTS
    )


def test_null_arrays_and_items_are_skipped(spark):
    with_nulls = create_df(
        spark, [(None,), ([None],), (["A", None, "B"],)], "items array<string>"
    )
    assert_rows(followers.pair_counts(with_nulls), [("A", "B", 1)])
    assert_rows(windows.build_neighbor_pairs(with_nulls), [(0, "A", 1, "B")])


def test_merged_occurrence_stripes_match_direct_counts(sequences):
    expected_stripes = brute_force.stripes(SEQUENCES)
    occurrences = Counter(item for items in SEQUENCES for item in items[:-1])
    expected = [
        (u, n, sorted(expected_stripes.get(u, {}).items()))
        for u, n in occurrences.items()
    ]
    assert_rows(
        stripes.merge_stripes(windows.build_occurrence_stripes(sequences)), expected
    )
    assert_rows(
        stripes.count_stripes(sequences), [(u, stripe) for u, _, stripe in expected]
    )


@pytest.mark.parametrize("chunk_size", [1, 9, 1_000])
def test_history_pair_counts_are_independent_of_chunk_size(
    spark, sequences, chunk_size
):
    events = sequences.select("line_id", posexplode("items").alias("pos", "item"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = count_history_pairs(
            events, history=["line_id"], order=["pos"], chunk_size=chunk_size
        )
    assert_rows(counts, PAIR_COUNTS)


def test_frequent_patterns(spark):
    short_seqs = [items for items in SEQUENCES if 0 < len(items) < 20]
    sequences_df = create_df(spark, zip([*short_seqs, []]), "items array<string>")

    def get_expected_patterns(
        transactions: list[list[str]], lengths: range
    ) -> list[tuple]:
        support = Counter(
            pattern
            for items in transactions
            for k in lengths
            for pattern in set(combinations(items, k))
        )
        return [
            (" ".join(p), len(p), n, n / len(short_seqs))
            for p, n in support.items()
            if n * 12 >= len(short_seqs)
        ]

    assert_rows(
        patterns.mine_frequent_subsequences(sequences_df, 4, min_lines=2, one_in=12),
        get_expected_patterns(short_seqs, range(2, 5)),
    )
    baskets = [sorted(set(items)) for items in short_seqs]
    assert_rows(
        patterns.mine_frequent_itemsets(sequences_df, 3, min_lines=2, one_in=12),
        get_expected_patterns(baskets, range(2, 4)),
    )
