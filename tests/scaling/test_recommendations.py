"""Tests that partition count, rather than partition size, grows with the number of purchase histories."""

from tallyweave.operators import grouping
from tallyweave.operators.followers import parse_sequences
from tallyweave.operators.recommendations import recommend_for_sequences
from tests.support.compare import assert_rows
from tests.support.tables import create_df, create_lines_df


def test_partition_count_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 30, raising=False)
    sequences = parse_sequences(create_lines_df(spark, ["a b a"] * 50))
    rel_freqs = [("a", "b", 0.75), ("a", "c", 0.25), ("b", "c", 0.5), ("b", "d", 0.5)]
    recommendations = recommend_for_sequences(
        sequences, create_df(spark, rel_freqs, "u string, v string, rel_freq double"), 1
    )
    assert_rows(recommendations.drop("line_id"), [(1, "c", 0.75)] * 50)
    assert recommendations.rdd.getNumPartitions() >= 10
