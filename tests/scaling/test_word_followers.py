"""Tests that partition count, rather than partition size, grows with the input and that hot keys span partitions."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tallyweave.operators import grouping
from tallyweave.operators.followers import (
    pair_counts,
    parse_sequences,
    top_followers,
    window_totals,
)
from tallyweave.plans.text import WORD_RELATIVE_FREQ_SQL, word_relative_freq
from tallyweave.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    collect_rows,
)
from tests.support.tables import (
    EDGE_CASE_SEQUENCES,
    make_timestamp,
    create_df,
    create_lines_df,
)


def test_partition_count_scales_with_pair_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    lines = [
        *(" ".join(f"w{n + offset}" for offset in range(12)) for n in range(15)),
        None,
        "",
        "one",
        "a a",
        "a a",
    ]
    rows = [(n, 1, None, make_timestamp(0), line) for n, line in enumerate(lines)]
    pq.write_table(
        create_df(spark, rows, SCHEMAS["text_lines"]).toArrow(),
        tmp_path / "text_lines.parquet",
    )
    result = word_relative_freq(spark, str(tmp_path))
    assert_matches_sql(result, WORD_RELATIVE_FREQ_SQL, str(tmp_path))
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(u#\d+, (\d+)\)", get_executed_plan(result)
                ),
            )
        )
        >= 10
    )


def test_counts_and_relative_frequencies_for_edge_case_and_duplicate_lines(spark):
    long_line = " ".join(random.Random(5).choices([f"i{n}" for n in range(90)], k=200))
    lines = [
        *EDGE_CASE_SEQUENCES,
        *EDGE_CASE_SEQUENCES,
        None,
        long_line,
        *["A B A C"] * 500,
    ]
    sequences = parse_sequences(create_lines_df(spark, lines))
    totals = window_totals(sequences)
    counts = pair_counts(sequences, totals=totals)
    assert_rows(
        counts,
        [
            (u, v, n)
            for (u, v), n in brute_force.pair_counts(
                map(brute_force.fields, lines)
            ).items()
        ],
    )
    assert_rows(
        top_followers(counts, 3, totals=totals),
        collect_rows(top_followers(pair_counts(sequences), 3)),
    )


def test_skips_null_items_and_preserves_null_grouping_keys(spark):
    rows = [
        (1, None),
        (1, []),
        (1, [None]),
        (1, ["A", None, "B"]),
        (None, [None, "A", "B", "C"]),
    ]
    sequences = create_df(spark, rows, "day int, items array<string>")
    totals = window_totals(sequences)
    assert_rows(totals, [("A", 3, 2), ("B", 1, 2), ("C", 0, 1)])
    expected = [
        (1, "A", "B", 1),
        (None, "A", "B", 1),
        (None, "A", "C", 1),
        (None, "B", "C", 1),
    ]
    assert_rows(pair_counts(sequences, ["day"], totals=totals), expected)
    assert_rows(
        pair_counts(sequences.limit(0), totals=window_totals(sequences.limit(0))), []
    )


def test_hot_key_is_spread_across_partitions(spark):
    sequences = parse_sequences(
        create_lines_df(spark, [f"the w{n}" for n in range(200)])
    )
    counts = pair_counts(sequences, totals=window_totals(sequences))
    partition_sizes = [
        n for _, n in collect_rows(counts.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200
    assert max(partition_sizes) < 100
