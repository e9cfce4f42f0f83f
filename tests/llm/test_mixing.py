"""Test source mixing against hand-computed targets, fixed sample sizes and expected sampling probabilities."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from tallyweave.llm import queries
from tallyweave.llm.mixing import apply_mix, cyclic_weights, plan_mix, with_copies
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows, settings
from tests.support.tables import create_df, read_records

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"


def weights(spark, **by_source: float):
    return create_df(spark, by_source.items(), "source string, weight double")


def test_assigns_weights_to_sources_in_code_point_order(spark):
    sources = ["", "B", "a10", "a9", "\uffee", "\U0001f600", None]
    docs = create_df(spark, zip(sources[::-1] * 2), "source string")
    assert_rows(
        cyclic_weights(docs, (5, 2, 1)),
        zip(sources, [5.0, 2.0, 1.0, 5.0, 2.0, 1.0, 5.0]),
    )


@pytest.mark.parametrize(
    "volume, targets",
    [(1.0, [20, 200, 800, 0]), (0.01, [5.1, 4.08, 1.02, 0]), (9, [20, 200, 1780, 0])],
)
def test_redistributes_excess_from_capped_sources(spark, volume, targets):
    docs = create_df(
        spark,
        [(1, "a", 10), (2, "b", 100), (3, "c", 890), (4, "unweighted", 20)],
        TOKEN_COUNT_SCHEMA,
    )
    plan = plan_mix(
        docs, weights(spark, a=5, b=4, c=1, absent=3), volume=volume, size=col("tokens")
    )
    assert_rows(
        with_copies(docs, plan).select("doc_id", "target"),
        enumerate(map(float, targets), 1),
    )


def test_source_totals_are_within_half_a_document_of_targets(spark, medium_tables):
    mix = queries.source_mix(spark, medium_tables)
    sizes = [
        (row["doc_id"], len(split_words(row["text"])))
        for row in read_records(medium_tables, "documents")
    ]
    assert_rows(mix.select("doc_id", "size"), sizes)
    source_stats = collect_rows(
        mix.groupBy("source").agg(
            F.max("target"), F.sum("taken"), F.max("size"), F.max("copies")
        )
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        1.5 * sum(size for _, size in sizes)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 and max_copies <= 2
        for _, target, sampled_size, max_size, max_copies in source_stats
    )


def test_sample_has_fixed_size_and_weighted_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "'a' as source", "1 + id % 4 as merit"
    )
    plan = plan_mix(
        docs, weights(spark, a=1), volume=0.875, size=lit(1), importance=col("merit")
    )
    by_importance = with_copies(docs, plan).groupBy("expected_copies")
    by_importance = by_importance.agg(
        avg("copies"), F.min("copies"), F.max("copies"), F.sum("copies")
    )
    expected, mean_copies, min_copies, max_copies, total_copies = zip(
        *sorted(collect_rows(by_importance))
    )
    assert expected == pytest.approx((0.35, 0.7, 1.05, 1.4))
    assert mean_copies == pytest.approx(expected, abs=0.02)
    assert (min_copies, max_copies, sum(total_copies)) == (
        (0, 0, 1, 1),
        (1, 1, 2, 2),
        17_500,
    )


def test_samples_documents_with_lowest_odds_ratios(spark):
    docs = spark.range(300).selectExpr(
        "id as doc_id", "'a' as source", "1 + id % 7 as merit"
    )
    plan = plan_mix(
        docs, weights(spark, a=1), volume=0.3, size=lit(1), importance=col("merit")
    )
    sampled = with_copies(
        docs.withColumn("u", plan.measures["draw"]), plan
    ).withColumnRenamed("expected_copies", "p")
    assert (
        collect_rows(
            sampled.orderBy(expr("u / (1 - u) / (p / (1 - p))")).select("copies")
        )
        == [(1,)] * 90 + [(0,)] * 210
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(1)
    docs = create_df(
        spark,
        [(n, "ab"[n % 3 == 0], rng.randrange(50)) for n in range(600)],
        TOKEN_COUNT_SCHEMA,
    )

    def draw_sample(df, seed: int) -> list[tuple]:
        plan = plan_mix(df, weights(spark, a=1, b=1), size=col("tokens"), seed=seed)
        return sorted(collect_rows(with_copies(df, plan).select("doc_id", "copies")))

    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        repartitioned_sample = draw_sample(docs.repartition(7), seed=0)
    assert (
        repartitioned_sample == draw_sample(docs, seed=0) != draw_sample(docs, seed=1)
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "blank", " "),
        (None, None, LONG_TEXT),
        *[(3, "twins", "a b")] * 4,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, source string, text string"),
        "size",
        "copies",
        "weight",
    )
    source_weights = create_df(
        spark,
        [(None, 60_001), ("twins", 7), ("blank", None)],
        "source string, weight double",
    )
    mixed = apply_mix(docs, plan_mix(docs, source_weights))
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.select("doc_id", "copies"), [(None, "extra"), *[(3, "extra")] * 4]
    )


def test_empty_table(spark):
    docs = make_documents(spark, [])
    assert apply_mix(docs, queries.plan_standard_mix(docs)).isEmpty()
