"""Test near-duplicate grouping against an all-pairs SQL reference, and unit test its components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import near_duplicates, queries
from tallyweave.llm.clusters import merge_clusters
from tallyweave.llm.minhash import shingle_sets, compute_signature
from tallyweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import create_df


def make_edge_case_texts() -> list[str | None]:
    """Build groups where star pairing alone misses edges: variants without their original, a chain, and templated texts."""
    rng = random.Random(1)
    original = generate_text("original", 120)
    chain_tokens = split_words(generate_text("river", 400))
    variants = [
        replace_random_words(original, n, rng.randint(1, 4)) for n in range(120)
    ]
    outliers = [
        replace_random_words(replace_random_words(original, -n // 2, 5), n, 1)
        for n in range(1, 21)
    ]
    chain = [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 9)]
    templated = [
        f"{generate_text('template', 80)} {generate_text(n, rng.randint(8, 30))}"
        for n in range(80)
    ]
    texts = [
        *variants,
        *outliers,
        *chain,
        *templated,
        *variants[:9],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


def test_fixture_documents_match_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_tables),
        queries.NEAR_DUPLICATES_SQL,
        medium_tables,
    )


def test_edge_case_groups_match_reference_sql(spark, tmp_path):
    tables_dir = write_input_table(
        make_documents(spark, make_edge_case_texts()), tmp_path
    )
    assert_matches_sql(
        queries.near_duplicates(spark, tables_dir),
        queries.NEAR_DUPLICATES_SQL,
        tables_dir,
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = split_words(generate_text(1, 104))
    below_threshold = split_words(generate_text(2, 104))
    same_prefix = LONG_TEXT[:250_000] + generate_text(3, 20_000)
    texts = [
        *map(
            " ".join,
            (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
        ),
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 1, 500),
        same_prefix,
    ]
    groups = near_duplicate_groups(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows(groups, enumerate([0, 0, 2, 3, 4, 4, 6]))


def test_comparisons_scale_linearly_with_group_size(spark, monkeypatch):
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(candidates, *args):
        comparison_counts.append(
            candidates.select("node", "partner").distinct().count()
        )
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    original = generate_text("original", 150)
    variants = [original, *(replace_random_words(original, n, 3) for n in range(999))]
    templated = [
        f"{generate_text('template', 100)} {generate_text(n, 30)}" for n in range(1_000)
    ]
    assert (
        near_duplicate_groups(make_documents(spark, variants + templated))
        .filter("kept")
        .count()
        == 1_001
    )
    assert sum(comparison_counts) < 20 * 2_000


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        (None, text),
        (7, text),
        (7, text),
        (8, text),
        (9, other_text),
        (10, None),
        (11, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "kept", "node", "digest"
    )
    expected_groups = (
        [(None, 46, None, True)] * 2
        + [(7, 46, 7, True)] * 2
        + [(8, 46, 7, False), (9, 46, 9, True)]
    )
    assert_rows(
        near_duplicate_groups(docs),
        [*expected_groups, (10, 0, 10, True), (11, 0, 11, True)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "kept"),
        [(n, "extra") for n in (None, None, 7, 9, 10, 11)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [12, 60, 900])
def test_densified_signatures_approximate_jaccard_similarity(length):
    match_rates, similarities = [], []
    for seed in range(150):
        text = generate_text(seed, length)
        a, b = shingle_sets(
            pa.array([text, replace_random_words(text, seed, length // 12)]), width=2
        )
        assert np.isin(compute_signature(a, 160), a).all()
        match_rates.append(
            np.mean(compute_signature(a, 160) == compute_signature(b, 160))
        )
        similarities.append(len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
    assert np.mean(match_rates) == pytest.approx(np.mean(similarities), abs=0.015)
    assert np.std(np.subtract(match_rates, similarities)) < 0.06


@pytest.mark.parametrize("links_per_task", [0, 20, 1_000])
def test_merged_clusters_do_not_depend_on_links_per_task(spark, links_per_task):
    clusters = spark.range(100).selectExpr("id as node", "id as cluster")
    links = spark.range(87).selectExpr("id as a", "id + 3 as b")
    labels = dict(collect_rows(merge_clusters(clusters, links, links_per_task)))
    assert all(
        labels[node] == (labels[node % 3] if node < 90 else node) for node in range(100)
    )
    assert len(set(labels.values())) == 13
