"""Tests quality metrics against reference SQL and hand-computed values, and boilerplate removal on synthetic lines."""

import pytest

from tallyweave.llm import queries
from tallyweave.llm.quality import QualityThresholds, clean_documents, evaluate_quality
from tallyweave.llm.tables import DOCUMENTS_SCHEMA
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows, recorded_plans
from tests.support.tables import create_df

SCHEMA = "doc_id bigint, source string, text string"
COUNT_ONLY_LIMITS = QualityThresholds(max_documents=3, max_host_percent=100)


def test_sample_documents_match_sql(spark, small_tables):
    assert_matches_sql(
        queries.document_quality(spark, small_tables),
        queries.DOCUMENT_QUALITY_SQL,
        small_tables,
    )


def test_edge_case_documents_match_sql_without_python_udfs(spark, tmp_path):
    texts_with_footer = [
        f"{generate_text(n, 15 + n)}\nPage {n % 10} of 9, all the best!"
        for n in range(14)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_footer,
        f"{LONG_TEXT[:9_000]} {LONG_TEXT[:2_000]}",
    ]
    rows = [
        (n, text, None, [None, "", "site"][n % 3], None) for n, text in enumerate(texts)
    ]
    tables_dir = write_input_table(create_df(spark, rows, DOCUMENTS_SCHEMA), tmp_path)
    with recorded_plans() as plans:
        assert_matches_sql(
            queries.document_quality(spark, tables_dir),
            queries.DOCUMENT_QUALITY_SQL,
            tables_dir,
        )
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_metrics_match_hand_computed_values(spark):
    line = "é\U0001f600 <b>"
    eight_gram = "a b c d e f g h"
    texts = [
        None,
        f"{line}\n\n\n{line}",
        f"{eight_gram} x {eight_gram} i",
        "a " * 9,
        f"{LONG_TEXT} z {LONG_TEXT}",
    ]
    result = evaluate_quality(make_documents(spark, texts))
    metrics = result.select(
        "doc_id", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    expected = [
        (0, 0, 0, 0),
        (4, 4, 1, 0),
        (18, 0, 0, 16),
        (9, 0, 0, 9),
        (120_001, 0, 118, 120_000),
    ]
    assert_rows(metrics, [(n, *row, True) for n, row in enumerate(expected)])
    assert result.filter("doc_id = 1").first()["word_chars"] == 10


def test_lines_are_counted_once_per_document_and_host(spark):
    footers = ["Updated 2021.", "UPDATED  2022", "- updated (2023)", "updated 2024"]
    rows = [
        (n, None, f"{generate_text(n, 30)}\n{footer}\n")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (n, "other", f"{footers[0]}\n{generate_text(n, 30)}\n{footers[0]}")
        for n in (4, 5, 6, 6)
    ]
    cleaned = clean_documents(create_df(spark, rows, SCHEMA), COUNT_ONLY_LIMITS)
    assert_rows(
        cleaned,
        [*((n, None, f"{generate_text(n, 30)}\n") for n in range(4)), *rows[4:]],
    )


def test_removes_lines_with_high_document_frequency_on_small_host(spark):
    rows = [(n, "small", f"menu\n{generate_text(n, 30)}") for n in range(4)]
    rows += [
        (n, "large", "menu\n" * (n < 14) + generate_text(n, 30)) for n in range(10, 30)
    ]
    removed = (
        evaluate_quality(create_df(spark, rows, SCHEMA))
        .filter("removed_words > 0")
        .select("doc_id", "removed_lines")
    )
    assert_rows(removed, [(n, [0]) for n in range(4)])


def test_rejects_documents_with_too_little_text_after_boilerplate_removal(spark):
    body_word_counts = {0: 19, 1: 24, 2: 25, None: 90}
    rows = [
        (n, "site", f"{generate_text('shared', 25)}\n{generate_text(n, length)}")
        for n, length in body_word_counts.items()
    ]
    result = evaluate_quality(create_df(spark, rows, SCHEMA), COUNT_ONLY_LIMITS).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        result,
        [(0, False, False), (1, False, False), (2, False, True), (None, False, True)],
    )


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1, 30)]], ids=["empty table", "clashing names"]
)
def test_cleaning_preserves_input_columns(spark, texts):
    docs = with_conflicting_columns(
        make_documents(spark, texts),
        "host",
        "lines",
        "kept",
        "removed_lines",
        "row_key",
        "serial",
    )
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert cleaned.collect() == docs.collect()
