"""Tests that each pipeline stage handles its targeted test records and leaves other records unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyweave.llm.tables import DOCUMENTS_SCHEMA
from tallyweave.sources.scratch import materialize
from tests.llm.corpus import (
    write_input_table,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.tables import create_df

CLEAN_DOCS = [
    (n, generate_text(n, 100, "aeinrst"), "en", [None, "a", "b"][n % 3], 1)
    for n in range(30)
]
CLEAN_DOCS += [(None, generate_text("long", 30_000, "aeinrst"), "en", "a", None)]
# The email address is synthetic.
DIRTY_DOCS = [
    (40, None, None, None, None),
    (41, "12345 ... 678", "en", "a", 1),
    (42, generate_text(42, 100, "жзклмнп"), None, "a", 1),
    (43, CLEAN_DOCS[0][1].upper(), "en", "b", 1),
    (44, replace_random_words(CLEAN_DOCS[1][1], 44, 1), "en", "b", 1),
    CLEAN_DOCS[2],
    (45, f"{generate_text(45, 100, 'aeinrst')} ann@mail.example", None, "a", 1),
]


@pytest.fixture(scope="module")
def results(spark):
    docs = create_df(spark, CLEAN_DOCS + DIRTY_DOCS, DOCUMENTS_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = stage_outputs[name] = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "kept", "spans", "copies"),
                "",
            )
        )
    return stage_outputs


def test_intermediate_stages_return_document_columns(results):
    assert all(
        tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for docs in list(results.values())[:-1]
    )


def test_language_id_drops_unknown_languages(results):
    labelled_doc = (45, DIRTY_DOCS[6][1], "en", "a", 1)
    assert Counter(collect_rows(results["language_id"])) == Counter(
        [*CLEAN_DOCS, *DIRTY_DOCS[3:6], labelled_doc]
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    assert Counter(row[0] for row in collect_rows(results["near_dedup"])) == Counter(
        [*range(30), None, 45]
    )


def test_masks_only_pii(results):
    masked_text = f"{generate_text(45, 100, 'aeinrst')} [EMAIL]"
    assert Counter(collect_rows(results["pii"])) == Counter(
        [*CLEAN_DOCS, (45, masked_text, "en", "a", len(masked_text))]
    )


def test_mixing_upsamples_rows_and_every_copy_is_packed(results):
    row_counts = Counter(collect_rows(results["mixing"]))
    assert (
        set(row_counts) <= set(collect_rows(results["pii"]))
        and max(row_counts.values()) == 2
    )
    first_pieces = collect_rows(results["packing"].filter("start = 0").select("doc_id"))
    assert Counter(first_pieces) == Counter(row[:1] for row in row_counts.elements())


def test_pipeline_end_to_end(spark, small_tables):
    packed = corpus_pipeline.run(spark, small_tables)
    assert (
        packed.selectExpr("sum(length) / 1024 / count(distinct sequence_id)").first()[0]
        > 0.97
    )


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_table(make_documents(spark, []), tmp_path)
    ).isEmpty()
