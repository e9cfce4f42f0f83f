"""Test bottom-k sketch estimates against exact shingle sets."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyweave.llm import fingerprints
from tallyweave.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    estimate_jaccard,
    compute_sketch,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, get_executed_plan, collect_rows
from tests.support.tables import create_df


def shingles(text: str | None) -> set[tuple]:
    tokens = split_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def compute_exact_metrics(a: str | None, b: str | None) -> tuple[float, float, float]:
    x, y = shingles(a), shingles(b)
    return (
        len(x & y) / len(x | y) if x | y else 1.0,
        len(x & y) / len(x) if x else 1.0,
        float(len(x)),
    )


def estimate_metrics(spark, pairs: list[tuple], k: int) -> list[tuple]:
    sketches = create_df(spark, pairs, "a string, b string").select(
        compute_sketch("a", k).alias("a"), compute_sketch("b", k).alias("b")
    )
    return collect_rows(
        sketches.select(
            estimate_jaccard("a", "b", k),
            estimate_containment("a", "b", k),
            estimate_distinct_count("a", k),
        )
    )


def test_estimates_are_exact_when_set_fits_in_sketch(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100),
        replace_random_words(generate_text(1, 100), 2, 5),
        generate_text(1, 40),
    ]
    pairs = list(product(texts, repeat=2))
    assert estimate_metrics(spark, pairs, k=128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    half = LONG_TEXT[: len(LONG_TEXT) // 2]
    pairs = [
        (LONG_TEXT, half),
        (half, LONG_TEXT),
        (LONG_TEXT, replace_random_words(LONG_TEXT, 1, 3_000)),
        (half, generate_text(-1, 9_000)),
    ]
    for (jaccard, containment, distinct_count), pair in zip(
        estimate_metrics(spark, pairs, k=1024), pairs
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.05
        )
        assert distinct_count == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.1)


def test_containment_in_much_longer_text_is_null(spark):
    assert (
        estimate_metrics(spark, [("just a few words", LONG_TEXT)], k=16)[0][1] is None
    )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    tokens = split_words(LONG_TEXT)
    chunks = [
        ("long", " ".join(tokens[start : start + 704]))
        for start in range(0, len(tokens), 700)
    ]
    rows = [*chunks, *chunks[:3], (None, "only part"), ("blank", None)]
    sketches = fingerprints.with_fingerprints(
        create_df(spark, rows, "hash string, text string")
    )
    full_texts = create_df(
        spark, [("long", LONG_TEXT), *rows[-2:]], "hash string, text string"
    )
    assert_rows(
        fingerprints.merge_sketches(sketches, ["hash"]),
        collect_rows(full_texts.select("hash", compute_sketch("text"))),
    )

    split_df = create_df(
        spark,
        [(" ".join(tokens[:904]), " ".join(tokens[900:]), LONG_TEXT)],
        "a string, b string, c string",
    )
    assert split_df.select(
        fingerprints.merge(compute_sketch("a"), compute_sketch("b"))
        == compute_sketch("c")
    ).first()[0]


def test_sketch_round_trips_through_hex(spark):
    sketches = fingerprints.with_fingerprints(
        make_documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 60)])
    )
    assert sketches.filter(
        fingerprints.from_hex(fingerprints.to_hex("sketch")) != col("sketch")
    ).isEmpty()


def test_preserves_other_columns_and_avoids_python_udfs(spark):
    sketches = fingerprints.with_fingerprints(
        with_conflicting_columns(
            make_documents(spark, ["a b", "a b"]), "sketch", "N_SHINGLES"
        )
    )
    assert_rows(
        sketches.select("row", "`a.b c`", "n_shingles"), [("extra", "extra", 1.0)] * 2
    )
    assert sketches.select("sketch").distinct().count() == 1
    assert "Python" not in get_executed_plan(sketches)


def test_empty_table(spark):
    assert fingerprints.merge_sketches(
        fingerprints.with_fingerprints(make_documents(spark, [])), ["source"]
    ).isEmpty()
