"""Test language profiles against a reference implementation and on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyweave.llm import language, queries
from tallyweave.llm.language import (
    encode_texts,
    fit_profiles,
    identify_languages,
    packed_letter_vectors,
)
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import create_df, read_records

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"latin": "aeinrst", "greek": "αεικνοτ", "han": "一二三人大小中"}


@pytest.fixture(scope="module")
def profiles(spark):
    examples = [
        (lang, generate_text(n, 300, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    examples += [(None, generate_text(1, 300)), ("blank", None), ("blank", "123 ...")]
    return fit_profiles(create_df(spark, examples, "lang string, text string"))


def test_encoding_is_weighted_sum_of_trigram_vectors():
    def encode_letter(character: str, position: int) -> np.ndarray:
        bits = np.unpackbits(
            packed_letter_vectors(np.array([ord(character)]), 128)
        ).astype(int)
        return np.roll(1 - 2 * bits, 8 * position)

    def compute_expected_encoding(text: str) -> np.ndarray:
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        trigrams = Counter(zip(padded, padded[1:], padded[2:]))
        weighted_vectors = (
            n.bit_length()
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), n in trigrams.items()
        )
        return sum(weighted_vectors, np.zeros(128))

    texts = [
        "",
        "a",
        "Ab, ab; AB ab ab!",
        "12 -",
        " Éß 中文 \U00020000 ",
        generate_text(1, 500),
    ]
    assert np.array_equal(
        encode_texts(texts, 128), [compute_expected_encoding(text) for text in texts]
    )


def test_classifies_held_out_documents_accurately(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(medium_tables, "documents")
    }
    rows = collect_rows(queries.document_languages(spark, medium_tables))
    assert {doc_id: held_out for doc_id, held_out, *_ in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in labels
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, profiles):
    mostly_han = f"{generate_text(0, 40, ALPHABETS['latin'])} {generate_text(1, 200_000, ALPHABETS['han'])}"
    uppercase_greek = generate_text(9, 20, ALPHABETS["greek"]).upper()
    unknown = generate_text(2, 99, "xyzq")
    texts = [None, "", "12 \U0001f600 \u0301", uppercase_greek, mostly_han, unknown]
    rows = collect_rows(
        identify_languages(make_documents(spark, texts), profiles).select(
            "lang_pred", "score"
        )
    )
    assert profiles.languages == ("greek", "han", "latin")
    assert rows[:3] == [("und", 0.0)] * 3
    assert [predicted for predicted, _ in rows[3:5]] == ["greek", "han"]
    assert rows[5][1] < 0.1 < rows[3][1]


def test_results_do_not_depend_on_partitions_or_other_columns(spark, profiles):
    docs = make_documents(
        spark, [generate_text(n % 40, 50, ALPHABETS["latin"]) for n in range(80)]
    )
    expected = collect_rows(
        identify_languages(docs.coalesce(1), profiles).select("doc_id", "score")
    )
    predictions = identify_languages(
        with_conflicting_columns(docs.repartition(7), "score", "lang_pred"), profiles
    )
    assert_rows(predictions.select("doc_id", "score"), expected, tolerance=0)


def test_breaks_ties_by_language_sort_order(spark):
    identical_docs = create_df(
        spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    assert_rows(
        identify_languages(identical_docs, fit_profiles(identical_docs)).select(
            "lang_pred", "score"
        ),
        [("a", 1.0)] * 2,
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_profiles = fit_profiles(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), empty_profiles).isEmpty()
    assert_rows(
        identify_languages(make_documents(spark, ["words"]), empty_profiles).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(spark.range(3).selectExpr("string(id) as lang", "'text' as text"))
