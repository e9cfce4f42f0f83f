"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector *binds* its letters by rotating their vectors
by position and multiplying them. A text vector *bundles* its trigrams by summing them, and a language prototype
bundles its texts. Each text is assigned the language whose prototype has the highest cosine similarity (Joshi,
Halseth and Kanerva, "Language geometry using random indexing").

Text is lowercased, and each run of non-letters collapses to one separator. A trigram that occurs n times in a
text has weight 1 + floor(log2 n), so a repeated line cannot dominate the vector. Vectors are integer-valued,
which makes the results independent of partitioning.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tallyweave.llm.columns import with_struct_fields
from tallyweave.llm.workers import (
    decode_texts,
    prepare_workers,
    splitmix64,
    iter_text_chunks,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are collected to the driver and sent to every task: at most 16 MB with the default dimensions.
MAX_LANGUAGES = 1000

_GRAM_LENGTH = 3
_LETTER_BITS = 21
_GAP = ord(" ")
_TEXTS_AT_ONCE = 256
_GRAMS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language labels in ascending order, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(
    labeled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the ``text`` column, ignoring rows with a null label or no letters.

    Raises ValueError if there are more than ``MAX_LANGUAGES`` labels.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"]):
                labels = batch["lang"].slice(offset, len(texts)).dictionary_encode()
                chunk_sums = encode_texts(
                    decode_texts(texts), dimensions, into=labels.indices.to_numpy()
                )
                for language, vector in zip(labels.dictionary.to_pylist(), chunk_sums):
                    sums[language] = sums.get(language, 0) + vector.astype(np.int64)
                offset += len(texts)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    prepare_workers(labeled_docs.sparkSession)
    examples = labeled_docs.filter("lang is not null").select("lang", "text")
    partial_sums = examples.mapInArrow(
        sum_vectors_by_language, "lang string, vector array<bigint>"
    )
    totals = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = totals.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"]
    )
    prototypes = dict(vectors.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        tuple(prototypes),
        np.array(list(prototypes.values()), np.float64).reshape(-1, dimensions),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to the predicted language's prototype, clipped at 0.

    Each row is classified independently on its full ``text``. Ties resolve to the first language. Texts with no
    letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    unit_prototypes = profiles.prototypes / np.linalg.norm(
        profiles.prototypes, axis=1, keepdims=True
    )

    def classify(texts: pa.Array) -> pa.Array:
        vectors = encode_texts(decode_texts(texts), unit_prototypes.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        similarities = np.round(
            vectors @ unit_prototypes.T / np.maximum(norms, 1)[:, None], 9
        )
        # The extra column represents und. It lies outside the cosine range, so it is selected only for zero vectors.
        best_indices = np.column_stack(
            [similarities, np.where(norms > 0, -2, 2)]
        ).argmax(axis=1)
        scores = similarities.max(axis=1, initial=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels[best_indices], pa.string()), scores],
            ["lang_pred", "score"],
        )

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classify(chunk)
                for chunk in iter_text_chunks(texts, max_rows=_TEXTS_AT_ONCE)
            ]
        )

    prepare_workers(docs.sparkSession)
    return with_struct_fields(docs, predict_language("text"))


def encode_texts(
    texts: list[str], dimensions: int, into: np.ndarray | None = None
) -> np.ndarray:
    """Encode each text as a row vector. If ``into`` maps texts to output rows, sum the vectors for each row."""
    into = np.arange(len(texts)) if into is None else into
    n_rows = int(into.max()) + 1
    trigrams, text_indices = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_indices,
        return_counts=True,
    )
    columns = pair_keys // len(texts)
    rows = into[pair_keys % len(texts)]
    weights = np.frexp(counts)[1]

    vectors = np.zeros((n_rows, dimensions))
    for start in range(0, len(vocabulary), _GRAMS_AT_ONCE):
        block = vocabulary[start : start + _GRAMS_AT_ONCE]
        span = slice(*np.searchsorted(columns, [start, start + len(block)]))
        flat_indices = rows[span] * len(block) + columns[span] - start
        matrix = (
            np.bincount(flat_indices, weights[span], n_rows * len(block))
            .reshape(n_rows, -1)
            .astype(np.float32)
        )
        nonzero_rows = matrix.any(axis=1)
        vectors[nonzero_rows] += matrix[nonzero_rows] @ _encode_trigrams(
            block, dimensions
        )
    return vectors


def packed_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector as packed bits, where a set bit represents -1."""
    seeds = (code_points.astype(np.uint64)[:, None] << np.uint64(32)) + np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return splitmix64(splitmix64(seeds)).astype("<u8").view(np.uint8)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as vectors. Each rotation shifts by 8 bits, and multiplication is XOR on packed bits."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(_GRAM_LENGTH):
        code_points, inverse = np.unique(
            (trigrams >> (_LETTER_BITS * position)) % (1 << _LETTER_BITS),
            return_inverse=True,
        )
        packed_vectors ^= np.roll(
            packed_letter_vectors(code_points, dimensions), position, axis=1
        )[inverse]
    return (1 - 2 * np.unpackbits(packed_vectors, axis=1).view(np.int8)).astype(
        np.float32
    )


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams (three packed code points each) and their text indices, skipping texts with no letters."""
    lowercase_table, is_letter = _build_char_tables()
    lengths = np.array([len(text) + 2 for text in texts])
    starts = lengths.cumsum() - lengths
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    symbols = lowercase_table.take(code_points)

    keep_mask = np.append(True, (symbols[1:] != _GAP) | (symbols[:-1] != _GAP))
    keep_mask[starts] = True
    keep_mask &= np.logical_or.reduceat(is_letter.take(code_points), starts).repeat(
        lengths
    )
    symbols = symbols[keep_mask]
    text_indices = np.arange(len(texts), dtype=np.int32).repeat(lengths)[keep_mask]

    trigrams = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    within_text = text_indices[:-2] == text_indices[2:]
    return trigrams[within_text], text_indices[2:][within_text]


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables indexed by code point.

    The lowercase table maps everything except letters and combining marks to the separator.
    """
    lowercase_table = np.full(sys.maxunicode + 1, _GAP, np.int64)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    # Only the first four Unicode planes contain letters.
    for code_point in range(4 << 16):
        if (major_category := category(chr(code_point))[0]) in "LM":
            lowercase_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                major_category == "L",
            )
    return lowercase_table, is_letter
