"""Tests that sequence packing preserves every token and matches a reference best-fit decreasing implementation."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweave.llm import queries, tokens
from tallyweave.llm.packing import (
    Piece,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tallyweave.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import create_df, read_records


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: as_bytes(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    fragments = [
        *"     \n\t\r\v\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000àé中\U0001f600ab1.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
        ]
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]) == expected
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    window, lengths = case
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if not (
            candidates := [
                capacity for capacity in remaining_capacities if capacity >= length
            ]
        ):
            remaining_capacities.append(window)
        remaining_capacities[
            remaining_capacities.index(min(candidates, default=window))
        ] -= length
    packed = best_fit_decreasing(
        [Piece(n, 0, length, length, b"") for n, length in enumerate(lengths)], window
    )
    assert sorted(
        window - sum(piece.length for piece in pieces) for pieces in packed
    ) == sorted(remaining_capacities)
    assert sorted(piece.doc_id for pieces in packed for piece in pieces) == list(
        range(len(lengths))
    )


@pytest.mark.parametrize("pool_tokens", [500, 1 << 20])
def test_documents_round_trip_through_padded_sequences(
    spark, path, plain_ids, tmp_path, pool_tokens
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        " a" * 127,
        *(generate_text(n, n) for n in range(60)),
    ]
    pack_documents(
        make_documents(spark, texts), path, window=64, pool_tokens=pool_tokens
    ).write.parquet(f"{tmp_path}/out")
    pieces = spark.read.parquet(f"{tmp_path}/out")
    sequences = dict(
        collect_rows(assemble_sequences(pieces, pad_id=7).select("sequence_id", "ids"))
    )

    restored = defaultdict(bytes)
    positions_by_sequence = defaultdict(list)
    for doc_id, start, length, doc_tokens, sequence_id, offset, *_ in sorted(
        collect_rows(pieces)
    ):
        assert 4 * start == len(restored[doc_id]) and length == min(
            64, doc_tokens - start
        )
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert restored == dict(enumerate(map(plain_ids, texts)))
    for sequence_id, positions in positions_by_sequence.items():
        padding = 0 if len(positions).bit_count() == 1 else 64 - len(positions)
        assert sorted(positions) == list(range(len(positions)))
        assert sequences[sequence_id][4 * len(positions) :] == as_bytes([7] * padding)


def test_sample_documents_pack_with_low_padding_overhead(
    spark, medium_tables, plain_ids
):
    encoded_docs = {
        row["doc_id"]: plain_ids(row["text"])
        for row in read_records(medium_tables, "documents")
    }
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(encoded_docs[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        for p in pieces
    )
    total_tokens = sum(map(len, encoded_docs.values())) // 4
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens


def test_sequence_ids_are_unique_after_coalesce(spark, path):
    docs = spark.range(3, numPartitions=3).selectExpr("id as doc_id", "'text' as text")
    assert (
        len(
            {
                piece.sequence_id
                for piece in pack_documents(docs, path).coalesce(1).collect()
            }
        )
        == 3
    )


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark, path):
    rows = [(None, None), (5, "a b"), (5, "a b")]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "ids", "start", "length"
    ).coalesce(1)
    assert_rows(
        pack_documents(docs, path).select("doc_id", "offset"),
        [(5, 0), (5, 3), (None, 6)],
    )
    assert pack_documents(docs.limit(0), path).isEmpty()
