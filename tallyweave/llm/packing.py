"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the context window, into full windows and one remainder. Remainders are then
assigned, longest first, to the open window with the least remaining capacity that fits them (Ding et al., "Fewer
truncations improve language modeling").

Each task packs its own partition, one pool of buffered remainders at a time. A pool of thousands packs as
efficiently as the whole corpus would, so no tokens need to be shuffled.
"""

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.tokens import ID_TYPE, Encoder, encoder_for
from tallyweave.llm.workers import prepare_workers, to_record_batches, iter_text_chunks

WINDOW = 1024
# Number of tokens a task buffers before packing them (16 MB).
POOL_TOKENS = 1 << 22

_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padding",
)
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
# Memory overhead of a buffered piece on top of its token ids, measured in tokens.
_PIECE_OVERHEAD = 48


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int = WINDOW,
    eos_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    The output columns are ``(doc_id, start, length, doc_tokens, sequence_id, offset, padding, ids)``.

    Each document is encoded as the token ids of its full ``text`` followed by ``eos_id``, so a null or empty text
    yields only that id. A piece holds ``length`` of the document's ``doc_tokens`` ids, beginning at ``start``, as
    little-endian 32-bit integers, and is placed at ``offset`` in its sequence. ``padding`` is the number of tokens
    needed to pad that sequence to ``window``; sequences whose length is a power of two are not padded. Sequence ids
    are unique but not consecutive.

    All rows are packed, including those with a null or duplicate id. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable(
            _split_into_pieces(batch, encoder_for(definition.value), window, eos_id)
            for batch in batches
        )
        return to_record_batches(
            _assign_offsets(_pack_sequences(pieces, window, pool_tokens), window),
            _SCHEMA,
        )

    prepare_workers(spark)
    texts = docs.selectExpr("doc_id", "make_valid_utf8(text) as text")
    packed = texts.mapInArrow(pack_partition, from_arrow_schema(_SCHEMA))
    return packed.withColumn(
        "sequence_id", expr("shiftleft(bigint(spark_partition_id()), 32) + sequence_id")
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate stored pieces into padded training sequences: ``(sequence_id, doc_ids, offsets, ids)``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id", "padding").agg(parts.alias("parts"))
    pad_bytes = pad_id.to_bytes(ID_TYPE.itemsize, "little")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = concat(
        token_ids, unhex(repeat(lit(pad_bytes.hex()), col("padding").cast("int")))
    )
    return sequences.withColumn("ids", padded_ids).selectExpr(
        "sequence_id", "parts.doc_id as doc_ids", "parts.offset as offsets", "ids"
    )


class OpenWindows:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    Each node records whether any window's remaining capacity falls in its range. Both operations are
    O(log window), regardless of the number of open windows.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window_index: int, capacity: int) -> None:
        self._by_room[capacity].append(window_index)
        node = self._leaves + capacity
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its index and remaining capacity, or None if none fits."""
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1

        capacity = node - self._leaves
        window_index = self._by_room[capacity].pop()
        occupied[node] = bool(self._by_room[capacity])
        while node := node // 2:
            occupied[node] = occupied[2 * node] or occupied[2 * node + 1]
        return window_index, capacity


def best_fit_decreasing(pieces: Sequence[Piece], window: int) -> list[list[Piece]]:
    """Pack pieces into windows. Length ties are broken in a seeded random order to separate adjacent duplicates."""
    windows: list[list[Piece]] = []
    open_windows = OpenWindows(window)
    for piece in sorted(
        random.Random(0).sample(pieces, len(pieces)), key=lambda piece: -piece.length
    ):
        window_index, capacity = open_windows.take_tightest(piece.length) or (
            len(windows),
            window,
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(piece)
        if capacity > piece.length:
            open_windows.add(window_index, capacity - piece.length)
    return windows


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, window: int, eos_id: int
) -> Iterator[Piece]:
    width = ID_TYPE.itemsize
    encoded = chain.from_iterable(
        map(encoder.encode, iter_text_chunks(batch["text"], max_bytes=2 << 20))
    )
    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
        ids += eos_id.to_bytes(width, "little")
        total = len(ids) // width
        for start in range(0, total, window):
            yield Piece(
                doc_id,
                start,
                min(window, total - start),
                total,
                ids[start * width : (start + window) * width],
            )


def _pack_sequences(
    pieces: Iterable[Piece], window: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, buffered_tokens = [], 0
    for piece in pieces:
        if piece.length == window:
            yield [piece]
            continue
        pool.append(piece)
        buffered_tokens += piece.length + _PIECE_OVERHEAD
        if buffered_tokens >= pool_tokens:
            yield from best_fit_decreasing(pool, window)
            pool, buffered_tokens = [], 0
    yield from best_fit_decreasing(pool, window)


def _assign_offsets(sequences: Iterable[list[Piece]], window: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences):
        sequence_length = sum(piece.length for piece in pieces)
        padding = 0 if sequence_length.bit_count() == 1 else window - sequence_length
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, padding, piece.ids
            offset += piece.length
