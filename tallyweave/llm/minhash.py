"""Shingle sets and MinHash LSH buckets using one-permutation hashing.

Each shingle is hashed once. The hash range is split into bins, and the signature holds each bin's minimum hash
(Li, Owen and Zhang, "One permutation hashing"). An empty bin probes the others in its own random order and copies
the first non-empty bin's value (Shrivastava, "Optimal densification for fast and accurate minwise hashing").
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyweave.llm.workers import prepare_workers, splitmix64, iter_text_chunks


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``width`` words, with ``bands`` bands of ``band_size`` bins each.

    Two sets with Jaccard similarity s share no bucket with probability ``(1 - s**band_size)**bands``. With the
    defaults, this false negative rate is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    width: int = 5
    bands: int = 32
    band_size: int = 5

    def sets(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, shingles)`` with the 64-bit hashes of each document's distinct shingles."""

        def build_columns(sets: list[np.ndarray]) -> dict[str, pa.Array]:
            return {"shingles": _to_int64_lists(sets)}

        return self._map_sets(docs, build_columns, "shingles array<bigint>")

    def summaries(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, digest, buckets)``: each set's size, 128-bit digest and bucket per band."""

        def build_columns(sets: list[np.ndarray]) -> dict[str, pa.Array]:
            return {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(
                    (xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets),
                    pa.binary(),
                ),
                "buckets": _to_int64_lists(list(self._buckets(sets))),
            }

        return self._map_sets(
            docs,
            build_columns,
            "n_shingles bigint, digest binary, buckets array<bigint>",
        )

    def _map_sets(
        self,
        docs: DataFrame,
        build_columns: Callable[[list[np.ndarray]], dict],
        schema: str,
    ) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                for texts in iter_text_chunks(batch["text"], max_bytes=2 << 20):
                    ids = batch["doc_id"].slice(offset, len(texts))
                    yield pa.record_batch(
                        {
                            "doc_id": ids,
                            **build_columns(shingle_sets(texts, self.width)),
                        }
                    )
                    offset += len(texts)

        prepare_workers(docs.sparkSession)
        return docs.selectExpr("bigint(doc_id) as doc_id", "text").mapInArrow(
            map_batches, f"doc_id bigint, {schema}"
        )

    def _buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        signatures = np.stack(
            [
                compute_signature(shingles, self.bands * self.band_size)
                for shingles in sets
            ]
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for signature_slice in np.split(signatures, self.band_size, axis=1):
            buckets = splitmix64(buckets + signature_slice)
        return buckets


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with fewer than ``width`` words is one shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    end_offsets = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    ).cumsum()

    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes = splitmix64(
            window_hashes + word_hashes[offset : offset + len(window_hashes)]
        )

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return np.array(
                (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                    if end > start
                    else []
                ),
                np.uint64,
            )
        sorted_hashes = np.sort(window_hashes[start : end - width + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    return list(
        map(get_shingles, [0, *end_offsets[:-1].tolist()], end_offsets.tolist())
    )


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Compute the densified MinHash signature of hashes sorted in ascending order. An empty set gives all zeros."""
    if not len(shingles):
        return np.zeros(bins, np.uint64)
    lower_bounds, probe_ranks = _bin_layout(bins)
    min_indices = np.searchsorted(shingles, lower_bounds)
    is_filled = min_indices < np.append(min_indices[1:], len(shingles))
    min_indices[~is_filled] = min_indices[is_filled][
        probe_ranks[~is_filled][:, is_filled].argmin(axis=1)
    ]
    return shingles[min_indices]


@cache
def _bin_layout(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's lower bound and a matrix whose entry (i, j) is bin j's rank in bin i's probe order."""
    random_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return np.arange(bins, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // bins
    ), random_keys.argsort(axis=1).astype(np.int32)


def _to_int64_lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
