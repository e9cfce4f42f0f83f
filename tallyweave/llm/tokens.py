"""Encode batches of texts as token ids using a ``tokenizers`` file.

Tokenization dominates the cost of packing, and most of it is spent on previously seen words. A byte-level
tokenizer never merges a word with the whitespace that follows it, so texts can be split at those boundaries and
each distinct word tokenized once and cached. The result is identical to tokenizing the full text.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyweave.llm.workers import decode_texts

ID_TYPE = np.dtype("<u4")
# Per-worker size limit for cached words and token ids. Above it, the least frequently used half is evicted.
MEMORY_BYTES = 16 << 20
_WORDS_PER_CALL = 128

_ASCII_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDS = np.isin(
    np.arange(1 << 16),
    [
        int.from_bytes(c.encode()[-2:], "big")
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ],
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "name the folder with the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached per worker and reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts as token ids without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        # Byte-level tokens use one character per input byte, whereas added tokens are stored as literal text.
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            i: len(token.content.encode())
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(lengths), list(lengths.values())).astype(
            np.int64
        )
        self._words = self._word_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian 32-bit integers. Texts must be non-null, valid UTF-8."""
        if not self._by_word:
            return [np.array(ids, ID_TYPE).tobytes() for ids in self._tokenize(texts)]
        data, offsets = _to_bytes_and_offsets(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        splits = np.flatnonzero(is_split_point)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(splits, offsets),
            self._ids_of(_split_at_offsets(data, splits)),
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids and update the cache.

        Cached words are dictionary-encoded first, so cache misses end up at the end of the dictionary.
        """
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        indices = encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._word_ids, self._tokenize_words(encoded.dictionary[n_cached:])]
        )
        counts = np.bincount(indices.to_numpy(), minlength=len(ids))
        counts[:n_cached] += self._uses

        retained = np.arange(len(ids))
        if encoded.dictionary.nbytes + ids.nbytes > MEMORY_BYTES:
            retained = np.argsort(-counts)[: len(ids) // 2]
        self._words, self._word_ids, self._uses = (
            encoded.dictionary.take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated chunks, then map the token ids back to words by byte offset.

        This is much faster than calling the tokenizer once per word.
        """
        data, offsets = _to_bytes_and_offsets(words)
        is_chunk_end = ~_find_safe_split_points(data)[offsets]
        is_chunk_end[::_WORDS_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                self._tokenize(_split_at_offsets(data, offsets[is_chunk_end]))
            ),
            ID_TYPE,
        )
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return _split_at_offsets(ids, token_offsets * ID_TYPE.itemsize)

    def _tokenize(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in decode_texts(texts):
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens always reproduce the input bytes and never merge a word with trailing whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where ASCII whitespace follows a non-whitespace character."""
    spaces = np.flatnonzero(_ASCII_SPACE.take(data[2:]) & (data[1:-1] > ord(" "))) + 2
    after_multibyte_space = _WIDE_SPACE_ENDS[
        data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    ]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[spaces[~after_multibyte_space]] = True
    return is_split_point


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
