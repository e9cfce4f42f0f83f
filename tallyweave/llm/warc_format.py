"""WARC 1.1 records in Zstandard files, as specified in the IIPC's "Zstandard Compression for WARC Files".

A file starts with a skippable frame containing a dictionary. Each record follows in its own frame, compressed
with that dictionary. This allows random access to records while still compressing the markup they share.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_FRAME_HEADER = struct.Struct("<II")
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 64 << 10
# Approximate minimum sample count and dictionary size that Zstandard accepts for training.
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1024
# A dictionary only saves space overall if it is small relative to its training data.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32


class Record(NamedTuple):
    """A WARC record: WARC header fields, HTTP header fields and payload."""

    fields: Mapping[str, str]
    http_fields: Mapping[str, str]
    payload: bytes

    def to_bytes(self) -> bytes:
        block = _encode_headers("HTTP/1.1 200 OK", self.http_fields) + self.payload
        return (
            _encode_headers(
                _VERSION, {**self.fields, "Content-Length": str(len(block))}
            )
            + block
            + _BLANK_LINE
        )


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


class ArchiveWriter:
    """Writes one WARC file, compressed with a dictionary trained on ``samples`` of its records."""

    def __init__(
        self,
        stream: BinaryIO,
        samples: Sequence[bytes],
        dictionary_bytes: int,
        level: int,
    ) -> None:
        max_useful_bytes = sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
        size = max(min(dictionary_bytes, max_useful_bytes), _MIN_DICTIONARY_BYTES)
        padded_samples = list(samples) * -(-_MIN_SAMPLES // len(samples))
        dictionary = zstandard.train_dictionary(
            size, padded_samples, k=512, d=8, split_point=1.0, level=level
        )
        self._compressor = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_checksum=True
        )
        self._stream = stream
        self.size = stream.write(
            _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dictionary))
            + dictionary.as_bytes()
        )

    def append(self, record: bytes) -> tuple[int, int]:
        """Write a record, and return the offset and length of its frame."""
        length = self._stream.write(self._compressor.compress(record))
        self.size += length
        return self.size - length, length


class ArchiveReader:
    """Reads one WARC file, whose dictionary may be uncompressed, compressed or absent. Raises on corrupt data."""

    def __init__(self, stream: BinaryIO) -> None:
        magic, size = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
        dictionary = None
        if magic == DICTIONARY_FRAME_MAGIC:
            content = stream.read(size)
            if content.startswith(zstandard.FRAME_HEADER):
                content = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(content)
                )
            dictionary = zstandard.ZstdCompressionDict(content)
        self._first_frame = stream.tell() if dictionary else 0
        self._decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        self._stream = stream

    def __iter__(self) -> Iterator[Record]:
        self._stream.seek(self._first_frame)
        return _parse_records(
            io.BufferedReader(_FrameReader(self._stream, self._decompressor))
        )

    def record_at(self, offset: int, length: int) -> Record:
        self._stream.seek(offset)
        return next(
            _parse_records(
                io.BytesIO(self._decompressor.decompress(self._stream.read(length)))
            )
        )


class _FrameReader(io.RawIOBase):
    """Decompresses consecutive frames. Unlike Zstandard's own reader, raises if the last frame is truncated."""

    def __init__(
        self, stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> None:
        self._chunks = filter(None, self._decompress(stream, decompressor))
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._pending or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size

    @staticmethod
    def _decompress(
        stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        unused = b""
        while data := unused or stream.read(_READ_BYTES):
            frame = decompressor.decompressobj()
            yield frame.decompress(data)
            while not frame.eof:
                if not (data := stream.read(_READ_BYTES)):
                    raise ValueError("the last frame is cut short")
                yield frame.decompress(data)
            unused = frame.unused_data


def _encode_headers(first_line: str, fields: Mapping[str, str]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(lines: Sequence[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = _parse_headers(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")

        http_headers, payload = b"", block
        if fields.get("Content-Type", "").startswith("application/http"):
            http_headers, _, payload = block.partition(_BLANK_LINE)
        expected_digest = fields.get("WARC-Payload-Digest", "")
        if fields["WARC-Type"] == "response" and expected_digest.startswith("sha1:"):
            if expected_digest != format_digest(hashlib.sha1(payload).digest()):
                raise ValueError(
                    f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
                )
        yield Record(fields, _parse_headers(http_headers.split(b"\r\n")[1:]), payload)
