"""Read and write dictionary-compressed WARC files.

Each task writes its own files and trains a dictionary per file, so pages are never collected on a single machine.
Files are renamed to their final names only once complete, and a retried task writes the same names. The index,
which Spark commits after all tasks succeed, stores the location of every record.
"""

import datetime
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.columns import or_empty
from tallyweave.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    Record,
    format_digest,
)
from tallyweave.llm.workers import prepare_workers, to_record_batches
from tallyweave.operators.grouping import join_skewed_lookup
from tallyweave.sources.files import FileSystem
from tallyweave.sources.scratch import materialize

EXTENSION = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_ROWS_PER_SLICE = 256
_SAMPLE_BYTES_PER_RECORD = 32 << 10
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Files roll over at ``file_bytes``. Each file's dictionary is trained on its first ``training_bytes`` of records."""

    file_bytes: int = 1 << 30
    training_bytes: int = 4 << 20
    dictionary_bytes: int = 112 << 10
    level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to ``output_dir`` and return the persisted index.

    The index is written to ``output_dir/index`` with columns ``(page_id, file, offset, length)``. The payload is
    the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest ID is stored as a response record, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Pages with a null ID are
    always stored as responses, and duplicate rows produce duplicate records. Raises FileExistsError if
    ``output_dir`` is not empty.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    location = fs.qualified(output_dir)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (page["page_id"], _build_record(page, location, date).to_bytes())
            for page in _iter_rows(batches)
        )
        for file_index in count():
            if not (training_records := _take_bytes(records, settings.training_bytes)):
                return
            name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{EXTENSION}"
            yield from to_record_batches(
                _write_file(location, name, training_records, records, settings),
                _INDEX_SCHEMA,
            )

    prepare_workers(spark)
    index_schema = from_arrow_schema(_INDEX_SCHEMA)
    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "sha1", "url"
    )
    sorted_pages.mapInArrow(write_partition, index_schema).write.parquet(
        f"{output_dir}/index"
    )
    return spark.read.schema(index_schema).parquet(f"{output_dir}/index")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read WARC records as ``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload)``.

    Files in ``input_dir`` are streamed, and each response is validated against its digest. Revisit records have a
    null ``payload`` and carry the digest and size of the ``refers_to`` page. IDs are null in archives written by
    other tools.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            fs, path = _resolve_filesystem(file["path"])
            with io.BufferedReader(
                fs.open_input_file(path), _BYTES_PER_BATCH
            ) as stream:
                records = ((record, record.payload) for record in ArchiveReader(stream))
                while chunk := _take_bytes(records, _BYTES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(record) for record, _ in chunk], _RECORD_SCHEMA
                    )

    prepare_workers(spark)
    paths = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter=f"*{EXTENSION}")
        .select("path")
    )
    return paths.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload, sha1, original)``. For revisits, ``original`` is the response's ID and URL.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    payload = or_empty("html").cast("binary")
    hashed = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    hashed = hashed.withColumn("sha256", unhex(sha2("payload", 256)))
    eligible = hashed.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    groups = eligible.groupBy("sha256").agg(
        expr("max(struct(page_id, url)) as original"), F.count("*").alias("n")
    )
    originals = materialize(groups.where("n > 1").drop("n"))
    return join_skewed_lookup(hashed, originals, ["sha256"], "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "unhex(sha1(payload)) as sha1",
        "if(page_id < original.page_id, original, null) as original",
    )


def _build_record(page: dict, location: str, date: str) -> Record:
    digest = format_digest(page["sha1"])
    original = page["original"]

    def build_record_id(row: dict) -> str:
        name = f"{location} {date} {row['page_id']} {row['url']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = str(page["page_id"])
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": str(original["page_id"]),
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(page["payload"])),
    }
    return Record(fields, http_fields, b"" if original else page["payload"])


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _parse_optional_int(fields.get("WARC-Page-ID")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_optional_int(fields.get("WARC-Refers-To-Page-ID")),
        "payload_digest": fields.get("WARC-Payload-Digest"),
        "payload_bytes": (
            _parse_optional_int(record.http_fields.get("Content-Length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload": None if is_revisit else record.payload,
    }


def _write_file(
    location: str,
    name: str,
    training_records: list[tuple],
    remaining_records: Iterator[tuple],
    settings: ArchiveSettings,
) -> Iterator[tuple]:
    """Write all ``training_records``, then ``remaining_records`` until the file is full, yielding their index rows."""
    fs, output_dir = _resolve_filesystem(location)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.{name}.{TaskContext.get().taskAttemptId()}"
    samples = [record[:_SAMPLE_BYTES_PER_RECORD] for _, record in training_records]
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = ArchiveWriter(
            stream, samples, settings.dictionary_bytes, settings.level
        )
        for num_written, (page_id, record) in enumerate(
            chain(training_records, remaining_records), 1
        ):
            yield page_id, name, *writer.append(record)
            if writer.size >= settings.file_bytes and num_written >= len(
                training_records
            ):
                break
    fs.move(temp_path, f"{output_dir}/{name}")


def _take_bytes(items: Iterator[tuple], target_bytes: int) -> list[tuple]:
    """Take ``(value, bytes)`` pairs until their total size reaches ``target_bytes``. Each counts as at least 1 KB."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + max(len(item[1]), 1024)) >= target_bytes:
            break
    return chunk


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``location``, percent-encoding it first because Hadoop does not."""
    return pyarrow.fs.FileSystem.from_uri(quote(location, safe="/:@"))


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is safe in a header line."""
    return quote(url or "about:blank", safe=string.punctuation)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
