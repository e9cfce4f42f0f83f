"""Tests that pages round-trip through WARC files and that the files follow the format specification."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tallyweave.llm import queries
from tallyweave.llm.tables import PAGES_SCHEMA, read_pages
from tallyweave.llm.warc import ArchiveSettings, read_archives, write_archives
from tallyweave.llm.warc_format import ArchiveReader, Record, format_digest
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import create_df, read_records


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_sample_pages_round_trip(spark, small_tables):
    pages = read_records(small_tables, "pages")
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in pages
    ]
    assert_rows(queries.archived_pages(spark, small_tables), expected)


def test_edge_case_pages_and_revisit_records_round_trip(spark, tmp_path):
    # Synthetic pages, including one whose payload mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/1", "same", 3),
        (3, "http://a.example/3", "same", None),
        (3, "http://a.example/3", "same", None),
        (-2, None, "same", 3),
        (None, "", "same", None),
        (4, "http://a.example/é\r\nWARC-Type: x", None, 5),
        (5, None, "", None),
        (6, None, fake_boundary, None),
        (7, None, LONG_TEXT * 20, None),
    ]
    output_dir = str(tmp_path / "odd %20 name")
    write_archives(
        with_conflicting_columns(
            create_df(spark, [page[:3] for page in pages], PAGES_SCHEMA),
            "payload",
            "sha1",
        ),
        output_dir,
    )
    result = read_archives(spark, output_dir)
    expected = []
    for page_id, _, html, refers_to in pages:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                f"sha1:{digest(html)}",
                len(payload),
                stored_payload,
            )
        )
    assert_rows(result.drop("url"), expected)
    urls = result.filter("page_id in (4, 5)").select("url")
    assert_rows(
        urls, [("http://a.example/%C3%A9%0D%0AWARC-Type:%20x",), ("about:blank",)]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        [(n, None, html) for n, html in enumerate(["ab", "ab", "aé", "aé"])],
        PAGES_SCHEMA,
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    assert_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "refers_to"),
        enumerate([None, None, 3, None]),
    )


def test_each_record_is_an_independent_frame_using_the_file_dictionary(
    spark, medium_tables, tmp_path
):
    html_by_id = {
        page["page_id"]: page["html"].encode()
        for page in read_records(medium_tables, "pages")
    }
    settings = ArchiveSettings(file_bytes=150_000, training_bytes=200_000)
    index = collect_rows(
        write_archives(
            read_pages(spark, medium_tables), str(tmp_path), settings=settings
        )
    )
    files = {name: (tmp_path / name).read_bytes() for _, name, _, _ in index}
    assert len(files) > 1 and sorted(page_id for page_id, *_ in index) == sorted(
        html_by_id
    )

    size_without_dictionary = 0
    for page_id, name, offset, length in index:
        magic, size = struct.unpack_from("<II", files[name])
        dictionary = zstandard.ZstdCompressionDict(files[name][8 : 8 + size])
        frame = files[name][offset:][:length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            html_by_id[page_id] + b"\r\n\r\n"
        )
        assert (
            ArchiveReader(io.BytesIO(files[name])).record_at(offset, length).payload
            == html_by_id[page_id]
        )
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert sum(map(len, files.values())) < 0.85 * size_without_dictionary


def test_reader_raises_on_corrupt_records():
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x>",
        "Content-Type": "application/http",
    }
    record = Record(
        {
            **headers,
            "WARC-Payload-Digest": format_digest(hashlib.sha1(b"page").digest()),
        },
        {},
        b"page",
    )
    record_bytes = record.to_bytes()
    two_frame_archive = zstandard.compress(record_bytes[:50]) + zstandard.compress(
        record_bytes[50:]
    )
    assert [
        parsed.payload for parsed in ArchiveReader(io.BytesIO(two_frame_archive))
    ] == [b"page"]
    # Deliberately corrupted records.
    corrupt_records = {
        "cut short": record_bytes[:-6],
        "digest": record_bytes.replace(b"page", b"rage"),
        "start": b"junk",
    }
    for message, corrupt_bytes in corrupt_records.items():
        with pytest.raises(ValueError, match=message):
            list(ArchiveReader(io.BytesIO(zstandard.compress(corrupt_bytes))))
    with pytest.raises(ValueError, match="last frame"):
        list(ArchiveReader(io.BytesIO((zstandard.compress(record_bytes) * 2)[:-9])))


def test_ignores_temp_files_from_failed_tasks_and_rejects_existing_output(
    spark, tmp_path
):
    pages = create_df(spark, [(1, None, generate_text(1, 9))], PAGES_SCHEMA)
    (tmp_path / ".part-000000-0000.warc.zst.99").write_bytes(b"half a file")
    write_archives(pages, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
