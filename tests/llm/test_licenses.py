"""Test that license detection ignores formatting but is sensitive to wording. Copyright holders are fictional."""

import textwrap

from pyspark.sql.functions import count_distinct, lit, nullif

from tallyweave.llm import queries
from tallyweave.llm.known_licenses import LICENSES
from tallyweave.llm.licenses import (
    builtin_licenses,
    canonical_digest,
    read_license_texts,
    scan_licenses,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, get_executed_plan, collect_rows
from tests.support.tables import create_df, read_records

LICENSE_TEXTS = {entry.identifier: entry.text for entry in LICENSES}


def test_digest_ignores_formatting_but_not_wording(spark):
    equivalent = [
        ("the Licence, licence", "LICENSE -- license."),
        ("copyright\n * owner & authorised", "Copyright holder and authorized"),
        (
            "Copyright (c) 2020 Ann Example\r\nAll rights reserved.\r\n# © Bo\nterms",
            "terms",
        ),
        ("1. first\n(b) second https://x", "* first * second http://x"),
    ]
    different = [
        ("may use", "may not use"),
        ("version 2", "version 3"),
        ("copyright notice stays\nterms", "terms"),
    ]
    pairs = create_df(spark, equivalent + different, "a string, b string")
    assert (
        collect_rows(pairs.select(canonical_digest("a") == canonical_digest("b")))
        == [(True,)] * 4 + [(False,)] * 3
    )


def test_detects_licenses_in_full_texts_paragraphs_and_lines(spark):
    reformatted = textwrap.fill(
        LICENSE_TEXTS["MIT"].upper().replace("SUBLICENSE", "sublicence"), 47
    )
    header = textwrap.indent(
        f"Copyright 2021 Example Ltd\n\n{LICENSE_TEXTS['Apache-2.0']}\n\n",
        "# ",
        lambda line: True,
    )
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2019 Ann Example\n\n{reformatted}\n": (
            ["MIT"],
            "permissive",
            True,
        ),
        reformatted.replace("FREE OF", "FOR A"): ([], None, False),
        f"Copyright 2020 Bo\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        LICENSE_TEXTS["BSD-2-Clause"]
        .replace("1.", "*")
        .replace("2.", "*"): (["BSD-2-Clause"], "permissive", True),
        f"{header}import os": (["Apache-2.0"], "permissive", False),
        f"{LONG_TEXT}\nReleased under the MIT licence\nLicensed under GPLv3.": (
            ["GPL-3.0", "MIT"],
            "copyleft",
            False,
        ),
        "It is not released under the MIT License.": ([], None, False),
    }
    scanned = scan_licenses(make_documents(spark, cases), builtin_licenses(spark)).drop(
        "digest"
    )
    assert_rows(
        scanned, [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())]
    )


def test_builtin_license_digests_are_unique(spark):
    licenses_per_digest = (
        builtin_licenses(spark)
        .groupBy(canonical_digest("text").alias("digest"))
        .agg(count_distinct("license"))
    )
    assert all(digest and n == 1 for digest, n in collect_rows(licenses_per_digest))


def test_reads_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you\nplease.")
    (tmp_path / "Twin.txt").write_text("do as you please")
    (tmp_path / "Blank.txt").write_text("...")
    scanned = scan_licenses(
        make_documents(spark, ["DO AS YOU PLEASE!", ""]),
        read_license_texts(spark, str(tmp_path)),
    )
    assert_rows(
        scanned.select("licenses", "category"),
        [(["Own-1.0", "Twin"], None), ([], None)],
    )


def test_scans_fixture_documents_without_python_udfs(spark, medium_tables):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    scanned = queries.document_licenses(spark, medium_tables)
    licenses_by_doc = dict(collect_rows(scanned.select("doc_id", "licenses")))
    for notice, license_id in notices.items():
        expected_ids = {
            row["doc_id"]
            for row in read_records(medium_tables, "documents")
            if notice in row["text"].split("\n")
        }
        assert (
            {
                doc_id
                for doc_id, license_ids in licenses_by_doc.items()
                if license_id in license_ids.split(",")
            }
            == expected_ids
            != set()
        )
    assert "Python" not in get_executed_plan(scanned)


def test_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "digest", "license", "category", "parts"
    )
    docs = docs.withColumn("doc_id", nullif("doc_id", lit(3)))
    scanned = scan_licenses(docs.union(docs), builtin_licenses(spark)).selectExpr(
        "digest is null", "licenses"
    )
    assert_rows(
        scanned, [(set(split_words(text)) <= {"a"}, []) for text in EDGE_CASE_TEXTS]
    )
    assert scan_licenses(docs.limit(0), builtin_licenses(spark)).isEmpty()
