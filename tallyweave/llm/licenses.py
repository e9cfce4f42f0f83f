"""License scanning by canonical digest, using native DataFrame operations.

Canonicalization removes differences that do not affect legal meaning, following the SPDX matching guidelines:
case, punctuation, layout, list markers, copyright lines and equivalent spellings. It also removes articles. The
SHA-256 of the canonical text is then joined to the digests of known licenses.

Digest matching is exact, so a license with one word changed does not match. Because a license is often embedded
in a larger document, each paragraph and line is looked up in addition to the full document.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_prepend,
    bool_or,
    col,
    collect_set,
    concat,
    expr,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyweave.llm.columns import bind_once, or_empty
from tallyweave.llm.known_licenses import CATEGORIES, LICENSES, generate_text_variants
from tallyweave.operators.grouping import join_skewed_lookup

# Maps spelling variants that are equivalent in a license to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|©|[0-9\[<{])|©|\(c\)\h*+[0-9]{4}).*+(?:\R[^\p{L}\n]*+all rights reserved)?"
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED_AT_LINE_START = (
    rf"(?m)^[^\p{{L}}\p{{N}}\r\n©(]{{0,80}}+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
)
# Matches a run of punctuation and spaces. A single space is skipped because replacing it would be a no-op.
_SEPARATOR = r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]++|(?<! ))"
_ARTICLE = r" (?:an?|the)(?= )"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, category, text)`` for the built-in licenses (a few hundred short rows)."""
    rows = [
        (entry.identifier, entry.category, text)
        for entry in LICENSES
        for text in generate_text_variants(entry)
    ]
    rows_df = spark.sql(
        "select explode(from_json(:rows, 'array<array<string>>')) as row",
        {"rows": json.dumps(rows)},
    )
    return rows_df.selectExpr(
        "row[0] as license", "row[1] as category", "row[2] as text"
    )


def read_license_texts(
    spark: SparkSession, directory: str, category: str | None = None
) -> DataFrame:
    """Read ``(license, category, text)`` from a directory of ``<identifier>.txt`` files, such as the SPDX list."""
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        identifier,
        lit(category).cast("string").alias("category"),
        col("value").alias("text"),
    )


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the canonical text, or null if the canonical text is empty."""
    return _compute_digest(_canonicalize_lines(text))


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, licenses, category, is_license_text)`` for each document in ``docs``.

    ``known_licenses`` has columns ``(license, category, text)``. In the output, ``licenses`` lists the matches in
    ascending order and ``category`` is their most restrictive category, or null. ``is_license_text`` is true if
    the entire document matched.

    Null or empty texts have no digest and never match. Rows are deduplicated by id and digest.
    Spark broadcasts the license digests if they are small enough; otherwise it shuffles digests, but never texts.
    """
    severity = array_position(lit(list(CATEGORIES)), col("category")).alias("severity")
    license_digests = known_licenses.select(
        canonical_digest("text").alias("unit"), "license", severity
    )
    license_digests = license_digests.filter("unit is not null").distinct()

    doc_digests = docs.select(
        "doc_id",
        inline(array(bind_once(_canonicalize_lines("text"), _compute_digests))),
    )
    segments = doc_digests.select(
        "doc_id", "digest", posexplode(array_prepend("parts", col("digest")))
    )
    segments = segments.selectExpr(
        "doc_id", "digest", "pos = 0 as is_whole", "col as unit"
    )
    matched = join_skewed_lookup(segments, license_digests, ["unit"], "left").filter(
        "is_whole or license is not null"
    )
    return matched.groupBy("doc_id", "digest").agg(
        sort_array(collect_set("license")).alias("licenses"),
        get(lit(list(CATEGORIES)), (F.max("severity") - 1).cast("int")).alias(
            "category"
        ),
        bool_or(expr("is_whole and license is not null")).alias("is_license_text"),
    )


def _compute_digests(lines: Column) -> Column:
    """Return a struct of the full canonical text's digest and its distinct paragraph and line digests."""
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    part_digests = array_distinct(
        array_compact(
            transform(concat(paragraphs, split(lines, "\n")), _compute_digest)
        )
    )
    return struct(_compute_digest(lines).alias("digest"), part_digests.alias("parts"))


def _compute_digest(lines: Column) -> Column:
    return bind_once(
        replace(lines, lit("\n")), lambda text: when(text != "", sha2(text, 256))
    )


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to the letters and digits used for matching, preserving newlines."""
    body = regexp_replace(lower(or_empty(text)), _IGNORED_AT_LINE_START, "")
    body = _replace_all(concat(lit(" "), body, lit(" ")), {"&": " and ", "\n": " \n "})
    normalized = bind_once(regexp_replace(body, _SEPARATOR, " "), _normalize_spelling)
    return replace(regexp_replace(normalized, _ARTICLE, ""), lit(" "))


def _normalize_spelling(spaced: Column) -> Column:
    """Replace spelling variants with their canonical form. Expects one space on each side of every word."""
    variant_pattern = "|".join(EQUIVALENT_SPELLINGS).replace(" ", r"[ \n]++")
    replacements = {
        f" {variant.replace(' ', separator)} ": f" {canonical.replace(' ', separator)} "
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
        for separator in ("  ", "  \n  ")
    }
    # Double the spaces first so that matches on adjacent words do not overlap on a shared space.
    normalized = _replace_all(spaced, {" ": "  ", **replacements})
    return when(spaced.rlike(f" (?:{variant_pattern}) "), normalized).otherwise(spaced)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )
