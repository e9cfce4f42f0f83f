"""Predefined queries that apply a corpus operator to a full table with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    expr,
    sha2,
    size,
    substring_index,
    transform,
)

from tallyweave.llm.language import fit_profiles, identify_languages
from tallyweave.llm.licenses import builtin_licenses, scan_licenses
from tallyweave.llm.minhash import MinHash
from tallyweave.llm.mixing import MixPlan, cyclic_weights, plan_mix, with_copies
from tallyweave.llm.near_duplicates import near_duplicate_groups
from tallyweave.llm.packing import pack_documents
from tallyweave.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from tallyweave.llm.quality import evaluate_quality
from tallyweave.llm.tables import read_documents, read_pages
from tallyweave.llm.tokens import tokenizer_path
from tallyweave.llm.warc import read_archives, write_archives
from tallyweave.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and filter flags."""
    quality = evaluate_quality(read_documents(spark, tables_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    boilerplate_exprs = (
        "bigint(size(removed_lines)) as n_removed_lines",
        "removed_words",
        "depleted",
    )
    return quality.selectExpr(
        "doc_id", *metric_cols, "base_failed", "kept", *boilerplate_exprs
    )


DOCUMENT_QUALITY_SQL = r"""
with docs as (
    select doc_id, source, coalesce(text, '') as text, count(*) over (partition by source) as host_size,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents),
lines as (
    select *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) as line_words,
        regexp_replace(regexp_replace(lower(line), '[^\p{L}\p{N}]', '', 'g'), '[0-9]', '0', 'g') as normal
    from (select doc_id, source, host_size, unnest(string_split(text, chr(10))) as line from docs)
    where line_words > 0),
counted as (
    select *, count(distinct doc_id) over (partition by source, normal) as n,
        n > 10 or n >= 4 and 100 * n > 30 * host_size as removed
    from lines),
by_line as (
    select doc_id, count(*) - count(distinct line) as n_dup_lines, count(*) filter (removed) as n_removed_lines,
        sum(line_words) filter (removed) as removed_words
    from counted group by doc_id),
repeated as (
    select doc_id, run.start
    from (
        select doc_id, unnest([{'start': i, 'words': words[i:i + 7]} for i in range(1, len(words) - 6)]) as run
        from docs)
    qualify count(*) over (partition by doc_id, run.words) > 1),
repeats as (
    select doc_id, count(distinct start + step) as n_repeat_words from repeated, range(8) steps(step) group by doc_id),
measured as (
    select doc_id, len(words) as n_words, coalesce(length(array_to_string(words, '')), 0) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols, coalesce(n_dup_lines, 0) as n_dup_lines,
        coalesce(n_repeat_words, 0) as n_repeat_words, coalesce(removed_words, 0)::bigint as removed_words,
        coalesce(n_removed_lines, 0) as n_removed_lines
    from docs left join by_line using (doc_id) left join repeats using (doc_id)),
judged as (
    select *, n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed,
        removed_words > 0 and (n_words - removed_words < 20 or 100 * removed_words > 50 * n_words) as depleted
    from measured)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    not base_failed and not depleted as kept, n_removed_lines, removed_words, depleted
from judged
"""


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(read_documents(spark, tables_dir), MinHash(width=4))


NEAR_DUPLICATES_SQL = r"""
with recursive docs as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))]) as shingle
    from docs where len(words) > 0),
sizes as (select doc_id, count(shingle) as n_shingles from docs left join shingles using (doc_id) group by doc_id),
shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as n from shingles x join shingles y using (shingle) group by all),
links as (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) as (
    select doc_id, doc_id from docs union select doc_id, b from reached join links on a = other)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached join sizes using (doc_id) group by doc_id, n_shingles
"""


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read_documents(spark, tables_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    profiles = fit_profiles(docs.filter("not held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, tables_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the known licenses detected in each document and their most restrictive category."""
    scanned = scan_licenses(read_documents(spark, tables_dir), builtin_licenses(spark))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_with_checksums(read_documents(spark, tables_dir)).drop("ids")


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_pages(spark, tables_dir), archive_dir)
    digest_value = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", digest_value, "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of copies and words that each document contributes to the standard mix."""
    docs = read_documents(spark, tables_dir)
    return with_copies(docs, plan_standard_mix(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size as taken",
        "source",
        "expected_copies",
        "copies",
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix plan with source weights cycling through 5, 2 and 1, targeting 1.5 times the corpus size."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), volume=MIX_VOLUME)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the standard tokenizer and add a CRC-32 of each piece's token ids."""
    return pack_documents(docs, tokenizer_path(TOKENIZER, tokenizer_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "ids",
    )
