"""Detect boilerplate lines by per-host document frequency and filter out low-quality documents.

Lines are normalized before hashing (lowercased, stripped of non-alphanumeric characters, digits replaced with 0),
so footers that differ only by date still match. Texts are read once, and only line hashes are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweave.llm.columns import (
    WORD,
    bind_once,
    or_empty,
    columns_except,
    ngram_hashes,
    words,
)
from tallyweave.operators.grouping import count_by, join_skewed_lookup
from tallyweave.sources.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and quality filtering.

    A line is boilerplate if it appears in more than ``max_documents`` of a host's documents, or in at least
    ``min_documents`` and more than ``max_host_percent`` of them.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words are in repeated n-grams. It is flagged as ``depleted`` if boilerplate removal leaves fewer than
    ``min_words`` words or drops more than ``max_removed_percent`` of its words.
    """

    max_documents: int = 10
    max_host_percent: int = 30
    min_documents: int = 4
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics and filter flags from each full ``text``, returning one row per input row.

    The output contains ``doc_id`` and:

    - ``n_words``, ``word_chars`` (total code points in words) and ``n_symbols``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line in the text;
    - ``n_repeat_words``: number of words covered by 8-grams that occur more than once in the text;
    - ``removed_lines`` and ``removed_words``: zero-based indices and total word count of the boilerplate lines;
    - ``base_failed``, ``depleted``, and ``kept``, which is true if neither flag is set;
    - ``row_key``: the join key that :func:`clean_documents` uses to match results to input rows.

    A null text has no words and fails. Null hosts and ids are treated as ordinary values, and rows with the same
    host and id count as one document.
    """
    metrics = docs.select(
        "doc_id",
        col(host_col).alias("host"),
        _row_key(host_col),
        inline(array(_compute_text_metrics("text"))),
    )
    metrics = materialize(metrics.withColumn("serial", monotonically_increasing_id()))

    lines = metrics.select("serial", "doc_id", "host", inline("lines"))
    boilerplate = join_skewed_lookup(
        lines,
        _find_boilerplate(lines, metrics, thresholds),
        ["host", "line_hash"],
        "left_semi",
    )
    boilerplate_per_row = boilerplate.groupBy("serial").agg(
        sort_array(collect_list("line_number")).alias("removed_lines"),
        F.sum("line_words").alias("removed_words"),
    )
    result = (
        metrics.drop("lines", "host")
        .join(boilerplate_per_row, "serial", "left")
        .drop("serial")
    )
    result = result.fillna({"removed_words": 0}).withColumn(
        "removed_lines", coalesce("removed_lines", array())
    )

    n_words = col("n_words")
    n_removed = col("removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < thresholds.min_words)
        | (100 * n_removed > thresholds.max_removed_percent * n_words)
    )
    return result.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def clean_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with boilerplate lines removed from ``text``."""
    passed = (
        evaluate_quality(docs, thresholds, host_col)
        .filter("kept")
        .select("doc_id", "row_key", "removed_lines")
        .distinct()
    )
    keyed_docs = docs.select(
        "doc_id", _row_key(host_col), struct(*columns_except(docs)).alias("row")
    )

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    cleaned = col("row").withField(
        "text", bind_once(split("row.text", "\n"), remove_boilerplate)
    )
    return join_skewed_lookup(
        keyed_docs, passed.hint("shuffle_hash"), ["doc_id", "row_key"]
    ).select(inline(array(cleaned)))


def _find_boilerplate(
    lines: DataFrame, docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``(host, line_hash)`` pairs that exceed the frequency thresholds.

    Documents are deduplicated before counting, which spreads a skewed host across partitions.
    """
    line_counts = count_by(
        lines.select("host", "line_hash", "doc_id").distinct(), ["host", "line_hash"]
    )
    host_counts = count_by(
        docs.select("host", "doc_id").distinct(), ["host"], "host_size"
    )
    n = col("n")
    exceeds_host_percent = (n >= thresholds.min_documents) & (
        100 * n > thresholds.max_host_percent * col("host_size")
    )
    candidates = line_counts.filter(
        n >= min(thresholds.min_documents, thresholds.max_documents + 1)
    )
    return join_skewed_lookup(candidates, host_counts, ["host"]).filter(
        (n > thresholds.max_documents) | exceeds_host_percent
    )


def _row_key(host_col: str) -> Column:
    return xxhash64(host_col, "text").alias("row_key")


def _compute_text_metrics(text_col: str) -> Column:
    """Return a struct of text metrics plus ``lines``: the index, hash and word count of each non-blank line."""

    def build_metrics(lines: Column, line_words: Column) -> Column:
        def summarize_line(line: Column, index: Column) -> Column:
            n_words = size(line_words[index]).alias("line_words")
            return struct(
                index.alias("line_number"),
                xxhash64(_normalize_line(line)).alias("line_hash"),
                n_words,
            )

        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD))
        counts = {
            "n_words": size(flatten(line_words)),
            "word_chars": length(array_join(flatten(line_words), "")),
            "n_symbols": regexp_count(or_empty(text_col), lit(SYMBOL)),
            "n_dup_lines": bind_once(
                non_blank_lines,
                lambda values: size(values) - size(array_distinct(values)),
            ),
            "n_repeat_words": bind_once(
                ngram_hashes(flatten(line_words), REPEAT_WINDOW),
                _count_words_in_repeated_ngrams,
            ),
        }
        line_stats = F.filter(
            transform(lines, summarize_line), lambda line: line["line_words"] > 0
        )
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            line_stats.alias("lines")
        )

    def analyze_lines(lines: Column) -> Column:
        return bind_once(
            transform(lines, words), lambda line_words: build_metrics(lines, line_words)
        )

    return bind_once(split(or_empty(text_col), "\n"), analyze_lines)


def _normalize_line(line: Column) -> Column:
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{N}]+", ""), "[1-9]", "0"
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(ngrams, i - 1)["hash"] == ngram["hash"]) | (
                get(ngrams, i + 1)["hash"] == ngram["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    sorted_ngrams = sort_array(
        transform(
            windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
