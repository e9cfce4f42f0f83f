"""Word counts and the statistics built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    ln,
    posexplode,
    sort_array,
    struct,
)

from tallyweave.functions.text import normalize_word, split_words
from tallyweave.operators.followers import transition_counts
from tallyweave.operators.grouping import (
    count_by,
    grand_total,
    join_skewed_lookup,
    sum_by,
    top_k_per_group,
    with_group_total,
)
from tallyweave.operators.ordering import with_row_number, with_running_totals
from tallyweave.operators.pair_scores import with_lift
from tallyweave.sources.scratch import materialize

COUNTS_PER_BLOCK = 4_096


def tokenize(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Explode each line into ``(pos, word)`` rows with zero-based positions. Other columns pass through."""
    tokens = lines.select("*", posexplode(split_words(line)).alias("pos", "word"))
    return tokens.withColumn("pos", col("pos").cast("bigint")).drop(line)


def build_word_sequences(lines: DataFrame) -> DataFrame:
    """Split each line into an ``items`` array of words, so that the sequence operators apply to text."""
    return lines.select(split_words("line").alias("items"))


def count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Return ``(line, n)``: the number of occurrences of each distinct line."""
    return count_by(lines, ["line"])


def word_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, word, n)``: the number of occurrences of each word."""
    return count_by(tokenize(lines), [*by, "word"])


def merge_word_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts with one row per batch and word into ``(word, n, n_batches)``."""
    return partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"), count("*").alias("n_batches")
    )


def normalize_word_counts(counts: DataFrame) -> DataFrame:
    """Return ``(word, n, n_spellings)``: counts merged after normalizing case and surrounding punctuation.

    Normalizing after aggregation evaluates the regular expression once per spelling rather than per occurrence.
    """
    by_normalized_word = counts.groupBy(normalize_word("word").alias("word"))
    merged = by_normalized_word.agg(
        F.sum("n").alias("n"), count("*").alias("n_spellings")
    )
    return merged.filter("word <> ''")


def index_vocabulary(counts: DataFrame) -> DataFrame:
    """Add ``word_no``, each word's one-based index in code point order."""
    return with_row_number(counts, keys=[], order=["word"], name="word_no")


def get_top_words(
    lines: DataFrame, group_col: str = "source", k: int = 50
) -> DataFrame:
    """Return ``(group_col, place, word, n, share)``: the top ``k`` words by count per group, null group included."""
    counts = word_count(lines, [group_col])
    totals = sum_by(counts, [group_col]).withColumnRenamed("n", "total")
    top_words = top_k_per_group(counts, [group_col], [desc("n"), "word"], k)
    return join_skewed_lookup(top_words, totals, [group_col]).selectExpr(
        group_col, "place", "word", "n", "n / total as share"
    )


def find_distinctive_words(
    lines: DataFrame, group_col: str = "source", k: int = 20
) -> DataFrame:
    """Return ``(group_col, place, word, n, z_score)`` for up to ``k`` overrepresented words per group, by z-score.

    The score is the log odds ratio of the word in the group against all other groups, divided by its standard
    error, so neither common words nor noise from rare ones dominates. Every count is smoothed by adding 0.5.
    """
    counts = word_count(lines, [group_col])
    group_totals = sum_by(counts, [group_col]).withColumnRenamed("n", "group_total")
    with_totals = join_skewed_lookup(
        with_group_total(counts, ["word"], name="word_total"), group_totals, [group_col]
    )
    contingency = with_totals.withColumn("total", grand_total(counts)).selectExpr(
        group_col,
        "word",
        "n",
        "n + 0.5D as here",
        "group_total - n + 0.5D as others_here",
        "word_total - n + 0.5D as elsewhere",
        "total - group_total - word_total + n + 0.5D as others_elsewhere",
    )
    log_odds_ratio = expr("ln(here * others_elsewhere / (others_here * elsewhere))")
    standard_error = expr(
        "sqrt(1 / here + 1 / others_here + 1 / elsewhere + 1 / others_elsewhere)"
    )
    scored = contingency.withColumn("z_score", log_odds_ratio / standard_error).filter(
        F.round("z_score", 9) > 0
    )
    top_words = top_k_per_group(
        scored, [group_col], [F.round("z_score", 9).desc(), "word"], k
    )
    return top_words.select(group_col, "place", "word", "n", "z_score")


def find_trending_words(
    daily_counts: DataFrame, previous_counts: DataFrame, k: int = 10, min_count: int = 3
) -> DataFrame:
    """Return ``(received_day, word, n, previous_n, growth, place)`` for each day's top ``k`` words by growth.

    Both inputs are counts per ``received_day``. Growth is the day-over-day ratio ``n / (previous_n + 1)``.
    """
    lagged = previous_counts.selectExpr(
        "received_day + 1 as received_day", "word", "n as previous_n"
    )
    joined = (
        daily_counts.filter(col("n") >= min_count)
        .join(lagged, ["received_day", "word"], "left")
        .fillna(0)
    )
    with_growth = joined.withColumn("growth", expr("n / (previous_n + 1)"))
    return top_k_per_group(
        with_growth, ["received_day"], [desc("growth"), desc("n"), "word"], k
    )


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return ``(n, n_words, words_at_least, coverage)`` for each distinct word frequency.

    ``coverage`` is the fraction of all tokens that belong to words occurring at least ``n`` times.
    """
    spectrum = count_by(counts, ["n"], "n_words")
    measures = {"words_at_least": col("n_words"), "covered": expr("n * n_words")}
    cumulative = with_running_totals(
        spectrum,
        measures,
        keys=[],
        block=-expr(f"n div {COUNTS_PER_BLOCK}"),
        order=[desc("n")],
    )
    coverage = col("covered") / grand_total(spectrum, measures["covered"])
    return cumulative.select(
        "n", "n_words", "words_at_least", coverage.alias("coverage")
    )


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return ``(u, v, n, next_share, pmi)`` for bigrams, with their pointwise mutual information in bits."""
    scored = with_lift(transition_counts(build_word_sequences(lines)), min_count)
    return scored.selectExpr(
        "u", "v", "n", "n / u_total as next_share", "log2(lift) as pmi"
    )


def build_inverted_index(lines: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return ``(word, block_no, n_files, postings)``: each word's ``file_id:count`` postings, sorted by file ID.

    Common words appear in nearly every file, so posting lists are split into blocks of ``block_size``.
    """
    postings = with_row_number(
        word_count(lines, ["file_id"]),
        keys=["word"],
        order=["file_id"],
        name="posting_no",
    )
    sorted_postings = sort_array(
        collect_list(struct("file_id", concat_ws(":", "file_id", "n").alias("text")))
    )
    return postings.groupBy(
        "word", expr(f"(posting_no - 1) div {block_size} as block_no")
    ).agg(
        count("*").alias("n_files"),
        array_join(sorted_postings["text"], " ").alias("postings"),
    )


def extract_file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(file_id, word, n, n_files, score)`` for each file's top ``k`` words by TF-IDF score.

    Scores are compared to nine decimals so that floating-point noise does not break ties.
    """
    counts = materialize(word_count(lines, ["file_id"]))
    total_files = counts.agg(count_distinct("file_id")).scalar()
    with_doc_freq = join_skewed_lookup(
        counts, count_by(counts, ["word"], "n_files"), ["word"]
    )
    scored = with_doc_freq.withColumn(
        "score", col("n") * ln(total_files / col("n_files"))
    )
    return top_k_per_group(
        scored, ["file_id"], [F.round("score", 9).desc(), "word"], k
    ).drop("place")
