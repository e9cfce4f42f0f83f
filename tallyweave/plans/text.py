"""Word-level queries over the ``text_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs.daily_loads import WORD_STATS, load_word_counts
from tallyweave.jobs.reports import REPORT, WORD_LAYOUT
from tallyweave.operators import words
from tallyweave.operators.followers import pair_counts, top_followers, window_totals
from tallyweave.operators.grouping import get_parallelism
from tallyweave.operators.reports import sort_by_key, with_report_line
from tallyweave.plans.feeds import split_into_daily_loads
from tallyweave.plans.sql_views import FOLLOWERS, WORDS
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Table, open_store
from tallyweave.sources.tables import read_table

INVERTED_INDEX = Table(
    "inverted_index",
    "word string, block_no bigint, n_files bigint, postings string",
    at_top=True,
)


def _read_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per word occurrence, with its line ID and position."""
    return words.tokenize(_read_text_lines(spark, tables).select("line_id", "line"))


TOKENIZE_LINES_SQL = f"WITH {WORDS} SELECT line_id, pos, word FROM words"


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.word_count(_read_text_lines(spark, tables))


WORD_COUNT_SQL = f"WITH {WORDS} SELECT word, count(*) AS n FROM words GROUP BY word"


def sorted_vocabulary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return word counts indexed in code point order, and write a report that is globally sorted across files."""
    counts_df = materialize(word_count(spark, tables))
    sorted_df = sort_by_key(counts_df, WORD_LAYOUT.keys, get_parallelism(counts_df))
    open_store(spark, output).publish(REPORT, with_report_line(sorted_df, WORD_LAYOUT))
    return words.index_vocabulary(counts_df)


SORTED_VOCABULARY_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY word) AS word_no FROM ({WORD_COUNT_SQL})"
)


def top_words_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 50 most frequent words per source, with their share of that source's total word count."""
    return words.get_top_words(_read_text_lines(spark, tables), "source", 50)


TOP_WORDS_BY_SOURCE_SQL = f"""WITH {WORDS}
SELECT source, row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, word) AS place,
       word, count(*) AS n, n / sum(n) OVER (PARTITION BY source) AS share
FROM words GROUP BY source, word QUALIFY place <= 50"""


def distinctive_words_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return up to 20 overrepresented words per source, ranked by log-odds z-score against the other sources."""
    return words.find_distinctive_words(_read_text_lines(spark, tables), "source", 20)


DISTINCTIVE_WORDS_BY_SOURCE_SQL = f"""WITH {WORDS},
cells AS (
    SELECT source, word, n, n + 0.5e0 AS a, sum(n) OVER (PARTITION BY source) - n + 0.5e0 AS b,
           sum(n) OVER (PARTITION BY word) - n + 0.5e0 AS c, sum(n) OVER () + 2 AS all_cells
    FROM (SELECT source, word, count(*) AS n FROM words GROUP BY ALL)),
scored AS (
    SELECT *, all_cells - a - b - c AS d, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z_score
    FROM cells)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY round(z_score, 9) DESC, word) AS place,
       word, n, z_score
FROM scored WHERE round(z_score, 9) > 0 QUALIFY place <= 20"""


def folded_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count words and their distinct spellings after lowercasing and stripping surrounding punctuation."""
    return words.normalize_word_counts(word_count(spark, tables))


# DuckDB lowercases one character at a time, so the Unicode rules for final sigma and dotted I are applied explicitly.
FOLDED_WORD_COUNT_SQL = rf"""WITH {WORDS},
stripped AS (SELECT word, regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS core FROM words)
SELECT lower(replace(regexp_replace(core, '(\pL)Σ$', '\1ς'), 'İ', 'i' || chr(775))) AS word,
       count(*) AS n, count(DISTINCT word) AS n_spellings
FROM stripped WHERE core <> '' GROUP BY 1"""


def word_frequency_spectrum(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words at each frequency, with cumulative corpus coverage from the highest frequency down."""
    return words.compute_frequency_spectrum(word_count(spark, tables))


WORD_FREQUENCY_SPECTRUM_SQL = f"""
WITH spectrum AS (SELECT n, count(*) AS n_words FROM ({WORD_COUNT_SQL}) GROUP BY n)
SELECT s.n, s.n_words, CAST(sum(t.n_words) AS BIGINT) AS words_at_least,
       sum(t.n * t.n_words) / (SELECT sum(n * n_words) FROM spectrum) AS coverage
FROM spectrum s JOIN spectrum t ON t.n >= s.n GROUP BY s.n, s.n_words"""


def word_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten words that most often follow each word within a line, with their relative frequencies."""
    sequences_df = words.build_word_sequences(_read_text_lines(spark, tables))
    totals_df = window_totals(sequences_df)
    return top_followers(
        pair_counts(sequences_df, totals=totals_df), 10, totals=totals_df
    )


WORD_RELATIVE_FREQ_SQL = f"""
WITH {WORDS}, items AS (SELECT line_id AS seq, pos, word AS item FROM words), {FOLLOWERS}
SELECT u, place, v, n, rel_freq FROM shares WHERE place <= 10"""


def word_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Score bigrams that occur at least five times by pointwise mutual information (PMI)."""
    return words.find_collocations(_read_text_lines(spark, tables), 5)


WORD_COLLOCATIONS_SQL = f"""WITH {WORDS},
bigrams AS (
    SELECT x.word AS u, y.word AS v, count(*) AS n
    FROM words x JOIN words y ON y.line_id = x.line_id AND y.pos = x.pos + 1 GROUP BY ALL)
SELECT u, v, n, n / sum(n) OVER (PARTITION BY u) AS next_share,
       log2(n * sum(n) OVER () / (sum(n) OVER (PARTITION BY u) * sum(n) OVER (PARTITION BY v))) AS pmi
FROM bigrams QUALIFY n >= 5"""


def inverted_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and publish an inverted index from words to files, in blocks of 1,000 postings."""
    index_df = words.build_inverted_index(_read_text_lines(spark, tables), 1_000)
    return open_store(spark, output).publish(
        INVERTED_INDEX, index_df.sortWithinPartitions("word", "block_no")
    )


INVERTED_INDEX_SQL = f"""WITH {WORDS},
postings AS (
    SELECT word, file_id, count(*) AS n,
           (row_number() OVER (PARTITION BY word ORDER BY file_id) - 1) // 1000 AS block_no
    FROM words GROUP BY word, file_id)
SELECT word, block_no, count(*) AS n_files, string_agg(file_id || ':' || n, ' ' ORDER BY file_id) AS postings
FROM postings GROUP BY word, block_no"""


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five keywords per file by TF-IDF."""
    return words.extract_file_keywords(_read_text_lines(spark, tables), 5)


FILE_KEYWORDS_SQL = f"""WITH {WORDS},
counts AS (
    SELECT file_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files
    FROM words GROUP BY file_id, word),
scored AS (SELECT *, n * ln((SELECT count(DISTINCT file_id) FROM words) / n_files) AS score FROM counts)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word) <= 5"""


def word_counts_daily_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert word counts in batches of whole days, and return them with first-seen and last-seen dates."""
    store = open_store(spark, output)
    for batch_df in split_into_daily_loads(_read_text_lines(spark, tables)):
        load_word_counts(store, batch_df)
    return store.read(WORD_STATS)


WORD_COUNTS_DAILY_UPSERT_SQL = f"""WITH {WORDS}
SELECT word, count(*) AS n, min(received_day) AS first_day, max(received_day) AS last_day
FROM words GROUP BY word"""
