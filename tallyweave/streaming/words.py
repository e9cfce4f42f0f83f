"""Compute running word counts and trending words from a stream of text lines. Late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.days import shift_day, utc_day
from tallyweave.operators.grouping import sum_by
from tallyweave.operators.words import find_trending_words, tokenize, word_count
from tallyweave.sources.store import Store, Table, collect_distinct_values
from tallyweave.streaming.runner import StreamJob


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.max("last_seen_at").alias("last_seen_at")
    )


RUNNING_COUNTS = Table(
    "word_counts",
    "word string, n bigint, last_seen_at timestamp",
    bucket_by=("word",),
    combine=_merge_counts,
)
DAILY_COUNTS = Table(
    "daily_word_counts",
    "received_day date, word string, n bigint",
    day_column="received_day",
    combine=partial(sum_by, keys=["received_day", "word"]),
)
RISING_WORDS = Table(
    "rising_words",
    "received_day date, place bigint, word string, n bigint, previous_n bigint, growth double",
    day_column="received_day",
)


def update_word_counts(store: Store, lines: DataFrame) -> None:
    """Update each word's running count and last-seen timestamp."""
    occurrences = tokenize(lines).selectExpr(
        "word", "1 as n", "received_at as last_seen_at"
    )
    store.merge(RUNNING_COUNTS, _merge_counts(occurrences))


def update_rising_words(store: Store, lines: DataFrame) -> None:
    """Update the daily trending words, recomputing the ranking for each day in the batch and the day after it."""
    lines = lines.withColumn("received_day", utc_day("received_at"))
    batch_days = collect_distinct_values(lines, "received_day")
    store.merge(DAILY_COUNTS, word_count(lines, ["received_day"]), batch_days)
    days_to_rank = {shift_day(day, offset) for day in batch_days for offset in (0, 1)}
    previous_counts = store.read(
        DAILY_COUNTS, {shift_day(day, -1) for day in days_to_rank}
    )
    store.replace(
        RISING_WORDS,
        find_trending_words(store.read(DAILY_COUNTS, days_to_rank), previous_counts),
        days_to_rank,
    )


WORD_COUNT = StreamJob(
    "text_lines", update_word_counts, lambda store: store.read(RUNNING_COUNTS)
)
TRENDING_WORDS = StreamJob(
    "text_lines", update_rising_words, lambda store: store.read(RISING_WORDS)
)
