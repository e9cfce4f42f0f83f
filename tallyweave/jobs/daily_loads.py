"""Incremental loads of text and purchase sequences, delivered in complete UTC days of ``received_at``.

The store tracks progress by day rather than by load, so a day that has already been loaded is skipped
even if it is redelivered as part of a different load.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweave.functions.days import shift_day, utc_day
from tallyweave.operators.followers import (
    pair_counts,
    parse_sequences,
    relative_frequencies,
)
from tallyweave.operators.grouping import sum_by
from tallyweave.operators.words import tokenize
from tallyweave.sources.store import Store, Table, collect_distinct_values

ROLLING_DAYS = 7


def _merge_word_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


WORD_STATS = Table(
    "word_counts",
    "word string, n bigint, first_day date, last_day date",
    bucket_by=("word",),
    combine=_merge_word_stats,
)
DAILY_PAIR_COUNTS = Table(
    "daily_pair_counts",
    "received_day date, u string, v string, n bigint",
    day_column="received_day",
)
ROLLING_FREQUENCIES = Table(
    "rolling_shares", "u string, v string, n bigint, rel_freq double"
)


def load_word_counts(store: Store, lines: DataFrame) -> None:
    """Merge word counts for new days into the store, tracking the first and last day each word was seen."""
    with store.transaction("the word count load"):
        loaded_days = set(store.progress.get("days", ()))
        if (
            new_days := set(collect_distinct_values(lines, utc_day("received_at")))
            - loaded_days
        ):
            words = tokenize(_filter_by_days(lines, new_days))
            word_stats = words.selectExpr(
                "word",
                "1 as n",
                "received_day as first_day",
                "received_day as last_day",
            )
            store.merge(WORD_STATS, _merge_word_stats(word_stats))
            store.progress["days"] = sorted(loaded_days | new_days)


def load_rolling_shares(
    store: Store, lines: DataFrame, span: int = ROLLING_DAYS
) -> None:
    """Update pair relative frequencies over a rolling window of ``span`` days ending on the latest loaded day.

    Pair counts are stored per day, so expired days can be dropped without reprocessing any input. Incoming
    days that are already outside the window are ignored.
    """
    with store.transaction("the rolling share load"):
        loaded_days = set(store.progress.get("days", ()))
        all_days = loaded_days.union(
            collect_distinct_values(lines, utc_day("received_at"))
        )
        latest_day = max(all_days, default="")
        window_days = {day for day in all_days if shift_day(day, span) > latest_day}
        if new_days := window_days - loaded_days:
            store.retire(DAILY_PAIR_COUNTS, loaded_days - window_days)
            store.append(
                DAILY_PAIR_COUNTS,
                pair_counts(
                    parse_sequences(_filter_by_days(lines, new_days)), ["received_day"]
                ),
            )
            store.replace(
                ROLLING_FREQUENCIES,
                relative_frequencies(sum_by(store.read(DAILY_PAIR_COUNTS), ["u", "v"])),
            )
            store.progress["days"] = sorted(window_days)


def _filter_by_days(lines: DataFrame, days: Collection[str]) -> DataFrame:
    lines_with_day = lines.withColumn("received_day", utc_day("received_at"))
    return lines_with_day.filter(
        col("received_day").isin([lit(day).cast("date") for day in sorted(days)])
    )
