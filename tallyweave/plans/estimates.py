"""Approximate queries that trade bounded error for much lower memory or compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import sketches
from tallyweave.operators.graph.estimates import (
    estimate_triangles,
    estimate_two_hop_reach,
)
from tallyweave.operators.similar_items import find_similar_items
from tallyweave.plans.inputs import read_graph, read_responses, read_sequences
from tallyweave.plans.sequences import pair_counts
from tallyweave.sources.store import Table, open_store
from tallyweave.sources.tables import read_table

VOCABULARY_SUMMARIES = Table(
    "vocabulary_summaries", "source string, received_day date, n bigint, sketch binary"
)
HOST_SUMMARIES = Table(
    "host_summaries", "site string, received_day date, sketch binary"
)


def approx_vocabulary_size(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct word counts per source and overall from one stored sketch per source and day."""
    daily_sketches = sketches.build_vocabulary_sketches(
        read_table(spark, tables, "text_lines")
    )
    return sketches.estimate_vocabulary_sizes(
        open_store(spark, output).publish(VOCABULARY_SUMMARIES, daily_sketches)
    )


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter words (at least 0.1% of all tokens) without keeping a count for every word."""
    return sketches.estimate_frequent_words(
        read_table(spark, tables, "text_lines"), 1_000
    )


def approx_daily_hosts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day distinct host counts per site from stored daily sketches."""
    daily_sketches = sketches.build_host_sketches(read_responses(spark, tables))
    return sketches.estimate_daily_and_weekly_hosts(
        open_store(spark, output).publish(HOST_SUMMARIES, daily_sketches)
    )


def approx_host_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each host's p50, p90 and p99 response size using bounded memory per host."""
    return sketches.estimate_size_quantiles(read_responses(spark, tables), (50, 90, 99))


def approx_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Find each item's followers with a relative frequency of at least 5%, without the full co-occurrence matrix."""
    return sketches.estimate_frequent_followers(read_sequences(spark, tables), 20)


def approx_triangle_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the triangle count and global clustering coefficient by wedge sampling."""
    return estimate_triangles(read_graph(spark, tables))


def approx_two_step_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of people within two hops of each person."""
    return estimate_two_hop_reach(read_graph(spark, tables))


def approx_similar_items(spark: SparkSession, tables: str) -> DataFrame:
    """Find item pairs whose follower counts have cosine similarity >= 0.8, without an all-pairs comparison."""
    return find_similar_items(pair_counts(spark, tables), min_cosine=0.8, min_total=50)
