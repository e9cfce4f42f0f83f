"""Queries that fit a model, save it, and produce results from the saved model."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.models import (
    friend_links,
    host_clusters,
    item_tastes,
    source_classifier,
    topics,
)
from tallyweave.models.item_vectors import ITEM_VECTORS, learn_item_vectors
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.holdout import split_latest_days
from tallyweave.operators.words import word_count
from tallyweave.plans.inputs import read_responses, read_sequences
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import open_store
from tallyweave.sources.tables import read_table


def learned_item_recommendations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recommend ten new items per customer, holding out the latest week of purchases for evaluation."""
    events = read_table(spark, tables, "purchase_events")
    valid_events = events.filter(
        "customer_id is not null and bought_at is not null and item <> ''"
    )
    train_df, _ = split_latest_days(valid_events, "bought_at")
    first_purchases = item_tastes.first_purchases(train_df)
    store = open_store(spark, output)
    item_tastes.fit(store, first_purchases)
    return item_tastes.recommend(store, first_purchases, 10)


def item_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and store a 32-dimensional unit-norm embedding for each item purchased at least five times."""
    return open_store(spark, output).publish(
        ITEM_VECTORS, learn_item_vectors(read_sequences(spark, tables), 5)
    )


def learned_friend_suggestions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict up to ten new friends per person, holding out the latest week of lists for evaluation."""
    train_df, _ = split_latest_days(
        read_table(spark, tables, "friend_lists"), "received_at"
    )
    friend_lists = parse_adjacency(train_df)
    graph = FriendGraph.from_lists(friend_lists)
    store = open_store(spark, output)
    friend_links.fit(store, friend_lists, graph)
    return friend_links.suggest_friends(store, friend_lists, graph, 10)


def host_segments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster client hosts into four segments by request frequency and response size."""
    features = materialize(
        host_clusters.build_host_features(read_responses(spark, tables))
    )
    store = open_store(spark, output)
    host_clusters.fit(store, features, 4)
    return host_clusters.assign_segments(store, features)


def line_source_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a text classifier on lines with a known source and predict the source of unlabeled lines."""
    lines = read_table(spark, tables, "text_lines")
    store = open_store(spark, output)
    source_classifier.fit(store, lines)
    return source_classifier.predict(store, lines.filter("source is null"))


def file_topics(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit an eight-topic model, store each topic's top terms, and return each file's topic distribution."""
    lines = read_table(spark, tables, "text_lines")
    store = open_store(spark, output)
    topics.fit(store, word_count(lines, ["file_id"]), 8)
    return topics.get_topic_distributions(store, lines.select("file_id").distinct())
