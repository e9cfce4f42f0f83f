"""Shared readers that load and parse the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.access_log import parse_access_log
from tallyweave.operators.followers import parse_sequences
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.sources.tables import read_table


def read_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``access_log`` rows that end in a valid response size, parsing ``host`` and ``bytes``."""
    return parse_access_log(read_table(spark, tables, "access_log"))


def read_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``purchase_sequences`` as ``(line_id, received_at, items)``."""
    return parse_sequences(read_table(spark, tables, "purchase_sequences"))


def read_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``friend_lists`` as ``(line_id, received_at, person, friends)``."""
    return parse_adjacency(read_table(spark, tables, "friend_lists"))


def read_graph(spark: SparkSession, tables: str) -> FriendGraph:
    """Read ``friend_lists`` as an undirected graph."""
    return FriendGraph.from_lists(read_lists(spark, tables))
