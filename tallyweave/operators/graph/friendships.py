"""Build a deduplicated, undirected graph from raw friend lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode_outer,
    monotonically_increasing_id,
    zeroifnull,
)

from tallyweave.operators.grouping import hint_shuffle_hash_if_fits, join_skewed_lookup
from tallyweave.operators.ordering import CHUNK_SIZE, concat_in_order
from tallyweave.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class FriendGraph:
    """A materialized undirected graph without duplicate edges or self-loops.

    ``people`` is ``(person, n_friends)`` and includes isolated nodes. ``arcs`` is ``(person, friend)``
    and holds each friendship in both directions.
    """

    people: DataFrame
    arcs: DataFrame
    n_friendships: int

    @classmethod
    def from_lists(cls, friend_lists: DataFrame) -> "FriendGraph":
        """Build a graph with a node for every name and an edge wherever either person lists the other."""
        return cls.from_pairs(
            friend_lists.select(
                col("person").alias("a"), explode_outer("friends").alias("b")
            )
        )

    @classmethod
    def from_pairs(cls, pairs: DataFrame) -> "FriendGraph":
        """Build a graph from unordered ``(a, b)`` pairs. If ``b`` is null or equals ``a``, only node ``a`` is added."""
        canonical_edges = pairs.selectExpr(
            "least(a, b) as low", "if(a <> b, greatest(a, b), null) as high"
        ).distinct()
        symmetric_arcs = canonical_edges.selectExpr(
            "stack(2, low, high, high, low) as (person, friend)"
        )
        entries = materialize(symmetric_arcs.filter("person is not null"))
        degrees = entries.groupBy("person").agg(count("friend").alias("n_friends"))
        people, metrics = materialize_with_metrics(
            degrees, arcs=zeroifnull(F.sum("n_friends"))
        )
        return cls(people, entries.filter("friend is not null"), metrics["arcs"] // 2)

    @property
    def friendships(self) -> DataFrame:
        """The undirected edges as ``(a, b)`` with ``a < b``."""
        return self.arcs.filter("person < friend").toDF("a", "b")

    def friendships_with_degrees(self) -> DataFrame:
        """Return each edge with the degrees of both endpoints as ``(a, b, a_friends, b_friends)``."""
        with_a_degree = join_skewed_lookup(
            self.friendships, self.people.toDF("a", "a_friends"), ["a"]
        )
        return join_skewed_lookup(
            with_a_degree, self.people.toDF("b", "b_friends"), ["b"]
        )

    def numbered(self) -> tuple["FriendGraph", DataFrame]:
        """Return the graph with numeric IDs, which are cheaper to shuffle, and a ``(number, name)`` lookup table.

        IDs preserve the sort order of the names, so comparisons and tie-breaking are unchanged.
        """
        sorted_people = self.people.orderBy("person").withColumn(
            "number", monotonically_increasing_id()
        )
        people, n_people = materialize_with_count(sorted_people)
        name_lookup = hint_shuffle_hash_if_fits(
            people.selectExpr("number", "person as name"), n_people
        )
        friendships = materialize(
            map_column_values(
                self.friendships, name_lookup.select("name", "number"), "a", "b"
            )
        )
        arcs = friendships.selectExpr("stack(2, a, b, b, a) as (person, friend)")
        graph = FriendGraph(
            people.selectExpr("number as person", "n_friends"), arcs, self.n_friendships
        )
        return graph, name_lookup


def map_column_values(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in ``columns`` using an ``(old, new)`` mapping table, such as IDs to names."""
    for column in columns:
        joined = join_skewed_lookup(df, mapping.toDF(column, "_translated"), [column])
        df = joined.withColumn(column, col("_translated")).drop("_translated")
    return df


def build_symmetric_friend_lists(
    graph: FriendGraph, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``(person, n_friends, line)`` with one symmetrized export line per person, friends sorted ascending."""
    friends = concat_in_order(
        graph.arcs, "friend", keys=["person"], order=["friend"], chunk_size=chunk_size
    )
    return graph.people.join(friends, "person", "left").withColumn(
        "line", concat_ws(" ", "person", "line")
    )
