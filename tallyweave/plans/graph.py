"""Queries over the undirected friend graph, where two people share an edge if either ever lists the other."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.graph import (
    components,
    propagation,
    ranking,
    suggestions,
    triangles,
)
from tallyweave.operators.graph.friendships import build_symmetric_friend_lists
from tallyweave.plans.inputs import read_graph
from tallyweave.plans.sql_views import GRAPH
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Table, open_store
from tallyweave.sources.text_files import LINE_SCHEMA

REPAIRED_LISTS = Table("friend_lists", LINE_SCHEMA, file_format="text", at_top=True)


def symmetric_friend_lists(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build one clean, symmetric friend list per person, also written as text for the mutual friends report."""
    symmetric_lists = materialize(
        build_symmetric_friend_lists(read_graph(spark, tables))
    )
    open_store(spark, output).publish(REPAIRED_LISTS, symmetric_lists)
    return symmetric_lists


SYMMETRIC_FRIEND_LISTS_SQL = f"""WITH {GRAPH}
SELECT person, n_friends, concat_ws(' ', person, string_agg(friend, ' ' ORDER BY friend)) AS line
FROM people LEFT JOIN arcs USING (person) GROUP BY person, n_friends"""


def friendship_strength(spark: SparkSession, tables: str) -> DataFrame:
    """Score each friendship by the Jaccard similarity of the two people's other friends."""
    return triangles.compute_friendship_strength(read_graph(spark, tables))


FRIENDSHIP_STRENGTH_SQL = f"""WITH {GRAPH},
counted AS (SELECT a, b, count(middle) AS n_mutual FROM edges LEFT JOIN wedges USING (a, b) GROUP BY a, b)
SELECT a, b, n_mutual, coalesce(n_mutual / nullif(x.n_friends + y.n_friends - 2 - n_mutual, 0), 0) AS overlap
FROM counted JOIN people x ON x.person = a JOIN people y ON y.person = b"""


def people_you_may_know(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest each person's top ten non-friends by mutual friend count, requiring at least two mutual friends."""
    return suggestions.suggest_friends(read_graph(spark, tables), 10)


PEOPLE_YOU_MAY_KNOW_SQL = f"""WITH {GRAPH},
counted AS (SELECT a AS person, b AS friend, count(*) AS n_mutual FROM wedges GROUP BY a, b HAVING n_mutual > 1)
SELECT person, row_number() OVER (PARTITION BY person ORDER BY n_mutual DESC, friend) AS place,
       friend AS candidate, n_mutual
FROM counted ANTI JOIN arcs USING (person, friend) QUALIFY place <= 10"""


def person_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return triangles.count_triangles_per_person(read_graph(spark, tables))


PERSON_TRIANGLES_SQL = f"""WITH {GRAPH}
SELECT person, n_friends, count(middle) AS n_triangles,
       coalesce(2 * n_triangles / nullif(n_friends * (n_friends - 1), 0), 0) AS clustering
FROM people LEFT JOIN (FROM wedges JOIN edges USING (a, b)) ON middle = person GROUP BY person, n_friends"""


def friend_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's connected component and its size."""
    return components.connected_components(read_graph(spark, tables))


def friend_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's PageRank to within 0.1%."""
    return ranking.compute_friend_pagerank(read_graph(spark, tables))


def degrees_of_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's shortest-path distance and next hop to the highest-degree person."""
    return propagation.degrees_of_separation(read_graph(spark, tables))


def friend_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's core number in the k-core decomposition."""
    return propagation.core_numbers(read_graph(spark, tables))


def close_friend_truss(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 4-truss: the subgraph in which every edge belongs to at least two triangles."""
    return triangles.compute_truss(read_graph(spark, tables), 2)


def friend_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's community and its size after ten iterations of label propagation."""
    return propagation.run_label_propagation(read_graph(spark, tables), 10)


def personal_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of each person's ego network, excluding the person."""
    return components.personal_circles(read_graph(spark, tables))
