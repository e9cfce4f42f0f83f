"""Low-dimensional item embeddings, in which items that co-occur in purchase sequences have similar vectors.

MLlib's Word2Vec holds every item's vector in every task, which limits the catalogue size. Averaging over an
item association graph has no such limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode_outer

from tallyweave.models.embedding import (
    centred_unit_vectors,
    random_vectors,
    sum_over_neighbours,
)
from tallyweave.operators.grouping import count_by, with_group_total
from tallyweave.operators.pair_scores import with_lift
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Table

ITEM_VECTORS = Table("item_vectors", "item string, n bigint, vector array<float>")

DIMENSIONS = 32
# Two items co-occur if they are at most this many positions apart.
CONTEXT_WINDOW = 2
PROPAGATION_STEPS = 3


def learn_item_vectors(
    sequences: DataFrame,
    min_count: int = 5,
    dimensions: int = DIMENSIONS,
    window_size: int = CONTEXT_WINDOW,
    steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Return ``(item, n, vector)`` with a unit vector for each item that occurs at least ``min_count`` times.

    Rarer items are excluded from the output but still take part in propagation.
    """
    item_counts = materialize(
        count_by(sequences.select(explode("items").alias("node")), ["node"])
    )
    self_loops = item_counts.selectExpr("node", "node as neighbour", "1D as weight")
    associations = materialize(
        _build_association_edges(sequences, window_size).union(self_loops)
    )
    with_totals = with_group_total(associations, ["node"], "weight")
    edges = with_totals.selectExpr("node", "neighbour", "weight / total as weight")

    vectors = random_vectors(item_counts.select("node"), dimensions)
    for _ in range(steps):
        vectors = sum_over_neighbours(vectors, edges, dimensions)

    frequent_items = item_counts.filter(col("n") >= min_count)
    unit_vectors = centred_unit_vectors(
        vectors.join(frequent_items, "node", "left_semi"), dimensions
    )
    return frequent_items.join(unit_vectors, "node").selectExpr(
        "node as item", "n", "cast(vector as array<float>) as vector"
    )


def _build_association_edges(sequences: DataFrame, window_size: int) -> DataFrame:
    """Build bidirectional edges between items that co-occur more often than expected by chance (lift > 1)."""
    exploded = sequences.select("items", posexplode_outer("items").alias("pos", "u"))
    pairs = exploded.selectExpr(
        "u", f"explode(slice(items, pos + 2, {window_size})) as v"
    ).filter("u <> v")
    pair_counts = count_by(
        pairs.selectExpr("stack(2, u, v, v, u) as (u, v)"), ["u", "v"]
    )
    associations = with_lift(pair_counts, min_count=1).filter("lift > 1")
    return associations.selectExpr(
        "u as node", "v as neighbour", "n * ln(lift) as weight"
    )
