"""Graph node embeddings, computed by iteratively averaging random vectors over neighbours.

This is a random projection of a power of the graph's transition matrix (Chen et al., "Fast and accurate network
embeddings via very sparse random projection"). Each step is a join and an aggregation, so no single machine holds
all the vectors. Embeddings are DataFrames with columns ``(node, vector)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, zip_with

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.operators.grouping import join_skewed_lookup
from tallyweave.sources.scratch import materialize_with_metrics


def array_from_template(template: str, dimensions: int) -> Column:
    """Build an array column with one SQL expression per dimension, substituting its index for ``{axis}``."""
    return expr(
        "array("
        + ", ".join(template.format(axis=axis) for axis in range(dimensions))
        + ")"
    )


def random_vectors(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Generate a deterministic pseudorandom vector for each node, with components between -1 and 1."""
    vector = array_from_template("xxhash64(node, {axis}) / pow(2, 63)", dimensions)
    return nodes.toDF("node").withColumn("vector", vector)


def sum_over_neighbours(
    vectors: DataFrame, edges: DataFrame, dimensions: int
) -> DataFrame:
    """Compute the weighted sum of each node's neighbour vectors over ``(node, neighbour, weight)`` edges."""
    joined = join_skewed_lookup(
        edges, vectors.toDF("neighbour", "vector"), ["neighbour"]
    )
    return joined.groupBy("node").agg(
        array_from_template("sum(weight * vector[{axis}])", dimensions).alias("vector")
    )


def centred_unit_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Mean-centre the vectors to remove their uninformative shared component, then L2-normalise them.

    The mean includes one extra zero vector, so that a single input vector is not centred to zero.
    """
    materialized, metrics = materialize_with_metrics(
        vectors,
        mean=array_from_template("sum(vector[{axis}]) / (count(*) + 1)", dimensions),
    )
    centred = zip_with(
        "vector", lit(list(metrics["mean"])), lambda value, mean: value - mean
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, value) -> total + value * value))")
    vectors_with_norm = materialized.withColumn("vector", centred).withColumn(
        "length", evaluate_once(norm)
    )
    return vectors_with_norm.selectExpr(
        "node", "transform(vector, x -> if(length > 0, x / length, 0)) as vector"
    )
