"""Adjacency lists pre-partitioned for the repeated joins in iterative graph jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from tallyweave.operators.grouping import join_skewed_lookup, get_parallelism

# Target number of arcs per salt bucket (the lane column). Salting spreads a hub's arcs across the cluster.
ARCS_PER_LANE = 2_048
MIN_ARCS_PER_TASK = 50_000
STEPS_PER_CHECKPOINT = 2


@contextmanager
def cached_adjacency(
    nodes: DataFrame, arcs: DataFrame, n_arcs: int
) -> Iterator[DataFrame]:
    """Cache ``(node, target, weight)`` arcs by join key, so that iterations shuffle only state and messages.

    ``nodes`` has columns ``(node, degree)``. ``arcs`` must not contain self-loops. Both DataFrames should be
    materialized so that the cache can be rebuilt from shared storage if an executor is lost.
    """
    adjacency = (
        join_skewed_lookup(arcs, nodes, ["node"])
        .withColumn(
            "lane", expr(f"pmod(xxhash64(target), degree div {ARCS_PER_LANE} + 1)")
        )
        .repartition(get_parallelism(arcs, n_arcs // MIN_ARCS_PER_TASK), "node", "lane")
        .groupBy("node", "lane")
        .agg(collect_list(struct("target", "weight")).alias("arcs"))
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    try:
        # Spark only recognises a cached DataFrame's partitioning once the cache is populated.
        adjacency.count()
        yield adjacency
    finally:
        adjacency.unpersist()


def send_messages(state: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Send each node's state to its neighbours, adding ``target``, ``weight`` and ``own``.

    Each node also sends itself one message, flagged ``own``. Grouping by target then yields a node's previous state
    with its incoming messages, so each iteration reads the state only once. ``state`` requires ``node`` and ``degree``.
    """
    self_loop_sql = "if(lane = 0, array(struct(node as target, 0D as weight)), array())"
    return (
        _salted_join(state, adjacency, "left")
        .selectExpr(
            "* except (lane, arcs)",
            f"inline(concat({self_loop_sql}, coalesce(arcs, array())))",
        )
        .selectExpr("*", "target = node as own")
    )


def send_from_frontier(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Send each frontier row to its node's neighbours, adding ``target``. Only the frontier is shuffled."""
    with_arcs = _salted_join(frontier, adjacency, "inner")
    return with_arcs.selectExpr(
        "* except (lane, arcs)", "explode(arcs.target) as target"
    )


def _salted_join(state: DataFrame, adjacency: DataFrame, how: str) -> DataFrame:
    salted_state = state.selectExpr(
        "*", f"explode(sequence(0, degree div {ARCS_PER_LANE})) as lane"
    )
    return salted_state.join(adjacency.hint("merge"), ["node", "lane"], how)
