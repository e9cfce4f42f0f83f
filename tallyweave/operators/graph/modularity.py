"""Community detection by modularity optimization.

Implements the Louvain method (Blondel et al., "Fast unfolding of communities in large networks"). Nodes move to the
neighbouring community with the highest modularity gain, each community is contracted to one node, and the process
repeats. Updates are synchronous, so only a random subset of nodes may move in each iteration to prevent oscillation.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull

from tallyweave.operators.blocks import Block, block_matrix
from tallyweave.operators.graph.components import resolve_leaders
from tallyweave.operators.grouping import join_skewed_lookup, sum_by, with_group_total
from tallyweave.sources.scratch import (
    LoopScratch,
    materialize,
    materialize_with_metrics,
)

TOLERANCE = 0.001
NODE_MOVE_PERCENT = 60


def detect_item_communities(
    counts: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities from pair counts, returning ``(item, weight, family, family_size)``.

    ``family`` identifies a community by its smallest item. An item's weight is the sum of its counts in both
    directions. On convergence, merging any two communities would raise modularity by at most ``tolerance``.
    """
    symmetric_counts = counts.selectExpr("stack(2, u, v, v, u) as (node, other)", "n")
    arcs, metrics = materialize_with_metrics(
        sum_by(symmetric_counts, ["node", "other"]), total=zeroifnull(F.sum("n"))
    )
    total = max(metrics["total"], 1)
    items = nodes = materialize(sum_by(arcs, ["node"]).toDF("node", "weight"))

    levels = [items.selectExpr("node", "node as leader")]
    modularity = -1.0
    while True:
        assignments, new_modularity = _run_local_moving(nodes, arcs, total, tolerance)
        if new_modularity <= modularity + tolerance:
            break
        levels.append(assignments)
        (nodes, arcs), modularity = (
            _contract_graph(nodes, arcs, assignments),
            new_modularity,
        )
    while (assignments := _match_best_pairs(nodes, arcs, total, tolerance)) is not None:
        levels.append(assignments)
        nodes, arcs = _contract_graph(nodes, arcs, assignments)

    members = materialize(items.join(resolve_leaders(levels), "node"))
    communities = members.groupBy("leader").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    return join_skewed_lookup(members, communities, ["leader"]).selectExpr(
        "node as item", "weight", "family", "family_size"
    )


def _run_local_moving(
    nodes: DataFrame, arcs: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Move nodes until an iteration gains less than ``tolerance``, then return ``(node, leader)`` and the modularity.

    Arcs stay partitioned in blocks, so each iteration shuffles only the community assignments of their endpoints.
    """
    state = nodes.selectExpr("node", "weight", "node as leader")
    modularity = -1.0
    scratch = LoopScratch()
    schema = (
        "node {node}, weight {weight}, leader {node}, best {node}, share double".format(
            **dict(nodes.dtypes)
        )
    )
    with block_matrix(arcs, arcs.count()) as matrix:
        routes = materialize(matrix.routes().drop("n_rows"))
        for step in count():
            weighted = with_group_total(state, ["leader"], "weight", "group_weight")
            row_state = weighted.withColumnRenamed("node", "row")
            column_state = weighted.selectExpr(
                "node as column", "leader", "group_weight"
            ).join(routes, "column")
            moves = matrix.apply(
                partial(_choose_best_communities, total=total),
                schema,
                row_state,
                column_state,
            )
            moves, metrics = scratch.materialize(
                moves, quality=zeroifnull(F.sum("share"))
            )
            if metrics["quality"] < modularity + tolerance:
                return moves.select("node", "leader"), metrics["quality"]
            leader_expr = f"if(pmod(xxhash64(node, {step}), 100) < {NODE_MOVE_PERCENT}, best, leader) as leader"
            state, modularity = (
                moves.selectExpr("node", "weight", leader_expr),
                metrics["quality"],
            )


def _choose_best_communities(block: Block, total: int) -> pa.Table:
    """Return each node's ``best`` community and its contribution to the current modularity (``share``).

    Ties go to the node's current community, then to the community with the largest leader.
    """
    nodes, neighbours = block.rows, block.columns
    leaders = pc.unique(
        pa.chunked_array(nodes["leader"].chunks + neighbours["leader"].chunks)
    ).sort()
    node_labels, neighbour_labels = (
        pc.index_in(table["leader"], leaders).to_numpy()
        for table in (nodes, neighbours)
    )
    weights = nodes["weight"].to_numpy().astype(float)
    community_weights = np.zeros(len(leaders))
    community_weights[node_labels], community_weights[neighbour_labels] = (
        nodes["group_weight"].to_numpy(),
        neighbours["group_weight"].to_numpy(),
    )

    target_labels = neighbour_labels[block.column_at]
    is_internal = target_labels == node_labels[block.row_at]
    self_columns = (
        pc.index_in(nodes["row"], neighbours["column"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    internal_weights = block.row_sums(block.values * is_internal)
    self_loop_weights = block.row_sums(
        block.values * (self_columns[block.row_at] == block.column_at)
    )
    move_keys, move_indices = np.unique(
        (block.row_at * len(leaders) + target_labels)[~is_internal], return_inverse=True
    )
    move_nodes, move_labels = np.divmod(move_keys, len(leaders))

    # A node's gain is its edge weight to the community's other members, minus the weight expected under the null model.
    current_gains = (
        internal_weights
        - self_loop_weights
        - weights * (community_weights[node_labels] - weights) / total
    )
    gains = (
        np.bincount(move_indices, block.values[~is_internal])
        - weights[move_nodes] * community_weights[move_labels] / total
    )
    best_gains = current_gains.copy()
    best_labels = np.full(len(nodes), -1)
    np.maximum.at(best_gains, move_nodes, gains)
    is_best_move = (gains == best_gains[move_nodes]) & (
        gains > current_gains[move_nodes]
    )
    np.maximum.at(best_labels, move_nodes[is_best_move], move_labels[is_best_move])
    result_columns = {
        "best": leaders.take(np.where(best_labels < 0, node_labels, best_labels)),
        "share": (internal_weights - weights * community_weights[node_labels] / total)
        / total,
    }
    return pa.table(
        {
            "node": nodes["row"],
            "weight": nodes["weight"],
            "leader": nodes["leader"],
            **result_columns,
        }
    )


def _match_best_pairs(
    nodes: DataFrame, arcs: DataFrame, total: int, tolerance: float
) -> DataFrame | None:
    """Return ``(node, leader)`` assignments merging mutual best matches, or None if no gain exceeds ``tolerance``."""
    weighted = join_skewed_lookup(
        join_skewed_lookup(arcs.filter("node <> other"), nodes, ["node"]),
        nodes.toDF("other", "its_weight"),
        ["other"],
    )
    gains = weighted.withColumn(
        "gain", expr(f"2 * (n - double(weight) * its_weight / {total}) / {total}")
    )
    best_pair = expr(
        "max(struct(gain, least(node, other) as a, greatest(node, other) as b)) as pair"
    )
    proposals = (
        gains.filter(col("gain") > tolerance)
        .groupBy("node")
        .agg(best_pair)
        .withColumn("n", lit(1))
    )
    matches = (
        with_group_total(proposals, ["pair"])
        .filter("total = 2")
        .selectExpr("node", "pair.a as partner")
    )
    assignments = nodes.join(matches, "node", "left").selectExpr(
        "node", "coalesce(partner, node) as leader"
    )
    assignments, metrics = materialize_with_metrics(
        assignments, joined=count_if(col("node") != col("leader"))
    )
    return assignments if metrics["joined"] else None


def _contract_graph(
    nodes: DataFrame, arcs: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community to a single node. Its internal edges become a self-loop."""
    communities = sum_by(nodes.join(assignments, "node"), ["leader"], ["weight"])
    community_arcs = join_skewed_lookup(
        join_skewed_lookup(arcs, assignments.toDF("node", "x"), ["node"]),
        assignments.toDF("other", "y"),
        ["other"],
    )
    return materialize(communities.toDF("node", "weight")), materialize(
        sum_by(community_arcs, ["x", "y"]).toDF("node", "other", "n")
    )
