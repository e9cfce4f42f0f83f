"""PageRank for the friendship graph and for the item graph weighted by relative follower frequency."""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tallyweave.operators.blocks import (
    num_blocks_for,
    repartition_by_block,
    cached_blocks,
)
from tallyweave.operators.followers import pair_counts, relative_frequencies
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.grouping import count_by, join_skewed_lookup, get_parallelism
from tallyweave.sources.scratch import LoopScratch, materialize, materialize_with_count

DAMPING = 0.85
TOLERANCE = 0.001
# Optimal momentum when all eigenvalues are real, as in an undirected graph. Directed graphs use a lower value.
UNDIRECTED_MOMENTUM = 2 / (1 + math.sqrt(1 - DAMPING**2)) - 1
DIRECTED_MOMENTUM = 0.25
TELEPORT_PROBABILITY = 1 - DAMPING
# Momentum makes the error oscillate, so convergence is checked every other iteration.
CONVERGENCE_CHECK_INTERVAL = 2
MIN_ARCS_PER_BLOCK = 150_000
# A node ID is its block ID followed by this many bits of local index, matching monotonically_increasing_id.
POSITION_BITS = 33

# The binary columns hold serialized NumPy arrays.
_ARC_SCHEMA = (
    "block bigint, sources binary, weights binary, target_at binary, targets binary"
)
_MESSAGE_SCHEMA = "block bigint, gaps binary, amounts binary"
_STATE_SCHEMA = "block bigint, score binary, pending binary, push binary, most_pending double, sum_pending double, total double"


def compute_friend_pagerank(
    graph: FriendGraph, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank over the friendship graph, returning ``(person, score)``."""
    nodes = graph.people.toDF("node", "degree")
    arcs = graph.arcs.selectExpr(
        "person as node", "friend as target", "double(null) as weight"
    )
    return compute_pagerank(
        nodes, arcs, 2 * graph.n_friendships, tolerance, UNDIRECTED_MOMENTUM
    ).toDF("person", "score")


def compute_item_pagerank(
    sequences: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank as ``(item, score)``, using relative follower frequencies as transition probabilities."""
    frequencies = relative_frequencies(pair_counts(sequences))
    arcs, n_arcs = materialize_with_count(
        frequencies.selectExpr("u as node", "v as target", "rel_freq as weight")
    )
    items = sequences.select(explode("items").alias("node")).distinct()
    nodes = materialize(
        items.join(count_by(arcs, ["node"], "degree"), "node", "left").fillna(0)
    )
    return compute_pagerank(nodes, arcs, n_arcs, tolerance).toDF("item", "score")


def compute_pagerank(
    nodes: DataFrame,
    arcs: DataFrame,
    n_arcs: int,
    tolerance: float = TOLERANCE,
    momentum: float = DIRECTED_MOMENTUM,
) -> DataFrame:
    """Return ``(node, score)`` with PageRank scores that sum to 1, each with relative error at most ``tolerance``.

    ``nodes`` is ``(node, degree)``. ``arcs`` is ``(node, target, weight)``, where a node's weights sum to 1
    or are null for uniform weighting.

    Every node starts with a residual (``pending``) of ``TELEPORT_PROBABILITY``. A *push* adds an amount to the
    node's score and propagates the damped amount to its targets. Dangling nodes need no special handling, as
    redistributing their score would only scale the result. Once no residual exceeds ``e * TELEPORT_PROBABILITY``,
    every score has a relative error of at most ``e``.

    Each push includes a ``momentum`` fraction of the previous one, which saves up to half the iterations. Directed
    cycles can make this diverge, so momentum is disabled if the error decays more slowly than is guaranteed without it.

    Nodes and arcs stay partitioned in blocks. In each iteration, a block sends one array of pre-aggregated
    contributions to each target block.
    """
    residual_threshold = TELEPORT_PROBABILITY * tolerance / (2 + tolerance)
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.selectExpr("node", "0D as score")
    n_blocks = max(
        num_blocks_for(n_arcs + n_nodes),
        get_parallelism(arcs, n_arcs // MIN_ARCS_PER_BLOCK),
    )
    ids = materialize(
        nodes.repartition(n_blocks, "node").select(
            "node", monotonically_increasing_id().alias("id")
        )
    )
    block = shiftright("id", POSITION_BITS).alias("block")
    indexed_arcs = join_skewed_lookup(
        join_skewed_lookup(arcs, ids.toDF("target", "target_id"), ["target"]),
        ids,
        ["node"],
    )
    packed_arcs = _group_by_block(
        indexed_arcs.select(block, "id", "target_id", "weight"), n_blocks
    ).applyInArrow(_pack_arcs, _ARC_SCHEMA)

    scratch = LoopScratch()
    state, _ = scratch.materialize(
        _group_by_block(count_by(ids, [block]), n_blocks).applyInArrow(
            _init_state, _STATE_SCHEMA
        )
    )
    with cached_blocks(packed_arcs, n_blocks) as adjacency:
        for step in itertools.count(1):
            pushes = _group_by_block(state.select("block", "push"), n_blocks)
            messages = (
                adjacency.groupBy("block")
                .cogroup(pushes)
                .applyInArrow(_send_messages, _MESSAGE_SCHEMA)
            )
            state_with_messages = _group_by_block(
                state.unionByName(messages, allowMissingColumns=True), n_blocks
            )
            state, metrics = scratch.materialize(
                state_with_messages.applyInArrow(
                    _make_receiver(momentum), _STATE_SCHEMA
                ),
                most_pending=F.max("most_pending"),
                mean_pending=F.sum("sum_pending") / n_nodes,
                total=F.sum("total"),
            )
            if step % CONVERGENCE_CHECK_INTERVAL:
                continue
            if metrics["most_pending"] <= residual_threshold:
                break
            if metrics["mean_pending"] > 2 * DAMPING**step:
                momentum = 0.0
    scores = _group_by_block(state.select("block", "score"), n_blocks).applyInArrow(
        _unpack_scores, "id bigint, score double"
    )
    return ids.join(scores, "id").select(
        "node", (col("score") / lit(metrics["total"])).alias("score")
    )


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    return repartition_by_block(df, n_blocks).groupBy("block")


def _pack_arcs(arcs: pa.Table) -> pa.Table:
    sources = _get_local_indices(arcs["id"].to_numpy())
    targets, target_indices = np.unique(
        arcs["target_id"].to_numpy(), return_inverse=True
    )
    weights = arcs["weight"].to_numpy()
    weights = np.where(np.isnan(weights), 1 / np.bincount(sources)[sources], weights)
    order = np.argsort(sources)
    arc_arrays = {
        "sources": sources,
        "weights": weights,
        "target_at": target_indices.astype(np.int32),
    }
    buffers = {name: [values[order].tobytes()] for name, values in arc_arrays.items()}
    return pa.table(
        {"block": arcs["block"][:1], **buffers, "targets": [targets.tobytes()]}
    )


def _init_state(size: pa.Table) -> pa.Table:
    # An initial push of 1 starts the scores at the uniform distribution instead of zero.
    n = size["n"][0].as_py()
    return _pack_state(
        size["block"],
        score=np.zeros(n),
        pending=np.full(n, TELEPORT_PROBABILITY),
        push=np.ones(n),
    )


def _send_messages(arcs: pa.Table, state: pa.Table) -> pa.Table:
    """Build one message per target block, with delta-encoded target indices and their summed contributions."""
    contributions = (
        DAMPING
        * _unpack_array(state["push"])[_unpack_array(arcs["sources"], np.int32)]
        * _unpack_array(arcs["weights"])
    )
    targets = _unpack_array(arcs["targets"], np.int64)
    amounts = np.bincount(_unpack_array(arcs["target_at"], np.int32), contributions)
    blocks, starts = np.unique(targets >> POSITION_BITS, return_index=True)
    block_slices = [
        slice(*bounds) for bounds in itertools.pairwise([*starts, len(targets)])
    ]
    index_deltas = [
        np.diff(_get_local_indices(targets[block_slice]), prepend=np.int32(0)).tobytes()
        for block_slice in block_slices
    ]
    amounts = [amounts[block_slice].tobytes() for block_slice in block_slices]
    return pa.table(
        {
            "block": blocks,
            "gaps": pa.array(index_deltas, pa.binary()),
            "amounts": pa.array(amounts, pa.binary()),
        }
    )


def _make_receiver(momentum: float) -> Callable[[pa.Table], pa.Table]:
    def apply_messages(table: pa.Table) -> pa.Table:
        score, residual, push = (
            _unpack_array(table[name]) for name in ("score", "pending", "push")
        )
        residual = residual - push
        for index_deltas, amounts in zip(
            table["gaps"].drop_null(), table["amounts"].drop_null()
        ):
            residual[
                np.frombuffer(index_deltas.as_buffer(), np.int32).cumsum()
            ] += np.frombuffer(amounts.as_buffer())
        return _pack_state(
            table["block"],
            score + push,
            residual,
            residual + momentum * (residual + push),
        )

    return apply_messages


def _pack_state(
    block: pa.ChunkedArray, score: np.ndarray, pending: np.ndarray, push: np.ndarray
) -> pa.Table:
    arrays = {
        "score": [score.tobytes()],
        "pending": [pending.tobytes()],
        "push": [push.tobytes()],
    }
    metrics = {
        "most_pending": [abs(pending).max()],
        "sum_pending": [abs(pending).sum()],
        "total": [score.sum()],
    }
    return pa.table({"block": block[:1], **arrays, **metrics})


def _unpack_scores(state: pa.Table) -> pa.Table:
    score = _unpack_array(state["score"])
    return pa.table(
        {
            "id": (state["block"][0].as_py() << POSITION_BITS) + np.arange(len(score)),
            "score": score,
        }
    )


def _get_local_indices(ids: np.ndarray) -> np.ndarray:
    return (ids % (1 << POSITION_BITS)).astype(np.int32)


def _unpack_array(buffers: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a NumPy array from a binary column with at most one non-null value."""
    return np.frombuffer(b"".join(buffers.drop_null().to_pylist()), dtype)
