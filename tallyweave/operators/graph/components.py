"""Connected components of the friend graph."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyweave.functions.pairs import ordered_pair
from tallyweave.operators.blocks import block_id, repartition_by_block
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.graph.triangles import list_triangles, explode_triangle_edges
from tallyweave.operators.grouping import (
    join_skewed_lookup,
    broadcast_if_small,
    get_partition_count,
)
from tallyweave.sources.scratch import LoopScratch, materialize, materialize_with_count

# An ego network with this many friends has at most about half a million edges, which fits in a single task.
MAX_FRIENDS_IN_A_TASK = 1_024


def connected_components(graph: FriendGraph) -> DataFrame:
    """Return ``(person, component, component_size)``, labelling each component with its minimum ``person``."""
    contractions, _ = contract_graph(graph.friendships, graph.n_friendships)
    initial_leaders = graph.people.selectExpr("person as node", "person as leader")
    members = materialize(
        resolve_leaders([initial_leaders, *contractions]).toDF("person", "root")
    )
    components = members.groupBy("root").agg(
        F.min("person").alias("component"), count("*").alias("component_size")
    )
    return join_skewed_lookup(members, components, ["root"]).drop("root")


def personal_circles(
    graph: FriendGraph, max_friends: int = MAX_FRIENDS_IN_A_TASK
) -> DataFrame:
    """Return ``(person, friend, circle, circle_size)``: ego network components, labelled by minimum ``friend``.

    Each triangle edge belongs to the ego network of the opposite vertex. Networks with up to ``max_friends``
    friends are shuffled once and processed in a single task. Those of hubs use distributed graph contraction.
    """
    triangle_edges = explode_triangle_edges(
        materialize(list_triangles(graph))
    ).withColumnRenamed("opposite", "person")
    hubs, n_hubs = materialize_with_count(
        graph.people.filter(F.col("n_friends") > max_friends).select("person")
    )
    hubs = broadcast_if_small(hubs, n_hubs)

    ego_edges = triangle_edges.unionByName(
        graph.arcs.selectExpr("person", "friend as a", "friend as b")
    )
    n_blocks = get_partition_count(ego_edges, ego_edges.count())
    non_hub_edges = join_skewed_lookup(
        ego_edges, hubs, ["person"], "left_anti"
    ).withColumn("block", block_id("person", n_blocks))
    schema = (
        "person {person}, friend {person}, circle {person}, circle_size bigint".format(
            **dict(ego_edges.dtypes)
        )
    )
    circles = (
        repartition_by_block(non_hub_edges, n_blocks)
        .groupBy("block")
        .applyInArrow(_circles_in_block, schema)
    )
    if not n_hubs:
        return circles
    hub_inputs = (
        join_skewed_lookup(df, hubs, ["person"], "left_semi")
        for df in (graph.arcs, triangle_edges)
    )
    return circles.unionByName(_circles_of_hubs(*hub_inputs))


def _circles_in_block(links: pa.Table) -> pa.Table:
    """Find circles by union-find over each person's full ``(person, a, b)`` edges. Every friend needs a self-loop."""
    names = pc.unique(
        pa.chunked_array(links["person"].chunks + links["a"].chunks)
    ).sort()
    person, a, b = (
        pc.index_in(links[col], names).to_numpy().astype(np.int64)
        for col in ("person", "a", "b")
    )
    nodes, endpoints = np.unique(
        np.concatenate([person * len(names) + a, person * len(names) + b]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    person, friend = np.divmod(nodes, len(names))
    decoded = {
        "person": names.take(person),
        "friend": names.take(friend),
        "circle": names.take(friend[roots]),
    }
    return pa.table(decoded | {"circle_size": np.bincount(roots)[roots]})


def _circles_of_hubs(arcs: DataFrame, triangle_edges: DataFrame) -> DataFrame:
    """Find hub circles by running distributed connected components on one graph of ``(person, friend)`` nodes."""
    edges, n_edges = materialize_with_count(
        triangle_edges.selectExpr("array(person, a) as a", "array(person, b) as b")
    )
    contractions, _ = contract_graph(edges, n_edges)
    initial_leaders = arcs.selectExpr(
        "array(person, friend) as node", "array(person, friend) as leader"
    )
    resolved = resolve_leaders([initial_leaders, *contractions])
    members = materialize(
        resolved.selectExpr(
            "node[0] as person", "node[1] as friend", "leader[1] as root"
        )
    )
    circles = members.groupBy("person", "root").agg(
        F.min("friend").alias("circle"), count("*").alias("circle_size")
    )
    return join_skewed_lookup(members, circles, ["person", "root"]).drop("root")


def contract_graph(
    edges: DataFrame, n_edges: int, until: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the edges ``(a, b)`` until at most ``until`` remain.

    Returns each iteration's ``(node, leader)`` mapping and the remaining edges. The graph shrinks by a constant factor
    per iteration (Bögeholz et al., "In-database connected component analysis"), so even a long chain converges
    quickly, whereas minimum-label propagation would take one iteration per edge.
    """
    contractions, scratch = [], LoopScratch()
    while n_edges > until:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges, metrics = scratch.materialize(
            _contract_edges(edges, leaders), n=count("*")
        )
        n_edges = metrics["n"]
    return contractions, edges


def resolve_leaders(contractions: Sequence[DataFrame]) -> DataFrame:
    """Return ``(node, leader)``, mapping each node of the first contraction to its final leader.

    Composing the mappings in reverse, smallest graph first, bounds each join by the size of that iteration's graph.
    """
    *earlier, roots = contractions
    for leaders in reversed(earlier):
        with_roots = join_skewed_lookup(
            leaders, roots.toDF("leader", "root"), ["leader"], "left"
        )
        roots = with_roots.selectExpr("node", "coalesce(root, leader) as leader")
    return roots


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader has the minimum hash among the node and its neighbours."""
    edge_leaders = edges.selectExpr(
        "a", "b", f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) as leader"
    )
    candidates = edge_leaders.selectExpr("stack(2, a, b) as node", "leader")
    return candidates.groupBy("node").agg(
        expr(f"min(struct(xxhash64(leader, {seed}), leader)).leader as leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_leaders = join_skewed_lookup(
        join_skewed_lookup(edges, leaders.toDF("a", "x"), ["a"]),
        leaders.toDF("b", "y"),
        ["b"],
    )
    return with_leaders.filter("x <> y").select(*ordered_pair("x", "y")).distinct()
