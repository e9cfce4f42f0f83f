"""Message-passing algorithms for shortest paths, k-core decomposition and label propagation."""

from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit

from tallyweave.operators.graph.adjacency import (
    STEPS_PER_CHECKPOINT,
    cached_adjacency,
    send_messages,
    send_from_frontier,
)
from tallyweave.operators.graph.friendships import FriendGraph, map_column_values
from tallyweave.operators.graph.waves import run_until_converged
from tallyweave.operators.grouping import (
    count_by,
    join_skewed_lookup,
    broadcast_if_small,
    sum_by,
)
from tallyweave.sources.scratch import (
    LoopScratch,
    materialize_with_metrics,
    new_scratch_path,
)


def degrees_of_separation(graph: FriendGraph, origin: str | None = None) -> DataFrame:
    """Run a breadth-first search from ``origin``, returning ``(person, hops, via)``.

    ``hops`` is the distance and ``via`` is the smallest predecessor on a shortest path. Both are null for
    unreachable people. ``origin`` defaults to the person with the most friends.

    A neighbour of the frontier is unvisited unless it is in the current or previous level, so each iteration
    needs only those two levels, and each level is written once.
    """
    if origin is None:
        max_degree_row = graph.people.orderBy(desc("n_friends"), "person").first()
        origin = max_degree_row and max_degree_row["person"]
    spark = graph.people.sparkSession
    nodes = _get_nodes(graph)
    levels_path = new_scratch_path(spark, "levels")
    next_frontier = nodes.filter(col("node") == lit(origin)).selectExpr(
        "node", "string(null) as via", "degree"
    )
    previous_frontier = next_frontier.limit(0)

    with _cache_graph_adjacency(graph) as adjacency:
        for hops in count():
            frontier, metrics = materialize_with_metrics(
                next_frontier, f"{levels_path}/hops={hops}", reach=F.sum("degree")
            )
            if not metrics["reach"]:
                break
            messages = send_from_frontier(frontier, adjacency).selectExpr(
                "target as node", "node as via"
            )
            visited = frontier.union(previous_frontier).selectExpr(
                "node", "string(null) as via"
            )
            predecessors = (
                messages.union(visited)
                .groupBy("node")
                .agg(expr("if(every(via is not null), min(via), null) as via"))
            )
            unvisited = broadcast_if_small(
                predecessors.filter("via is not null"), metrics["reach"]
            )
            previous_frontier, next_frontier = frontier, unvisited.join(nodes, "node")
    distances = spark.read.schema("node string, via string, hops bigint").parquet(
        levels_path
    )
    return nodes.join(distances, "node", "left").selectExpr(
        "node as person", "hops", "via"
    )


def core_numbers(graph: FriendGraph) -> DataFrame:
    """Return ``(person, n_friends, core)``, where ``core`` is the largest k whose k-core contains the person.

    Each node starts with its degree as an upper bound and lowers it to the largest k for which
    k neighbours have a bound of at least k (Montresor et al., "Distributed k-core decomposition").
    A node stores only a histogram of its neighbours' bounds and receives messages only when one decreases. The
    histogram is rewritten only if a neighbour's bound drops below the node's own.
    """
    graph, name_lookup = graph.numbered()
    initial_state = _get_nodes(graph).selectExpr(
        "*",
        "degree as core",
        "bigint(null) as previous",
        "array(struct(0L as bound, 0L as n)) as tally",
    )
    deltas_expr = "stack(2, core, 1L, previous, -1L) as (bound, n)"
    bound_aggs = [
        F.sum("n").alias("n"),
        F.max("degree").alias("degree"),
        F.max("core").alias("previous"),
        expr("bool_or(core is null or previous is null) as is_news"),
    ]
    cumulative_count = F.sum("n").over(
        Window.partitionBy("node").orderBy(desc("bound"))
    )
    node_aggs = [
        F.max("degree").alias("degree"),
        expr("max(least(bound, at_least)) as core"),
        F.max("previous").alias("previous"),
        expr("collect_list(struct(bound, n)) filter (where n <> 0) as tally"),
        expr("min(bound) filter (where is_news) as lowest_news"),
    ]

    def update_bounds(messages: DataFrame, state: DataFrame) -> DataFrame:
        current_counts = state.selectExpr(
            "node", "degree", "core", "previous", "inline(tally)"
        )
        # Cap neighbour bounds at the node's own bound, since all higher values are equivalent.
        entries = current_counts.withColumn(
            "bound", least("bound", "core")
        ).unionByName(messages, allowMissingColumns=True)
        histograms = (
            entries.repartition("node")
            .groupBy("node", "bound")
            .agg(*bound_aggs)
            .withColumn("at_least", cumulative_count)
        )
        return (
            histograms.groupBy("node")
            .agg(*node_aggs)
            .filter("lowest_news < previous")
            .drop("lowest_news")
        )

    with _cache_graph_adjacency(graph) as adjacency:

        def send_bound_updates(frontier: DataFrame, _: int) -> DataFrame:
            messages = send_from_frontier(frontier.drop("tally"), adjacency).selectExpr(
                "target as node", deltas_expr
            )
            return sum_by(messages.filter("bound is not null"), ["node", "bound"])

        bound_changed = expr("not core <=> previous")
        final_state = run_until_converged(
            initial_state,
            ["node"],
            active=bound_changed,
            send=send_bound_updates,
            receive=update_bounds,
        )
    return map_column_values(
        final_state.selectExpr("node as person", "degree as n_friends", "core"),
        name_lookup,
        "person",
    )


def run_label_propagation(graph: FriendGraph, steps: int = 10) -> DataFrame:
    """Return ``(person, community, community_size)`` after ``steps`` iterations of label propagation.

    Each node synchronously adopts the most frequent label among itself and its neighbours, with ties going to
    the smallest label. Votes are pre-aggregated by label so a hub's raw votes never end up in a single task.
    """
    state = _get_nodes(graph).withColumn("label", col("node"))
    scratch = LoopScratch()
    label_aggs = [
        F.count("*").alias("votes"),
        expr("max(degree) filter (where own) as degree"),
    ]
    node_aggs = [
        F.max("degree").alias("degree"),
        expr("min(struct(-votes, label)).label as label"),
    ]
    with _cache_graph_adjacency(graph) as adjacency:
        for step in range(1, steps + 1):
            votes = (
                send_messages(state, adjacency)
                .groupBy("target", "label")
                .agg(*label_aggs)
            )
            state = votes.groupBy(col("target").alias("node")).agg(*node_aggs)
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                state, _ = scratch.materialize(state)
    members = state.selectExpr("node as person", "label as community")
    return join_skewed_lookup(
        members, count_by(members, ["community"], "community_size"), ["community"]
    )


def _get_nodes(graph: FriendGraph) -> DataFrame:
    return graph.people.toDF("node", "degree")


def _cache_graph_adjacency(graph: FriendGraph) -> AbstractContextManager[DataFrame]:
    arcs = graph.arcs.selectExpr("person as node", "friend as target", "1D as weight")
    return cached_adjacency(_get_nodes(graph), arcs, 2 * graph.n_friendships)
