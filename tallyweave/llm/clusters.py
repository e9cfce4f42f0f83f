"""Incrementally merge document clusters (connected components) as edges between them are confirmed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.workers import prepare_workers
from tallyweave.operators.graph.components import contract_graph, resolve_leaders
from tallyweave.sources.scratch import materialize, materialize_with_count

# Maximum number of edges in a single task's union-find, which uses about 60 MB at this size.
LINKS_PER_TASK = 250_000


def merge_clusters(
    clusters: DataFrame, edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Update ``(node, cluster)`` so that clusters connected by the edges ``(a, b)`` share one label.

    The graph is contracted in parallel until the remaining edges fit in a single task, which avoids a long
    tail of increasingly small iterations.
    """
    edges, n_edges = materialize_with_count(edges.distinct())
    if not n_edges:
        return clusters
    contractions, remaining_edges = contract_graph(
        edges, n_edges, until=max_edges_per_task
    )
    prepare_workers(edges.sparkSession)
    roots = remaining_edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, leader bigint"
    )
    return materialize(
        resolve_leaders([clusters.toDF("node", "leader"), *contractions, roots]).toDF(
            "node", "cluster"
        )
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "leader": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
