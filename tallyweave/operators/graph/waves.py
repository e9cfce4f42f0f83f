"""Incremental message passing whose cost scales with the number of changed rows rather than the table size.

State consists of a materialized *base* and a *delta* of rows changed since. Each iteration reads the affected rows and
rewrites only the delta. The delta is compacted into the base once cumulative delta writes exceed the cost of doing so.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from tallyweave.operators.grouping import (
    join_skewed_lookup,
    broadcast_if_small,
    top_k_per_group,
)
from tallyweave.sources.scratch import LoopScratch


def run_until_converged(
    state: DataFrame,
    keys: Sequence[str],
    *,
    active: Column,
    send: Callable[[DataFrame, int], DataFrame],
    receive: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Propagate updates until convergence and return the final state.

    ``send`` takes the newly updated rows that match ``active``, and their count, and returns messages keyed by ``keys``.
    ``receive`` takes those messages and the matching state rows, and returns the rows to upsert.
    """
    base_scratch = LoopScratch()
    delta_scratch = LoopScratch()
    message_scratch = LoopScratch()
    is_frontier = active & col("is_new")

    def materialize_state(
        scratch: LoopScratch, df: DataFrame
    ) -> tuple[DataFrame, DataFrame, dict]:
        materialized, metrics = scratch.materialize(
            df, n=count("*"), active=count_if(is_frontier)
        )
        return (
            materialized.drop("is_new"),
            materialized.filter(is_frontier).drop("is_new"),
            metrics,
        )

    base, frontier, metrics = materialize_state(
        base_scratch, state.withColumn("is_new", lit(True))
    )
    n_rows = metrics["n"]
    delta = base.limit(0)
    delta_rows_written = 0
    while metrics["active"]:
        if delta_rows_written > n_rows:
            base, _ = base_scratch.materialize(_apply_delta(base, delta, keys))
            delta, delta_rows_written = base.limit(0), 0
        messages, message_metrics = message_scratch.materialize(
            send(frontier, metrics["active"]), n=count("*")
        )
        target_keys = broadcast_if_small(
            messages.select(*keys).distinct(), message_metrics["n"]
        )
        target_rows = _get_latest_versions(
            join_skewed_lookup(
                _union_versions(base, delta), target_keys, keys, "left_semi"
            ),
            keys,
        ).drop("is_new")
        delta, frontier, metrics = materialize_state(
            delta_scratch,
            _get_latest_versions(
                _union_versions(delta, receive(messages, target_rows)), keys
            ),
        )
        delta_rows_written += metrics["n"]
    return _apply_delta(base, delta, keys)


def _union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_k_per_group(versions, keys, [desc("is_new")], 1).drop("place")


def _apply_delta(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``base``. The base is not shuffled as long as the delta is small enough to broadcast."""
    return base.join(delta, list(keys), "left_anti").unionByName(delta)
