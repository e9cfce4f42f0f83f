"""Follower counts from event-level rows, for histories of any length.

A customer's purchases or a visitor's page views form a sequence, but a shared account or a crawler can
heavily skew the table. Histories that fit in one array are counted like any other sequence. Longer ones
are counted in chunks, at a cost that scales with their length plus the number of output pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lead,
    lit,
    when,
)

from tallyweave.functions.arrays import count_less_than
from tallyweave.functions.evaluation import evaluate_once
from tallyweave.operators.followers import follower_pairs
from tallyweave.operators.grouping import count_by, salted_join, sum_by
from tallyweave.operators.ordering import (
    CHUNK_SIZE,
    collect_in_order,
    with_running_totals,
)
from tallyweave.sources.scratch import materialize

CHUNKS_PER_BLOCK = 4_096


def count_history_pairs(
    events: DataFrame,
    *,
    history: Sequence[str],
    order: Sequence[str],
    item: str = "item",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return pair counts ``(u, v, n)`` over histories keyed by the non-null ``history`` columns, sorted by ``order``."""
    return sum_by(
        count_partial_history_pairs(
            events, history=history, order=order, item=item, chunk_size=chunk_size
        ),
        ["u", "v"],
    )


def count_partial_history_pairs(
    events: DataFrame,
    *,
    history: Sequence[str],
    order: Sequence[str],
    item: str = "item",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return partial counts ``(*history, u, v, n)`` that sum to each history's pair counts."""
    events = materialize(events.select(*dict.fromkeys([*history, *order, item])))
    short_histories, chunks = collect_in_order(
        events, item, keys=history, order=order, chunk_size=chunk_size
    )
    pairs = follower_pairs(short_histories, history).withColumn("n", lit(1))
    if chunks is None:
        return pairs

    chunks = materialize(_mark_first_occurrences(chunks, history))
    intra_chunk_pairs = follower_pairs(
        chunks.filter("debuts is not null"), history, anchors=col("debuts")
    )
    return pairs.unionByName(intra_chunk_pairs.withColumn("n", lit(1))).unionByName(
        _count_cross_chunk_pairs(chunks, history)
    )


def pairs_in_ranges(
    ranges: DataFrame,
    events: DataFrame,
    *,
    history: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Return partial counts ``(u, v, n)`` of events for other items ``v`` within the range of each item ``u``.

    ``events`` is ``(*history, item, position)`` and should be materialized. ``ranges`` is ``(*history, item, after,
    before)``, where a null ``before`` means no upper bound. Ranges are joined to sorted arrays of each item's
    positions rather than to individual events. ``crowded`` optionally lists the histories with many ranges; see
    :func:`salted_join`.
    """
    keys = [*history, "item"]
    positions, chunks = collect_in_order(
        events, "position", keys=keys, order=["position"], chunk_size=chunk_size
    )
    if chunks is not None:
        positions = positions.unionByName(chunks.drop("chunk"))
    ranges = ranges.withColumnRenamed("item", "u")
    positions = positions.withColumnRenamed("item", "v")
    joined = salted_join(ranges, positions, history, ["u"], crowded)
    overlapping = joined.filter(
        "u <> v and after < items[size(items) - 1] and (before is null or items[0] < before)"
    )
    # Most arrays are fully within the range, so null them out and keep only their size.
    partial_overlap_expr = (
        "if(before is null and after < items[0], null, items) as items"
    )
    to_count = overlapping.selectExpr(
        "u", "v", "after", "before", "size(items) as size", partial_overlap_expr
    )

    def count_before(bound: str) -> Column:
        return when(isnull(bound), col("size")).otherwise(
            count_less_than(col("items"), col(bound), chunk_size)
        )

    n_in_range = when(isnull("items"), col("size")).otherwise(
        count_before("before") - count_before("after")
    )
    return to_count.select("u", "v", evaluate_once(n_in_range).alias("n")).filter(
        "n > 0"
    )


def _mark_first_occurrences(chunks: DataFrame, history: Sequence[str]) -> DataFrame:
    """Add ``debuts``, the items whose first occurrence in the history is in this chunk, or null if there are none.

    Also add ``era``, the number of earlier chunks containing a first occurrence. An item is followed by the
    rest of the chunk where it first occurs and by every event with a higher ``era``.
    """
    first_occurrences = (
        chunks.select(*history, "chunk", explode(array_distinct("items")).alias("u"))
        .groupBy(*history, "u")
        .agg(F.min("chunk").alias("chunk"))
        .groupBy(*history, "chunk")
        .agg(collect_list("u").alias("debuts"))
    )
    has_new_items = col("debuts").isNotNull().cast("int")
    marked = with_running_totals(
        chunks.join(first_occurrences, [*history, "chunk"], "left"),
        {"era": has_new_items},
        keys=history,
        block=expr(f"chunk div {CHUNKS_PER_BLOCK}"),
        order=["chunk"],
    )
    return marked.withColumn("era", col("era") - has_new_items)


def _count_cross_chunk_pairs(chunks: DataFrame, history: Sequence[str]) -> DataFrame:
    """Return ``(*history, u, v, n)``, counting each ``v`` with a higher ``era`` than the first occurrence of ``u``.

    The number of ``era`` values is bounded by a history's distinct items, which limits the window partition size.
    """
    occurrences = chunks.filter("era > 0").select(
        *history, "era", explode("items").alias("v")
    )
    descending_window = Window.partitionBy(*history, "v").orderBy(desc("era"))
    suffix_counts = count_by(occurrences, [*history, "v", "era"]).withColumns(
        {
            "n": F.sum("n").over(descending_window),
            "previous_era": lead("era", 1, 0).over(descending_window),
        }
    )
    follower_counts = suffix_counts.selectExpr(
        *history, "v", "n", "explode(sequence(previous_era, era - 1)) as era"
    )
    first_occurrences = chunks.filter("debuts is not null").select(
        *history, "era", "debuts"
    )
    pairs = salted_join(
        materialize(follower_counts),
        first_occurrences,
        [*history, "era"],
        salt_by=["v"],
    )
    return pairs.select(*history, explode("debuts").alias("u"), "v", "n").filter(
        "u <> v"
    )
