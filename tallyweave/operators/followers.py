"""Ordered co-occurrence counts for sequences stored as one ``items`` array per row.

The *window* of an occurrence of ``u`` is every subsequent item up to the next ``u`` or the end of the sequence.
``n(u, v)`` counts ``v`` across all windows of ``u``, and ``rel_freq`` divides that by the total count for ``u``.

The windows of ``u`` cover every item after the first ``u`` exactly once, excluding ``u`` itself. Counting
therefore needs one pass per distinct item of a sequence, not one per occurrence.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallyweave.functions.text import fields
from tallyweave.operators.grouping import (
    count_by,
    join_skewed_lookup,
    broadcast_if_small,
    sum_by,
    get_parallelism,
    get_partition_count,
    top_k_per_group,
    with_group_total,
)
from tallyweave.sources.scratch import materialize

# Longer sequences generate enough pairs per item to justify a shuffle to distribute the work.
MAX_SHORT_LENGTH = 10
# Minimum chunk size, in distinct items, when splitting a long sequence.
ANCHORS_PER_CHUNK = 64
# When partitioning pairs by first item, hot keys are salted into buckets sized so that each task gets this many.
PARTS_PER_TASK = 4

Route = Callable[[DataFrame], DataFrame]


def parse_sequences(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Replace the line column with ``items``, an ordered array of its fields. Other columns pass through."""
    return lines.withColumn("items", fields(coalesce(line, lit("")))).drop(line)


def explode_anchors(
    sequences: DataFrame,
    keep_cols: Sequence[str],
    anchors: Column | None = None,
    *,
    trim: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``(*keep_cols, items, u)`` for each ``u`` in ``anchors``, by default the sequence's distinct items.

    Short sequences are not shuffled. The anchors of a long sequence are split into at most ``tasks`` chunks and
    repartitioned to generate its pairs in parallel. With ``trim``, each chunk drops the items before its first
    anchor, which requires the anchors to be ordered by first occurrence.
    """
    tasks = tasks or get_parallelism(sequences)
    anchors = array_distinct("items") if anchors is None else anchors
    anchored = sequences.select(*keep_cols, "items", anchors.alias("anchors"))
    is_long = size("items") > MAX_SHORT_LENGTH
    items_sql = (
        "slice(items, int(nvl(array_position(items, anchors[start - 1]), 1)), size(items))"
        if trim
        else "items"
    )
    chunks = (
        anchored.filter(is_long & (size("anchors") > 0))
        .withColumn(
            "step",
            expr(f"int(greatest(ceil(size(anchors) / {tasks}), {ANCHORS_PER_CHUNK}))"),
        )
        .withColumn("start", expr("explode(sequence(1, size(anchors), step))"))
        .select(
            *keep_cols,
            expr(items_sql).alias("items"),
            F.slice("anchors", "start", "step").alias("anchors"),
        )
    )
    rebalanced = anchored.filter(~is_long).union(chunks.repartition(tasks))
    return rebalanced.select(
        *keep_cols, "items", explode_outer("anchors").alias("u")
    ).filter("u is not null")


def slice_after_first(items: str, u: str) -> Column:
    """Return the slice of the array after the first occurrence of ``u``."""
    return expr(f"slice({items}, array_position({items}, {u}) + 1, size({items}))")


def explode_later_items(
    sequences: DataFrame,
    by: Sequence[str] = (),
    anchors: Column | None = None,
    *,
    tasks: int | None = None,
    route: Route | None = None,
) -> DataFrame:
    """Return ``(*by, u, v)`` for every item ``v`` after the first ``u`` in a sequence, including repeats of ``u``.

    ``route`` may filter and repartition the ``(*by, u, later)`` rows before ``later`` is exploded into ``v``. Any
    columns it adds pass through.
    """
    anchored = explode_anchors(
        sequences, by, anchors, trim=anchors is None, tasks=tasks
    )
    later_items = slice_after_first("items", "u")
    if route is None:
        return anchored.select(*by, "u", explode(later_items).alias("v"))
    routed = route(anchored.select(*by, "u", later_items.alias("later")))
    return (
        routed.withColumn("v", explode_outer("later"))
        .drop("later")
        .filter("v is not null")
    )


def follower_pairs(
    sequences: DataFrame,
    by: Sequence[str] = (),
    anchors: Column | None = None,
    *,
    tasks: int | None = None,
    route: Route | None = None,
) -> DataFrame:
    """Return one ``(*by, u, v)`` row for every occurrence of ``v`` in a window of ``u``."""
    return explode_later_items(sequences, by, anchors, tasks=tasks, route=route).filter(
        "u <> v"
    )


def pair_counts(
    sequences: DataFrame, by: Sequence[str] = (), *, totals: DataFrame | None = None
) -> DataFrame:
    """Return ``(*by, u, v, n)`` for every pair that occurs at least once.

    Pass :func:`window_totals` as ``totals`` when few pairs repeat, as in text. Map-side aggregation of such data fills
    task memory for little gain, so pairs are instead counted after the shuffle, with partitions sized to the load.
    """
    if totals is not None:
        return _count_by_first_item(sequences, by, totals)
    return count_by(follower_pairs(sequences, by), [*by, "u", "v"])


def transition_counts(sequences: DataFrame) -> DataFrame:
    """Return ``(u, v, n)``, counting how often ``v`` immediately follows ``u``. Includes self-transitions."""
    transitions = sequences.select(
        "items", posexplode(F.slice("items", 2, size("items"))).alias("pos", "v")
    )
    return count_by(transitions, [get("items", "pos").alias("u"), "v"])


def repurchase_stats(sequences: DataFrame) -> DataFrame:
    """Compute ``(item, n_lines, repurchase_rate, mean_gap)`` from sequences with a ``line_id``.

    The rate is the fraction of an item's lines that contain it more than once. The gap is the number of other
    purchases between consecutive purchases of the item, i.e. the size of a window that ends at a repurchase.
    """
    spans = (
        sequences.select("line_id", posexplode_outer("items").alias("pos", "item"))
        .filter("item is not null")
        .groupBy("line_id", "item")
        .agg(expr("count(*) - 1 as repeats"), expr("max(pos) - min(pos) as span"))
    )
    return spans.groupBy("item").agg(
        count("*").alias("n_lines"),
        expr("count_if(repeats > 0) / count(*) as repurchase_rate"),
        expr("try_divide(sum(span - repeats), sum(repeats)) as mean_gap"),
    )


def item_marginals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, u, total, n_followers)``: each item's total pair count and number of followers."""
    return counts.groupBy(*by, "u").agg(
        F.sum("n").alias("total"), count("*").alias("n_followers")
    )


def window_totals(sequences: DataFrame) -> DataFrame:
    """Materialize ``(u, total, n_occurrences)``, computing each item's total pair count without generating pairs.

    The first ``u`` in a sequence adds the number of subsequent items to its total, and each repeat subtracts one.
    """
    compacted = sequences.select(array_compact("items").alias("items"))
    occurrences = compacted.select(
        "items", posexplode_outer("items").alias("pos", "u")
    ).filter("u is not null")
    deltas = occurrences.selectExpr(
        "u", "if(array_position(items, u) = pos + 1, size(items) - pos - 1, -1) as n"
    )
    return materialize(
        item_marginals(deltas).withColumnRenamed("n_followers", "n_occurrences")
    )


def relative_frequencies(counts: DataFrame) -> DataFrame:
    """Compute ``(u, v, n, rel_freq)`` from pair counts."""
    return with_group_total(counts, ["u"]).selectExpr(
        "u", "v", "n", "n / total as rel_freq"
    )


def top_followers(
    counts: DataFrame, k: int = 10, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return ``(u, place, v, n, rel_freq)`` for each item's top ``k`` followers, relative to its overall total.

    Pass precomputed ``(u, total)`` rows as ``totals`` to avoid evaluating ``counts`` twice.
    """
    top_k = top_k_per_group(counts, ["u"], [desc("n"), "v"], k)
    with_totals = join_skewed_lookup(
        top_k, item_marginals(counts) if totals is None else totals, ["u"]
    )
    return with_totals.selectExpr("u", "place", "v", "n", "n / total as rel_freq")


def _count_by_first_item(
    sequences: DataFrame, by: Sequence[str], totals: DataFrame
) -> DataFrame:
    """Repartition by ``u``, then count pairs. Hot keys are salted and their partial counts summed."""
    loads = totals.selectExpr("u", "total + n_occurrences as load")
    (total_load,) = loads.agg(zeroifnull(F.sum("load"))).first()
    tasks = get_partition_count(sequences, total_load)
    bucket_load = total_load // (PARTS_PER_TASK * tasks) + 1
    hot_keys = loads.filter(col("load") > bucket_load).selectExpr(
        "u", f"load div {bucket_load} + 1 as n_parts"
    )
    hot_keys = broadcast_if_small(hot_keys, PARTS_PER_TASK * tasks)

    def route_regular_keys(df: DataFrame) -> DataFrame:
        return join_skewed_lookup(df, hot_keys, ["u"], "left_anti").repartition(
            tasks, "u"
        )

    def route_hot_keys(df: DataFrame) -> DataFrame:
        # Include the partition ID in the salt so that duplicates of a frequent sequence are also distributed.
        salt = pmod(xxhash64("later", spark_partition_id()), "n_parts")
        return (
            join_skewed_lookup(df, hot_keys, ["u"])
            .withColumn("_part", salt)
            .drop("n_parts")
            .repartition(tasks, "u", "_part")
        )

    keys = [*by, "u", "v"]
    regular_counts = count_by(
        follower_pairs(sequences, by, tasks=tasks, route=route_regular_keys), keys
    )
    salted_counts = count_by(
        follower_pairs(sequences, by, tasks=tasks, route=route_hot_keys),
        [*keys, "_part"],
    )
    return regular_counts.union(sum_by(salted_counts.repartition(tasks, *keys), keys))
