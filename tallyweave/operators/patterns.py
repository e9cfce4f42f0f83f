"""Frequent itemset and sequential pattern mining.

Both are mined by growing frequent prefixes one item at a time (Pei et al., "PrefixSpan"), since an itemset is
just a sorted, deduplicated sequence. MLlib's implementations are unsuitable: FP-growth has no length limit, so a
few copies of one long line produce exponentially many itemsets, and both finish each prefix in a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tallyweave.operators.followers import slice_after_first, explode_anchors
from tallyweave.operators.grouping import count_by, join_skewed_lookup, sum_by
from tallyweave.sources.scratch import materialize, materialize_with_metrics

MIN_SUPPORT_COUNT = 5
# A pattern must also have a relative support of at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_SUPPORT_DENOMINATOR = 1_000


def mine_frequent_itemsets(
    sequences: DataFrame,
    max_items: int = 4,
    min_lines: int = MIN_SUPPORT_COUNT,
    one_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return ``(itemset, n_items, n_lines, support)`` for frequent itemsets of two to ``max_items`` items."""
    baskets = sequences.select(sort_array(array_distinct("items")).alias("items"))
    return mine_frequent_subsequences(
        baskets, max_items, min_lines, one_in
    ).withColumnRenamed("pattern", "itemset")


def mine_frequent_subsequences(
    sequences: DataFrame,
    max_items: int = 3,
    min_lines: int = MIN_SUPPORT_COUNT,
    one_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return ``(pattern, n_items, n_lines, support)`` for frequent patterns of two to ``max_items`` items.

    A line matches a pattern if it contains the pattern's items in order, with gaps of any length. Duplicate
    lines are mined once, weighted by their count.
    """
    if max_items < 2:
        raise ValueError("max_items must be at least 2")
    lines = count_by(sequences, ["items"], "n_lines").withColumn(
        "line", monotonically_increasing_id()
    )
    lines, metrics = materialize_with_metrics(
        lines, n=expr("coalesce(sum(if(size(items) > 0, n_lines, 0)), 0)")
    )
    is_frequent = (col("n_lines") >= min_lines) & (
        col("n_lines") * one_in >= metrics["n"]
    )

    item_lines = lines.select("n_lines", explode(array_distinct("items")).alias("item"))
    frequent = materialize(
        sum_by(item_lines, ["item"], ["n_lines"]).filter(is_frequent)
    )
    matches = explode_anchors(
        _prune_infrequent_items(lines, frequent), ["n_lines"], trim=True
    )
    matches = matches.select(
        "n_lines",
        col("u").alias("item_1"),
        slice_after_first("items", "u").alias("items"),
    )
    pattern_cols, results = ["item_1"], []
    for length in range(2, max_items + 1):
        pattern_cols = [*pattern_cols, f"item_{length}"]
        extended = _extend_patterns(matches, pattern_cols, frequent.drop("n_lines"))
        frequent = materialize(
            sum_by(extended, pattern_cols, ["n_lines"]).filter(is_frequent)
        )
        pattern_text = concat_ws(" ", *pattern_cols).alias("pattern")
        results.append(
            frequent.select(pattern_text, lit(length).alias("n_items"), "n_lines")
        )
        if length < max_items:
            suffixes = extended.withColumn(
                "items", slice_after_first("items", pattern_cols[-1])
            ).filter("size(items) > 0")
            matches = materialize(
                join_skewed_lookup(suffixes, frequent, pattern_cols, "left_semi")
            )
    return reduce(DataFrame.unionByName, results).withColumn(
        "support", col("n_lines") / metrics["n"]
    )


def _prune_infrequent_items(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return ``(items, n_lines)`` with only frequent items, so many more lines are merged or dropped as too short."""
    exploded = lines.select("line", "n_lines", posexplode("items").alias("pos", "item"))
    grouped = join_skewed_lookup(
        exploded, frequent.select("item"), ["item"], "left_semi"
    ).groupBy("line", "n_lines")
    pruned = grouped.agg(
        sort_array(collect_list(struct("pos", "item")))["item"].alias("items")
    )
    return materialize(sum_by(pruned.filter("size(items) > 1"), ["items"], ["n_lines"]))


def _extend_patterns(
    matches: DataFrame, pattern_cols: list[str], frequent: DataFrame
) -> DataFrame:
    """Extend the earliest match of each frequent pattern in each line by every distinct item after it.

    ``items`` is the line's suffix after the match. An extended pattern can be frequent only if it is also frequent
    without its first item (the Apriori property), which prunes most rows before counting. Single items need no
    check, as the infrequent ones have already been removed.
    """
    extended = matches.withColumn(pattern_cols[-1], explode(array_distinct("items")))
    suffix_cols = pattern_cols[1:]
    return (
        join_skewed_lookup(
            extended, frequent.toDF(*suffix_cols), suffix_cols, "left_semi"
        )
        if len(suffix_cols) > 1
        else extended
    )
