"""Approximate aggregations using bounded-size sketches, for when exact counts per word, host or pair cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tallyweave.functions.days import utc_day
from tallyweave.operators.followers import follower_pairs
from tallyweave.operators.words import tokenize

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# A frequent-items sketch that tracks m items overcounts by less than 2.7 / m of its total input count.
# Tracking nine times as many items as can reach a threshold keeps the error under 30% of that threshold.
TRACKING_FACTOR = 9
# Words are hash-partitioned across this many sketches to avoid merging them in a single task.
NUM_WORD_SKETCHES = 64
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return ``(source, received_day, n, sketch)``: the word count and an HLL sketch of the distinct words."""
    dated = lines.select("source", utc_day("received_at").alias("received_day"), "line")
    return (
        tokenize(dated)
        .groupBy("source", "received_day")
        .agg(count("*").alias("n"), _distinct_sketch("word"))
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Return ``(grain, source, n, approx_words)`` per source, plus a rollup row with grain ``all``."""
    sizes = sketches.rollup("source").agg(
        expr("if(grouping(source) = 1, 'all', 'source') as grain"),
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_words"),
    )
    return sizes.select("grain", "source", "n", "approx_words")


def build_host_sketches(responses: DataFrame) -> DataFrame:
    """Return ``(site, received_day, sketch)``: an HLL sketch of the distinct hosts per site and day."""
    return responses.groupBy("site", utc_day("received_at").alias("received_day")).agg(
        _distinct_sketch("host")
    )


def estimate_daily_and_weekly_hosts(sketches: DataFrame) -> DataFrame:
    """Return ``(site, received_day, approx_hosts, approx_hosts_7d)`` for each day that has a sketch."""
    windowed = sketches.selectExpr("*", "explode(sequence(0, 6)) as age")
    estimates = windowed.groupBy(
        "site", date_add("received_day", "age").alias("received_day")
    ).agg(
        expr(
            "hll_sketch_estimate(hll_union_agg(sketch) filter (where age = 0)) as approx_hosts"
        ),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) as approx_hosts_7d"),
    )
    return estimates.filter("approx_hosts > 0")


def estimate_frequent_words(lines: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return ``(word, approx_n, total_words)`` for words with a relative frequency of at least ``1 / one_in``.

    Counts are never underestimated, so there are no false negatives, but words just below the threshold may be
    included. Each sketch tracks twice its even share of the words to allow for uneven hash partitioning.
    """
    max_items_tracked = max(
        2 * TRACKING_FACTOR * one_in // NUM_WORD_SKETCHES, NUM_WORD_SKETCHES
    )
    per_sketch = (
        tokenize(lines)
        .groupBy(pmod(xxhash64("word"), lit(NUM_WORD_SKETCHES)))
        .agg(
            count("*").alias("n"),
            expr(
                f"approx_top_k(word, {max_items_tracked}, {max_items_tracked}) as top"
            ),
        )
    )
    with_total = per_sketch.selectExpr("top", "sum(n) over () as total_words")
    top_words = with_total.selectExpr("inline(top) as (word, approx_n)", "total_words")
    return top_words.filter(col("approx_n") * one_in >= col("total_words"))


def estimate_size_quantiles(
    responses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``(host, n, p50_bytes, ...)``: approximate response size percentiles, each an observed value."""
    quantiles = percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    per_host = responses.groupBy("host").agg(
        count("*").alias("n"), quantiles.alias("sizes")
    )
    percentile_cols = [
        get("sizes", index).alias(f"p{percentile}_bytes")
        for index, percentile in enumerate(percentiles)
    ]
    return per_host.select("host", "n", *percentile_cols)


def estimate_frequent_followers(sequences: DataFrame, one_in: int = 20) -> DataFrame:
    """Return ``(u, v, approx_rel_freq, total)`` for followers with a relative frequency of at least ``1 / one_in``.

    One small sketch per item replaces its row of the co-occurrence matrix. Frequencies are never underestimated.
    """
    max_items_tracked = TRACKING_FACTOR * one_in
    top_k = expr(f"approx_top_k(v, {2 * one_in}, {max_items_tracked}) as top")
    per_item = (
        follower_pairs(sequences).groupBy("u").agg(count("*").alias("total"), top_k)
    )
    frequent = per_item.selectExpr("u", "total", "inline(top) as (v, n)").filter(
        col("n") * one_in >= col("total")
    )
    return frequent.selectExpr("u", "v", "n / total as approx_rel_freq", "total")


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_PRECISION).alias("sketch")
