"""Mix data sources to target weights using Pareto order sampling.

A source's target size determines each document's expected number of copies. The integer part is guaranteed, and
the fractional part p is the probability of one extra copy. Extra copies are sampled by ranking documents on
``odds(u) / odds(p)`` for a uniform u and taking the lowest ranks (Rosén, "On sampling with probability
proportional to size"). Unlike independent draws, this fixes the sample size in advance.

The sample size uses the same unit as the targets, usually words. If every document has size 1, this reduces to
classical sampling of a fixed number of documents.

A plan has one row per source, so no text is shuffled as long as the plan is small enough for Spark to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.llm.columns import bind_once, columns_except, word_count
from tallyweave.operators.grouping import join_skewed_lookup, sum_by, get_parallelism
from tallyweave.operators.ordering import with_row_number
from tallyweave.sources.scratch import materialize

# Expected copies within this tolerance below an integer are rounded up to correct for floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    ranked = with_row_number(
        sources, keys=["corpus"], order=[asc_nulls_last("source")], name="place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling parameters and the metrics expression needed to compute any document's copy count."""

    sources: DataFrame
    measures: Column
    max_copies: int


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Compute each source's target size and sampling rank cutoff.

    A budget of ``volume`` times the corpus size is allocated by ``weights``, a ``(source, weight)`` table. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A source's
    sampled size differs from its target by at most half of one document's size. Plans are deterministic per seed.

    ``size`` defaults to the word count. Within a source, expected copies are proportional to ``importance``,
    flattened as needed to respect ``max_copies``. ``importance`` defaults to the logarithm of the size, which
    downweights very short documents.

    A null source is treated as its own source. Sources without a weight and documents of size 0 get no copies.
    A null or negative size or importance is treated as 0. Rows with tied ranks, such as those with the same id
    and metrics, are sampled together as one document.
    """
    metrics = _sampling_metrics(
        word_count("text") if size is None else size, importance, seed
    )
    doc_metrics = materialize(docs.select("source", inline(array(metrics))))
    sources = doc_metrics.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        expr(
            "double(sum(size * importance)) / nullif(sum(size), 0) as mean_importance"
        ),
        expr("double(max(importance) filter (where size > 0)) as top_importance"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_skewed_lookup(sources, weights, ["source"], "left").withColumn(
        "weight", expr("greatest(weight, 0d)")
    )
    sources = _with_targets(materialize(sources), volume, max_copies)

    cutoffs = _compute_rank_cutoffs(
        _with_sampling_ranks(
            join_skewed_lookup(doc_metrics, sources, ["source"]), max_copies
        )
    )
    return MixPlan(
        materialize(
            join_skewed_lookup(sources, cutoffs, ["source"], "left").hint("rebalance")
        ),
        metrics,
        max_copies,
    )


def with_copies(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``expected_copies`` and ``copies`` to the plan's documents."""
    added_columns = ("size", "source_size", "target", "expected_copies", "copies")
    return _sample_copies(docs, plan).select(
        *columns_except(docs, *added_columns, within="row"), *added_columns
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample ``docs``, emitting each row once per copy assigned by the plan."""
    return (
        _sample_copies(docs, plan)
        .select("row", expr("explode(array_repeat(0, int(copies)))"))
        .select("row.*")
    )


def _sampling_metrics(size: Column, importance: Column | None, seed: int) -> Column:
    """Return a struct of ``size``, ``importance`` and a uniform random ``draw``.

    Importance is cast to decimal so that its sums do not depend on row order.
    """

    def build_metrics(size: Column) -> Column:
        weight = (
            log1p(size)
            if importance is None
            else greatest(importance.cast("double"), lit(0.0))
        )
        draw = (
            shiftrightunsigned(xxhash64("doc_id", size, lit(seed)), 12) + 0.5
        ) / 2.0**52
        return struct(
            size.alias("size"),
            weight.cast("decimal(16, 6)").alias("importance"),
            draw.alias("draw"),
        )

    return bind_once(greatest(size.cast("bigint"), lit(0)), build_metrics)


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until the full budget is allocated."""
    cap = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(
            when(~is_capped, col("weight").cast("decimal(28, 12)"))
        ).cast("double")
        next_level = sources.agg(try_divide(remaining_budget, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(col("weight") * level, cap.cast("double"))
            )
        level = next_level


def _expected_copies(max_copies: int) -> Column:
    """Return expected copies: linear in importance, bounded, and with a size-weighted sum equal to the target."""
    rate = try_divide("target", "source_size")
    max_slope = try_divide(
        max_copies - rate, expr("greatest(top_importance - mean_importance, 0d)")
    )
    slope = zeroifnull(least(try_divide(rate, "mean_importance"), max_slope))
    expected = rate + slope * (
        col("importance").cast("double") - col("mean_importance")
    )
    return when(
        col("size") > 0, greatest(least(expected, lit(max_copies)), lit(0))
    ).otherwise(0.0)


def _with_sampling_ranks(docs: DataFrame, max_copies: int) -> DataFrame:
    """Add ``expected_copies``, ``certain`` (guaranteed copies) and ``rank`` (null if no extra copy is possible)."""
    guaranteed_copies = floor(col("expected_copies") + _ROUNDING_TOLERANCE)
    draw = col("draw")
    prob = col("expected_copies") - guaranteed_copies
    # With q = odds(draw) / odds(prob), this is q / (1 + q), which preserves the ordering and lies between 0 and 1.
    rank = when(
        prob > _ROUNDING_TOLERANCE,
        draw * (1 - prob) / (draw * (1 - prob) + (1 - draw) * prob),
    )
    with_expected = docs.withColumn(
        "expected_copies", evaluate_once(_expected_copies(max_copies))
    )
    return with_expected.withColumns({"certain": guaranteed_copies, "rank": rank})


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return ``(source, cutoff)``, where ranks below the cutoff fill the target remaining after guaranteed copies.

    To avoid sorting a whole source, sizes are aggregated into rank blocks (at least one per task), and only the
    boundary block containing the source's cutoff is sorted.
    """
    n_blocks = 1 << get_parallelism(ranked).bit_length()
    ranked = ranked.withColumn("block", floor(col("rank") * n_blocks))
    blocks = ranked.groupBy("source", "target", "block").agg(
        expr("sum(certain * size) as certain_size"),
        expr("sum(nvl2(rank, size, 0)) as at_stake"),
    )
    source_window = Window.partitionBy("source")
    preceding_size = F.sum("at_stake").over(source_window.orderBy("block")) - col(
        "at_stake"
    )
    blocks = blocks.withColumn(
        "missing",
        col("target") - F.sum("certain_size").over(source_window) - preceding_size,
    )
    boundary_blocks = materialize(
        blocks.filter("missing > 0 and missing <= at_stake").select(
            "source", "block", "missing"
        )
    )

    rank_sizes = sum_by(
        join_skewed_lookup(ranked, boundary_blocks, ["source", "block"]),
        ["source", "block", "missing", "rank"],
        ["size"],
    )
    exceeds_target = F.sum("size").over(source_window.orderBy("rank")) - col(
        "size"
    ) / 2 >= col("missing")
    cutoff = when(exceeds_target, col("rank")).otherwise((col("block") + 1) / n_blocks)
    return (
        rank_sizes.select("source", cutoff.alias("cutoff"))
        .groupBy("source")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def _sample_copies(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each document as a ``row`` struct with its sampling metrics, source statistics and ``copies``."""
    with_metrics = docs.select(
        struct(*columns_except(docs)).alias("row"),
        "source",
        inline(array(plan.measures)),
    )
    ranked = _with_sampling_ranks(
        join_skewed_lookup(with_metrics, plan.sources, ["source"]), plan.max_copies
    )
    return ranked.withColumn("copies", expr("certain + if(rank < cutoff, 1, 0)"))
