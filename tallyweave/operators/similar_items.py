"""Find similar items by the cosine similarity of their follower count vectors.

Candidate pairs come from locality-sensitive hashing (LSH). Each item samples followers in proportion to their squared
counts, using random numbers shared by all items (Moulton and Jiang, "Maximally consistent sampling"). Items with a
cosine of 0.8 match on about half of their samples, and become candidates if all three samples in a band match.

Best sellers follow every item and would make nearly all items collide. An item therefore skips bands that contain only
its most common followers, unless those carry enough weight to produce a match on their own. The exact cosine is
computed for every candidate pair. Buckets are handled the same way regardless of size.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    get,
    least,
    lit,
    ln,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tallyweave.functions.pairs import ordered_pair
from tallyweave.operators.blocks import block_id, num_blocks_for, repartition_by_block
from tallyweave.operators.grouping import (
    join_skewed_lookup,
    broadcast_if_small,
    salted_join,
    sum_by,
    get_parallelism,
)
from tallyweave.sources.scratch import materialize, materialize_with_count

BANDS = 48
DRAWS = ("first", "second", "third")
# An item's most common followers are skippable while their combined L2 norm stays this far below ``min_cosine``.
WIDESPREAD_MARGIN = 0.05
# Number of low bits in a follower's code that encode, on a log scale, how many items it follows.
SPREAD_BITS = 10
FOLLOWERS_PER_PART = 10_000
# Approximate number of entries that a task looks up per batch.
LOOKUPS_AT_ONCE = 500_000
COSINE_SLACK = 1e-12


def find_similar_items(
    counts: DataFrame,
    min_cosine: float = 0.8,
    min_total: int = 50,
    n_bands: int = BANDS,
) -> DataFrame:
    """Return ``(a, b, cosine)`` with ``a < b`` for similar items whose pair counts each sum to at least ``min_total``.

    The default number of bands suits a ``min_cosine`` of 0.8 or more; recall drops at lower thresholds.
    """
    counts = materialize(counts)
    item_stats = counts.groupBy("u").agg(
        F.sum("n").alias("total"),
        expr("sqrt(sum(double(n) * n)) as length"),
        count("*").alias("size"),
    )
    items = _materialize_with_ids(item_stats.filter(col("total") >= min_total), "item")
    vectors = join_skewed_lookup(counts, items, ["u"]).selectExpr(
        "item as u", "v", "n / length as weight", "size"
    )
    followers = _materialize_with_ids(
        vectors.groupBy("v").agg(expr("floor(16 * log2(count(*))) as spread")), "axis"
    )
    follower_code = expr(f"shiftleft(xxhash64(v), {SPREAD_BITS}) + spread")
    entries, n_entries = materialize_with_count(
        join_skewed_lookup(vectors, followers, ["v"])
        .withColumn("follower", follower_code)
        .drop("v")
    )

    n_blocks = max(
        num_blocks_for(n_entries),
        get_parallelism(entries, n_entries // LOOKUPS_AT_ONCE),
    )
    chunks = materialize(
        _chunk_vectors(entries, max(get_parallelism(entries), n_blocks))
    )
    buckets = materialize(
        _buckets(entries, chunks, n_bands, min_cosine - WIDESPREAD_MARGIN)
    )
    join_sides = buckets.toDF("shorter", "size", "bucket"), buckets.toDF(
        "longer", "other_size", "bucket"
    )
    collisions = salted_join(*join_sides, ["bucket"], salt_by=["shorter"])
    pairs = collisions.filter(
        "size < other_size or size = other_size and shorter < longer"
    )
    matches = _with_cosine(pairs, chunks, n_blocks).filter(
        col("cosine") >= min_cosine - COSINE_SLACK
    )
    for side in ("shorter", "longer"):
        matches = join_skewed_lookup(
            matches, items.selectExpr(f"item as {side}", f"u as {side}_name"), [side]
        )
    return matches.select(*ordered_pair("shorter_name", "longer_name"), "cosine")


def _materialize_with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the rows with a numeric surrogate key, which is cheaper to shuffle than a string."""
    return broadcast_if_small(
        *materialize_with_count(rows.withColumn(name, monotonically_increasing_id()))
    )


def _chunk_vectors(entries: DataFrame, tasks: int) -> DataFrame:
    """Return ``(u, size, axes, followers, weights)``: sparse vectors as arrays, with long ones split across rows."""
    with_chunk_id = entries.withColumn(
        "part", expr(f"pmod(xxhash64(follower), size div {FOLLOWERS_PER_PART} + 1)")
    )
    sorted_entries = sort_array(
        collect_list(struct("axis", "follower", "weight"))
    ).alias("packed")
    chunks = (
        with_chunk_id.repartition(tasks, "u", "part")
        .groupBy("u", "part", "size")
        .agg(sorted_entries)
    )
    array_exprs = (
        "packed.axis as axes",
        "packed.follower as followers",
        "packed.weight as weights",
    )
    return chunks.selectExpr("u", "size", *array_exprs)


def _buckets(
    entries: DataFrame, chunks: DataFrame, n_bands: int, max_common_norm: float
) -> DataFrame:
    """Return ``(u, size, bucket)``: the LSH bucket for each item and band.

    Skip bands that sample only the item's most common followers, up to a combined L2 norm of ``max_common_norm``.
    """
    entries = entries.withColumn("rate", expr("weight * weight"))
    cumulative_norm = sqrt(
        F.sum("rate").over(Window.partitionBy("u").orderBy(desc("spread")))
    )
    by_spread = sum_by(entries, ["u", "spread"], ["rate"]).withColumn(
        "length", cumulative_norm
    )
    spread_cutoffs = (
        by_spread.filter(col("length") > max_common_norm)
        .groupBy("u")
        .agg(F.max("spread").alias("telling"))
    )

    min_spread = least(
        *(pmod(sample_col, lit(1 << SPREAD_BITS)) for sample_col in DRAWS)
    )
    selective_bands = join_skewed_lookup(
        _compute_weighted_minhash(chunks, n_bands), materialize(spread_cutoffs), ["u"]
    ).filter(min_spread <= col("telling"))
    return selective_bands.select("u", "size", xxhash64("band", *DRAWS).alias("bucket"))


def _compute_weighted_minhash(chunks: DataFrame, n_bands: int) -> DataFrame:
    """Return ``(u, size, band, *DRAWS)``: the weighted MinHash samples for each item and band.

    Each sample is the follower with the smallest exponential variate, using its squared weight as the rate.
    The chunks of a long vector are processed by several tasks, and their partial minima are then merged.
    """
    explode_expr = "inline(arrays_zip(followers, weights)) as (follower, weight)"
    entries = (
        chunks.drop("axes")
        .repartition(get_parallelism(chunks), "u", get("followers", 0))
        .selectExpr("u", "size", explode_expr)
    )
    entries = entries.withColumn("rate", expr("weight * weight"))
    samples = []
    for sample_col in DRAWS:
        uniform = (
            shiftrightunsigned(xxhash64("follower", "band", lit(sample_col)), 11) + 1
        ) / float(2**53)
        samples.append(min_by("follower", -ln(uniform) / col("rate")).alias(sample_col))
    return (
        entries.withColumn("band", expr(f"explode(sequence(1, {n_bands}))"))
        .groupBy("u", "size", "band")
        .agg(*samples)
    )


def _with_cosine(pairs: DataFrame, chunks: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``(shorter, longer, cosine)`` per distinct pair, probing the longer vector with the shorter one's entries.

    Each vector is indexed in one block. It is also replicated once to each block that holds any of its longer
    candidates, regardless of how many that block holds.
    """
    grouped_pairs = pairs.groupBy(
        col("shorter").alias("u"), block_id("longer", n_blocks).alias("block")
    )
    chunks = chunks.select("u", "axes", "weights")
    probe_side = grouped_pairs.agg(collect_set("longer").alias("partners")).join(
        chunks.hint("merge"), "u"
    )
    build_side = chunks.withColumn("block", block_id("u", n_blocks))
    partitioned = repartition_by_block(
        build_side.unionByName(probe_side, allowMissingColumns=True), n_blocks
    )
    build_side_first = partitioned.withColumn(
        "turn", expr("2 * block + int(partners is not null)")
    ).sortWithinPartitions("turn")
    products = build_side_first.mapInArrow(
        _compute_dot_products, "shorter bigint, longer bigint, product double"
    )
    return products.groupBy("shorter", "longer").agg(
        expr("least(sum(product), 1) as cosine")
    )


def _compute_dot_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial dot products, indexing one block in memory at a time and streaming its probe batches."""
    split_batches = (
        batch.filter(pc.equal(batch["turn"], group_key))
        for batch in batches
        for group_key in pc.unique(batch["turn"])
    )
    for group_key, group_batches in groupby(
        split_batches, lambda batch: batch["turn"][0].as_py()
    ):
        if group_key % 2 == 0:
            index = _BlockVectorIndex(pa.Table.from_batches(group_batches))
        else:
            for probes in group_batches:
                yield from index.multiply(probes)


class _BlockVectorIndex:
    """An index of a block's vector entries, sorted by a composite key of item and axis."""

    def __init__(self, chunks: pa.Table) -> None:
        self.items, item_idx = np.unique(chunks["u"].to_numpy(), return_inverse=True)
        self.axes, axis_idx = np.unique(
            pc.list_flatten(chunks["axes"]).to_numpy(), return_inverse=True
        )
        keys = (
            np.repeat(item_idx, pc.list_value_length(chunks["axes"]).to_numpy())
            * len(self.axes)
            + axis_idx
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = pc.list_flatten(chunks["weights"]).to_numpy()[order]

    def multiply(self, probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        axis_idx, axis_found = _search_sorted(
            self.axes, probes["axes"].flatten().to_numpy()
        )
        weights = probes["weights"].flatten().to_numpy() * axis_found
        sizes = pc.list_value_length(probes["axes"]).to_numpy().astype(np.int64)
        probe_offsets = np.cumsum(sizes) - sizes
        candidates = probes["partners"].flatten().to_numpy()
        order = np.argsort(candidates)
        probe_idx = np.repeat(
            np.arange(len(probes)), pc.list_value_length(probes["partners"]).to_numpy()
        )[order]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[probe_idx]) // LOOKUPS_AT_ONCE)) + 1
        )
        for batch_probe_idx, longer_ids in zip(
            np.split(probe_idx, split_points), np.split(candidates[order], split_points)
        ):
            n_lookups = sizes[batch_probe_idx]
            pair_offsets = np.cumsum(n_lookups) - n_lookups
            entry_idx = np.repeat(
                probe_offsets[batch_probe_idx] - pair_offsets, n_lookups
            ) + np.arange(n_lookups.sum())
            lookup_keys = (
                np.repeat(
                    np.searchsorted(self.items, longer_ids) * len(self.axes), n_lookups
                )
                + axis_idx[entry_idx]
            )
            key_idx, key_found = _search_sorted(self.keys, lookup_keys)
            products = np.add.reduceat(
                weights[entry_idx] * self.weights[key_idx] * key_found, pair_offsets
            )
            yield pa.record_batch(
                {
                    "shorter": probes["u"].take(batch_probe_idx),
                    "longer": longer_ids,
                    "product": products,
                }
            )


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each target, returning in-bounds indices and a mask of the targets that were found."""
    indices = np.searchsorted(sorted_values[:-1], targets)
    return indices, sorted_values[indices] == targets
