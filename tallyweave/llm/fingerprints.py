"""Document fingerprints: bottom-k sketches of shingle hashes, implemented as native column expressions.

A sketch holds the ``k`` smallest distinct hashes of a text's word shingles in ascending order (Broder, "On the
resemblance and containment of documents"). It contains all of the text's hashes up to its last one, so two sketches
are compared on the hashes up to the lower of those thresholds. A sketch with fewer than ``k`` hashes contains the
full set and gives exact estimates; otherwise the relative error is about ``1 / sqrt(k)``.

All sketches in one expression must be built with the same ``k``. A null sketch is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyweave.llm.columns import bind_once, ngram_hashes, with_struct_fields, words
from tallyweave.operators.grouping import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WIDTH = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> Column:
    """Compute the bottom-k sketch of a text.

    A text with fewer than ``width`` words is a single shingle. A text that is null or has no words has an empty sketch.
    """

    def hash_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, width - 1)
        return when(is_short, array(xxhash64(tokens))).otherwise(
            ngram_hashes(tokens, width)
        )

    return _bottom_k(bind_once(words(text), hash_shingles), k)


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Add the ``sketch`` and estimated ``n_shingles`` of each ``text``. Identical texts get identical values."""

    def build_fingerprint(sketch: Column) -> Column:
        return struct(
            sketch.alias("sketch"),
            estimate_distinct_count(sketch, k).alias("n_shingles"),
        )

    return with_struct_fields(
        docs, bind_once(compute_sketch("text", k, width), build_fingerprint)
    )


def merge(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge the sketches of two chunks. Chunks that overlap by ``width - 1`` words yield the full text's sketch."""
    return _bottom_k(concat(_or_empty(a), _or_empty(b)), k)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` values for each key and return ``(*keys, sketch)``. Null keys are grouped like any other.

    A key may have any number of rows, since each task emits at most ``k`` hashes per key.
    """
    hashes = sketches.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k = top_k_per_group(hashes, ["key"], [asc_nulls_last("hash")], k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if neither text has any words."""
    a, b = _or_empty(a), _or_empty(b)
    union_size = _count_up_to(
        array_union(a, b), least(_hash_threshold(a, k), _hash_threshold(b, k))
    )
    return coalesce(try_divide(size(array_intersect(a, b)), union_size), lit(1.0))


def estimate_containment(
    query: Column | str, target: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``target``.

    Returns 1 if the query text has no words, and null if the target text is so much longer that all query hashes
    exceed its threshold.
    """
    query = _or_empty(query)
    target = _or_empty(target)
    ratio = try_divide(
        size(array_intersect(query, target)),
        _count_up_to(query, _hash_threshold(target, k)),
    )
    return when(size(query) == 0, 1.0).otherwise(ratio)


def estimate_distinct_count(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles (Beyer et al., "On synopses for distinct-value estimation")."""
    sketch = _or_empty(sketch)
    normalized_threshold = _hash_threshold(sketch, k) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch)).otherwise(
        (k - 1) / normalized_threshold
    )


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(_or_empty(sketch), lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(hex_string: Column | str) -> Column:
    """Deserialize a sketch produced by :func:`to_hex`."""
    hex_hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, -10).cast("bigint"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _or_empty(sketch: Column | str) -> Column:
    return coalesce(sketch, array().cast("array<bigint>"))


def _hash_threshold(sketch: Column, k: int) -> Column:
    """Return the largest hash value up to which the sketch contains every hash in the original set."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return bind_once(
        threshold, lambda limit: size(F.filter(hashes, lambda value: value <= limit))
    )
