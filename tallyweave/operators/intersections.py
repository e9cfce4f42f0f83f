"""Mutual friends for each listed pair of people.

A friend list *references* one pair per entry, made up of its owner and that entry. A pair's mutual friends are
the intersection of all lists that reference it. As a result, a pair listed from only one side gets that entire
list, a person who lists themselves produces the pair ``(a, a)``, and one person's lists are never unioned.

The naive approach replicates a list to every pair it references, which is quadratic in its length. Only *light*
lists are replicated, and only while the result stays within a small multiple of the input size. *Heavy* lists,
which are longer or belong to a person with many lists, are looked up instead, so the cost per pair scales with
its shortest list.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from tallyweave.functions.pairs import ordered_pair
from tallyweave.operators.followers import explode_anchors
from tallyweave.operators.grouping import (
    count_by,
    join_skewed_lookup,
    salted_join,
    get_partition_count,
)
from tallyweave.sources.scratch import materialize, materialize_with_metrics

# Together these bound the data collected per pair: the light lists of two people.
MAX_LIGHT_LENGTH = 1_024
MAX_LIGHT_LISTS = 32
# Maximum ratio of names in the replicated light lists to entries across all lists.
MAX_COPIES_PER_ENTRY = 64
# Scan a list if it is at most this many times as long as a pair's candidate list; otherwise probe it per name.
MAX_SCAN_RATIO = 16
# Number of names in an array that use about as much memory as one narrow row.
NAMES_PER_ROW = 4

PAIR_COLUMNS = ("a", "b", "n_lines", "mutual")


def mutual_friends(
    lists: DataFrame,
    *,
    named: str | None = None,
    max_length: int = MAX_LIGHT_LENGTH,
    max_lists: int = MAX_LIGHT_LISTS,
) -> DataFrame:
    """Compute ``(a, b, n_lines, mutual)`` from ``(person, friends)``. ``mutual`` is sorted ascending and may be empty.

    ``named`` is an optional array column with a subset of each list's entries; only their pairs are computed.
    """
    light, heavy = split_lists(
        lists, named=named, max_length=max_length, max_lists=max_lists
    )
    pairs = intersect_pairs(explode_lists_to_pairs(light), count_exploded_names(light))
    if heavy is None:
        return pairs
    return resolve_list_references(
        apply_heavy_lists(pairs, get_pair_references(heavy), heavy), heavy
    ).select(*PAIR_COLUMNS)


def split_lists(
    lists: DataFrame,
    *,
    named: str | None = None,
    max_length: int = MAX_LIGHT_LENGTH,
    max_lists: int = MAX_LIGHT_LISTS,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the light and heavy lists as ``(person, friends, named, n_lines)``, with duplicate lists merged.

    A null ``named`` selects all entries. Heavy lists also get a content hash as ``list_id``. The second
    DataFrame is None if there are no heavy lists.
    """
    # Both arrays become shuffle keys. Sorting keeps partitioning deterministic on retry after an executor is lost.
    normalized = lists.filter("person is not null and friends is not null").select(
        "person",
        sort_array(array_distinct(array_compact("friends"))).alias("friends"),
        (
            sort_array(array_distinct(named))
            if named
            else lit(None).cast("array<string>")
        ).alias("named"),
    )
    heavy_owners = count_by(lists, ["person"], "n_lists").filter(
        col("n_lists") > max_lists
    )
    limits = [max_length >> shift for shift in range(max_length.bit_length() + 1)]
    cost_exprs = (
        f"sum(if(size(friends) <= {n}, bigint(size(friends)) * size(nvl(named, friends)), 0))"
        for n in limits
    )
    materialized, metrics = materialize_with_metrics(
        join_skewed_lookup(
            count_by(normalized, normalized.columns, "n_lines"),
            heavy_owners,
            ["person"],
            "left",
        ),
        affordable=array(
            *(
                expr(f"{cost} <= {MAX_COPIES_PER_ENTRY} * sum(size(friends))")
                for cost in cost_exprs
            )
        ),
        longest=zeroifnull(F.max(size("friends"))),
        n_prolific=count("n_lists"),
    )
    limit = next(
        (
            limit
            for limit, within_budget in zip(limits, metrics["affordable"])
            if within_budget
        ),
        0,
    )
    if metrics["longest"] <= limit and not metrics["n_prolific"]:
        return materialized.drop("n_lists"), None
    is_heavy = expr(f"size(friends) > {limit} or n_lists is not null")
    list_id = sha2(to_json(struct("person", "friends", "named")), 256).substr(1, 32)
    heavy = materialize(
        materialized.filter(is_heavy).drop("n_lists").withColumn("list_id", list_id)
    )
    return materialized.filter(~is_heavy).drop("n_lists"), heavy


def explode_lists_to_pairs(light: DataFrame) -> DataFrame:
    """Explode each list into one ``(a, b, n_lines, mutual)`` row per referenced pair, with the list as ``mutual``."""
    entries = explode_anchors(
        light.withColumn("items", col("friends")),
        ["person", "n_lines"],
        _named_friends(),
    )
    return entries.select(
        *ordered_pair("person", "u"), "n_lines", col("items").alias("mutual")
    )


def count_exploded_names(light: DataFrame) -> int:
    """Return the total number of names in the output of :func:`explode_lists_to_pairs`."""
    return light.agg(
        zeroifnull(F.sum(size("friends").cast("bigint") * size(_named_friends())))
    ).first()[0]


def intersect_pairs(pairs: DataFrame, n_names: int = 0) -> DataFrame:
    """Merge a few ``(a, b, n_lines, mutual)`` rows per pair into one, using an order-preserving intersection.

    A pair's rows are rarely co-located, so map-side sorting and aggregation are skipped. The shuffle uses
    enough partitions to sort sets totaling ``n_names`` names without spilling.
    """
    pairs = pairs.repartition(
        get_partition_count(pairs, n_names // NAMES_PER_ROW), "a", "b"
    )
    grouped = pairs.groupBy("a", "b").agg(
        F.sum("n_lines").alias("n_lines"), collect_list("mutual").alias("sets")
    )
    intersection_expr = "aggregate(slice(sets, 2, size(sets)), sets[0], (common, other) -> array_intersect(common, other))"
    return grouped.select("a", "b", "n_lines", expr(intersection_expr).alias("mutual"))


def get_pair_references(heavy: DataFrame) -> DataFrame:
    """Return ``(a, b, list_id, length, n_lines)`` for each pair that a heavy list references."""
    entries = heavy.withColumn("length", size("friends")).withColumn(
        "friend", explode(_named_friends())
    )
    return entries.select(
        *ordered_pair("person", "friend"), "list_id", "length", "n_lines"
    )


def apply_heavy_lists(
    pairs: DataFrame, references: DataFrame, heavy: DataFrame
) -> DataFrame:
    """Intersect ``pairs`` with the heavy lists that reference them, and add pairs referenced only by heavy lists.

    Returns ``(a, b, n_lines, mutual, list_id, length)``. If a pair's only reference is a single heavy list,
    ``list_id`` and ``length`` identify that list in place of ``mutual``. Both are null for all other pairs.
    """
    by_length = struct("length", "list_id")
    heavy_stats = references.groupBy("a", "b").agg(
        count("*").alias("n_heavy"),
        F.sum("n_lines").alias("heavy_lines"),
        F.min(by_length).alias("shortest"),
        F.max(by_length).alias("longest"),
    )
    # A pair's candidates are the intersection of its light lists, or its shortest heavy list if it has none.
    candidates = materialize(
        pairs.join(heavy_stats, ["a", "b"], "full").selectExpr(
            "a",
            "b",
            "zeroifnull(n_lines) + zeroifnull(heavy_lines) as n_lines",
            "mutual",
            "nvl2(mutual, null, shortest.list_id) as list_id",
            "nvl2(mutual, null, shortest.length) as length",
            "zeroifnull(n_heavy) - int(mutual is null) as n_unchecked",
            "longest",
        )
    )
    # Most pairs are now complete. Materialize the rest separately, since several joins with the lists read them.
    is_complete = expr("list_id is null and n_unchecked = 0")
    pending = materialize(candidates.filter(~is_complete))
    can_scan = expr(
        f"n_unchecked = 1 and longest.length <= {MAX_SCAN_RATIO}L * nvl(length, size(mutual))"
    )
    results = [
        candidates.filter(is_complete).select(*PAIR_COLUMNS),
        pending.filter("n_unchecked = 0").drop("n_unchecked", "longest"),
        _intersect_with_longest_list(pending.filter(can_scan), heavy),
        _intersect_with_all_lists(
            pending.filter("n_unchecked > 0").filter(~can_scan), references, heavy
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def resolve_list_references(pairs: DataFrame, heavy: DataFrame) -> DataFrame:
    """Populate ``mutual`` from ``list_id`` where set. Salting spreads the replication of a hot list across tasks."""
    unresolved = pairs.filter("list_id is not null").drop("mutual")
    resolved = salted_join(
        unresolved,
        heavy.selectExpr("list_id", "friends as mutual"),
        ["list_id"],
        salt_by=["a", "b"],
    )
    return pairs.filter("list_id is null").unionByName(resolved)


def _intersect_with_longest_list(pairs: DataFrame, heavy: DataFrame) -> DataFrame:
    """Intersect each pair's candidates with its only unchecked list, without shuffling a copy of that list per pair."""
    candidates = resolve_list_references(pairs, heavy).select(
        *PAIR_COLUMNS, "longest.list_id"
    )
    joined = join_skewed_lookup(
        candidates, heavy.select("list_id", "friends"), ["list_id"]
    )
    return joined.withColumn("mutual", array_intersect("friends", "mutual")).select(
        *PAIR_COLUMNS
    )


def _intersect_with_all_lists(
    pairs: DataFrame, references: DataFrame, heavy: DataFrame
) -> DataFrame:
    """Keep the candidates present in every unchecked list, using a semi join against those lists' entries."""
    candidates = resolve_list_references(pairs, heavy).selectExpr(
        "a", "b", "n_unchecked", "mutual", "list_id as start_id"
    )
    to_check = join_skewed_lookup(
        references.select("a", "b", "list_id"), candidates, ["a", "b"]
    ).filter("not list_id <=> start_id")
    probes = to_check.select(
        "a", "b", "n_unchecked", "list_id", explode("mutual").alias("name")
    )
    entries = heavy.select("list_id", explode("friends").alias("name"))
    match_counts = count_by(
        probes.join(entries, ["list_id", "name"], "left_semi"),
        ["a", "b", "n_unchecked", "name"],
    )
    intersections = (
        match_counts.filter("n = n_unchecked")
        .groupBy("a", "b")
        .agg(sort_array(collect_list("name")).alias("mutual"))
    )
    joined = pairs.select("a", "b", "n_lines").join(intersections, ["a", "b"], "left")
    return joined.withColumn("mutual", coalesce("mutual", array()))


def _named_friends() -> Column:
    return coalesce("named", "friends")
