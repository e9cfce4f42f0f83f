"""Compute mutual friends from a stream of friend lists. Each additional list can only shrink a pair's intersection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, size, zeroifnull

from tallyweave.operators import intersections
from tallyweave.operators.friend_lists import friend_edges, parse_adjacency
from tallyweave.operators.grouping import sum_by
from tallyweave.operators.intersections import (
    MAX_LIGHT_LENGTH,
    PAIR_COLUMNS,
    split_lists,
    resolve_list_references,
)
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Store, Table
from tallyweave.streaming.runner import StreamJob

PAIRS = Table(
    "pairs",
    "a string, b string, n_lines bigint, mutual array<string>, list_id string, length int",
    bucket_by=("a", "b"),
)
HUB_LISTS = Table(
    "hub_lists",
    "list_id string, friends array<string>",
    bucket_by=("list_id",),
    combine=lambda lists: lists.dropDuplicates(["list_id"]),
)


def update_mutual_friends(store: Store, lines: DataFrame) -> None:
    """Upsert one row per pair with the intersection of all friend lists seen for that pair so far.

    If a pair's only list is a hub list of over 1,024 names, the intersection is that entire list. The row then
    references it in ``HUB_LISTS`` by ``list_id``, since copying it to every pair would need quadratic storage.
    """
    lists = parse_adjacency(lines)
    buckets = store.slots_of(PAIRS, friend_edges(lists))
    stored = store.read(PAIRS, buckets)
    n_references, n_stored_names = stored.agg(
        count("list_id"), zeroifnull(F.sum(array_size("mutual") + 2))
    ).first()

    # Affected buckets are rewritten anyway, so include their sets in the batch's single shuffle. Most are unchanged.
    light, heavy = split_lists(lists)
    pair_sets = intersections.explode_lists_to_pairs(light).union(
        stored.filter("list_id is null").select(*PAIR_COLUMNS)
    )
    updated = intersections.intersect_pairs(
        pair_sets, intersections.count_exploded_names(light) + n_stored_names
    )
    stored_refs = (
        materialize(stored.filter("list_id is not null"))
        if n_references
        else stored.limit(0)
    )
    if heavy is not None or n_references:
        updated = _apply_batch_heavy_lists(store, updated, stored_refs, heavy)
    store.replace(
        PAIRS,
        updated.unionByName(stored_refs.limit(0), allowMissingColumns=True),
        buckets,
    )


def current_mutual_friends(store: Store) -> DataFrame:
    """Return the stored pairs as ``(a, b, n_lines, mutual)``, with hub list references resolved."""
    return resolve_list_references(store.read(PAIRS), store.read(HUB_LISTS)).select(
        *PAIR_COLUMNS
    )


def _apply_batch_heavy_lists(
    store: Store, pairs: DataFrame, stored_refs: DataFrame, new_lists: DataFrame | None
) -> DataFrame:
    """Apply the batch's heavy lists and the stored lists that existing pairs reference."""
    references = stored_refs.drop("mutual")
    lists = store.read(HUB_LISTS, store.slots_of(HUB_LISTS, stored_refs))
    lists = lists.join(stored_refs.select("list_id").distinct(), "list_id", "left_semi")
    if new_lists is not None:
        references = references.unionByName(
            intersections.get_pair_references(new_lists)
        )
        lists = HUB_LISTS.combine(lists.union(new_lists.select("list_id", "friends")))
        store.merge(HUB_LISTS, new_lists.filter(size("friends") > MAX_LIGHT_LENGTH))

    lists = materialize(lists)
    references = sum_by(references, ["a", "b", "list_id", "length"], ["n_lines"])
    updated = intersections.apply_heavy_lists(pairs, references, lists)
    is_hub_reference = zeroifnull("length") > MAX_LIGHT_LENGTH
    resolved = resolve_list_references(updated.filter(~is_hub_reference), lists).select(
        *PAIR_COLUMNS
    )
    return updated.filter(is_hub_reference).unionByName(
        resolved, allowMissingColumns=True
    )


MUTUAL_FRIENDS = StreamJob(
    "friend_lists", update_mutual_friends, current_mutual_friends
)
