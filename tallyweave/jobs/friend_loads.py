"""Incremental loads of friend lists, where a person's latest list replaces earlier versions.

Versions are ordered by the time they were received, so loads are idempotent and may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr

from tallyweave.operators.friend_lists import (
    deduplicate_friends,
    friend_edges,
    latest_lists,
    list_versions,
    listing_periods,
    parse_adjacency,
)
from tallyweave.operators.grouping import join_skewed_lookup
from tallyweave.operators.intersections import mutual_friends
from tallyweave.sources.scratch import materialize, materialize_with_count
from tallyweave.sources.store import Store, Table

CURRENT_LISTS = Table(
    "current_lists",
    "person string, line_id bigint, received_at timestamp, friends array<string>",
    bucket_by=("person",),
    combine=latest_lists,
)
CURRENT_MUTUAL_FRIENDS = Table(
    "mutual_friends", "a string, b string, mutual array<string>", bucket_by=("a", "b")
)
LATEST_CHANGES = Table(
    "latest_changes",
    "a string, b string, change_type string, old_mutual array<string>, new_mutual array<string>",
)
LIST_VERSIONS = Table(
    "list_versions", CURRENT_LISTS.schema, bucket_by=("person",), combine=list_versions
)
LISTING_PERIODS = Table(
    "listing_periods",
    "person string, friend string, valid_from timestamp, valid_to timestamp",
    bucket_by=("person",),
)
# Number of recent load fingerprints that the refresh retains to detect replays.
MAX_RETAINED_LOADS = 100


def load_friend_lists(store: Store, lines: DataFrame) -> None:
    """Upsert friend lists, keeping the latest version for each person."""
    with store.transaction("the friend list load"):
        store.merge(CURRENT_LISTS, deduplicate_friends(parse_adjacency(lines)))


def load_list_history(store: Store, lines: DataFrame) -> None:
    """Maintain the SCD Type 2 history of friend list entries. Late-arriving lists correct adjacent validity periods.

    Periods are recomputed from the stored versions only for the people in this load.
    """
    incoming = deduplicate_friends(parse_adjacency(lines))
    with store.transaction("the friend list history"):
        people = materialize(incoming.select("person").distinct())
        store.merge(LIST_VERSIONS, incoming)
        versions = store.read(LIST_VERSIONS, store.slots_of(LIST_VERSIONS, people))
        periods = listing_periods(
            join_skewed_lookup(versions, people, ["person"], "left_semi")
        )
        buckets = store.slots_of(LISTING_PERIODS, people)
        unchanged = join_skewed_lookup(
            store.read(LISTING_PERIODS, buckets), people, ["person"], "left_anti"
        )
        store.replace(LISTING_PERIODS, unchanged.unionByName(periods), buckets)


def refresh_mutual_friends(store: Store, lines: DataFrame) -> None:
    """Incrementally update the stored friend lists and their mutual friends.

    The initial load computes all pairs. Later loads recompute only the pairs referenced by a replaced or new
    list, and overwrite ``LATEST_CHANGES`` with the added, removed and changed pairs, even if there are none.
    Replaying a load is a no-op and also leaves ``LATEST_CHANGES`` untouched.
    """
    incoming = latest_lists(deduplicate_friends(parse_adjacency(lines)))
    fingerprint = lines.selectExpr(
        "string(sum(cast(xxhash64(line_id, received_at, line) as decimal(20))))"
    ).first()[0]
    with store.transaction("the mutual friends refresh"):
        if fingerprint in (applied_loads := store.progress.get("loads", [])):
            return
        if applied_loads:
            _update_affected_pairs(store, incoming)
        else:
            store.replace(
                CURRENT_MUTUAL_FRIENDS,
                mutual_friends(store.replace(CURRENT_LISTS, incoming)),
            )
        store.progress["loads"] = [*applied_loads, fingerprint][-MAX_RETAINED_LOADS:]


def _update_affected_pairs(store: Store, incoming: DataFrame) -> None:
    existing = store.read(CURRENT_LISTS, store.slots_of(CURRENT_LISTS, incoming))
    updates, n_updates = materialize_with_count(_filter_newer_lists(incoming, existing))
    if not n_updates:
        store.replace(LATEST_CHANGES, store.read(LATEST_CHANGES).limit(0))
        return
    store.merge(CURRENT_LISTS, updates)
    combined_lists = updates.selectExpr(
        "person", "array_union(friends, coalesce(old_friends, array())) as friends"
    )
    affected = materialize(friend_edges(combined_lists).select("a", "b").distinct())

    before = store.read(
        CURRENT_MUTUAL_FRIENDS, store.slots_of(CURRENT_MUTUAL_FRIENDS, affected)
    )
    after = mutual_friends(_find_lists_with_pairs(affected, store), named="named")
    changes = store.replace(
        LATEST_CHANGES,
        _diff_mutual_friends(before.join(affected, ["a", "b"], "left_semi"), after),
    )

    buckets = store.slots_of(CURRENT_MUTUAL_FRIENDS, changes)
    unchanged = store.read(CURRENT_MUTUAL_FRIENDS, buckets).join(
        changes, ["a", "b"], "left_anti"
    )
    upserts = changes.filter("new_mutual is not null").selectExpr(
        "a", "b", "new_mutual as mutual"
    )
    store.replace(CURRENT_MUTUAL_FRIENDS, unchanged.unionByName(upserts), buckets)


def _filter_newer_lists(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming lists that are new or supersede the stored version, with its list as ``old_friends``."""
    previous = existing.selectExpr(
        "person",
        "struct(received_at, line_id) as old_version",
        "friends as old_friends",
    )
    is_newer = "old_version is null or struct(received_at, line_id) > old_version"
    return incoming.join(previous, "person", "left").filter(is_newer)


def _find_lists_with_pairs(pairs: DataFrame, store: Store) -> DataFrame:
    """Return the current lists that reference any of the pairs, with the matching friends in ``named``."""
    directed_edges = pairs.selectExpr("stack(2, a, b, b, a) as (person, friend)")
    lists = store.read(CURRENT_LISTS, store.slots_of(CURRENT_LISTS, directed_edges))
    lists = materialize(
        lists.join(directed_edges.select("person").distinct(), "person", "left_semi")
    )
    entries = lists.select("person", explode("friends").alias("friend"))
    matches_by_person = entries.join(
        directed_edges, ["person", "friend"], "left_semi"
    ).groupBy("person")
    return lists.join(
        matches_by_person.agg(collect_list("friend").alias("named")), "person"
    )


def _diff_mutual_friends(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.selectExpr("a", "b", "mutual as old_mutual").join(
        new.selectExpr("a", "b", "mutual as new_mutual"), ["a", "b"], "full"
    )
    change_type = "case when old_mutual is null then 'added' when new_mutual is null then 'removed' else 'changed' end"
    return joined.filter("not old_mutual <=> new_mutual").withColumn(
        "change_type", expr(change_type)
    )
