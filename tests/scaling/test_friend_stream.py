"""Tests that a friend list batch merges with stored pairs in one shuffle and only hub pairs are scanned repeatedly."""

import re
from functools import partial

from tallyweave.operators import intersections
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Store
from tallyweave.streaming import friends
from tests.support import brute_force
from tests.support.compare import assert_rows, recorded_plans, settings
from tests.support.tables import create_lines_df


def test_stored_sets_are_not_joined_to_the_batch(spark, tmp_path):
    first_batch = ["a b c d", "x y z"]
    second_batch = ["b a c e"]
    store = Store(spark, str(tmp_path))
    friends.update_mutual_friends(store, create_lines_df(spark, first_batch))
    with recorded_plans() as plans:
        friends.update_mutual_friends(store, create_lines_df(spark, second_batch))
    assert_rows(
        friends.current_mutual_friends(store),
        brute_force.mutual_friends(first_batch + second_batch),
    )
    assert not any(re.search(r"Join \[a#", plan) for plan in plans)


def test_non_hub_pairs_are_scanned_at_most_twice(spark, tmp_path, monkeypatch):
    def materialize_spy(df):
        path = str(tmp_path / f"step{len(materialized)}.parquet")
        materialized[path] = materialize(df, path)
        return materialized[path]

    monkeypatch.setattr(
        friends, "split_lists", partial(intersections.split_lists, max_length=4)
    )
    monkeypatch.setattr(friends, "MAX_LIGHT_LENGTH", 5)
    monkeypatch.setattr(intersections, "materialize", materialize_spy)
    first_batch = ["hub a b c d e f", "x y z", None, "", "alone"]
    second_batch = [
        "a hub b q",
        "a hub b q",
        "y x z",
        "star a b c d hub",
        "self self",
        None,
    ]
    store = Store(spark, str(tmp_path / "out"))
    materialized = {}
    friends.update_mutual_friends(store, create_lines_df(spark, first_batch))
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        friends.update_mutual_friends(store, create_lines_df(spark, second_batch))
    assert_rows(
        friends.current_mutual_friends(store),
        brute_force.mutual_friends(first_batch + second_batch),
    )
    non_hub_paths = [
        path
        for path, df in materialized.items()
        if "a" in df.columns and df.filter("a = 'x'").count()
    ]
    assert 0 < sum(plan.count(path) for plan in plans for path in non_hub_paths) <= 2
