"""Tests for atomic table updates and for allocating and cleaning up scratch space on shared storage."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyweave.operators.grouping import sum_by
from tallyweave.sources.scratch import (
    LoopScratch,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tallyweave.sources.store import Store, Table
from tests.support.compare import assert_rows
from tests.support.tables import create_df

COUNTS = Table(
    "counts",
    "key string, n bigint",
    bucket_by=("key",),
    combine=partial(sum_by, keys=["key"]),
)
DAILY = Table(
    "daily",
    "day date, n bigint",
    day_column="day",
    combine=partial(sum_by, keys=["day"]),
)
MONDAY = date(2024, 2, 12)
TUESDAY = date(2024, 2, 13)


def test_writes_are_committed_atomically(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.merge(COUNTS, create_df(spark, [("a", 1), ("a", 2)], COUNTS.schema))
    writer.merge(DAILY, create_df(spark, [(MONDAY, 1)], DAILY.schema))
    assert_rows(writer.read(COUNTS), [("a", 3)])
    assert_rows(Store(spark, str(tmp_path)).read(COUNTS), [])

    writer.commit(batch_no=4)
    reader = Store(spark, str(tmp_path))
    assert reader.progress == {"batch_no": 4}
    assert_rows(reader.read(COUNTS), [("a", 3)])
    assert_rows(reader.read(DAILY), [(MONDAY, 1)])


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(winner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(winner="second")
    assert Store(spark, str(tmp_path)).progress == {"winner": "first"}


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.merge(DAILY, create_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY.schema))
    monday_files = store.read(DAILY, ["2024-02-12"]).inputFiles()
    store.merge(DAILY, create_df(spark, [(TUESDAY, 5)], DAILY.schema))
    assert store.read(DAILY, ["2024-02-12"]).inputFiles() == monday_files
    assert_rows(store.read(DAILY), [(MONDAY, 1), (TUESDAY, 7)])


def test_small_loads_rewrite_only_affected_buckets_and_merge_on_write(spark, tmp_path):
    store = Store(spark, str(tmp_path), folder_bytes=20_000)
    store.merge(COUNTS, spark.range(20_000).selectExpr("string(id) as key", "1 as n"))
    folders_before = store.current_folders()["counts"]
    for _ in range(3):
        store.merge(COUNTS, create_df(spark, [("7", 1)], COUNTS.schema))
    folders_after = store.current_folders()["counts"]
    assert len(folders_after) == len(folders_before) > 4
    assert len(set(folders_after) - set(folders_before)) == 1
    assert_rows(
        spark.read.parquet(*folders_after),
        [(str(key), 4 if key == 7 else 1) for key in range(20_000)],
    )


def test_append_compacts_only_small_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path), folder_bytes=20_000)
    log_table = Table("log", "id bigint")
    store.merge(log_table, spark.range(20_000))
    (large_folder,) = store.current_folders()["log"]
    for _ in range(3):
        store.merge(log_table, spark.range(1))
    assert store.current_folders()["log"][:-1] == [large_folder]
    assert store.read(log_table).count() == 20_003


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    previous_df = store.publish(COUNTS, create_df(spark, [("old", 1)], COUNTS.schema))
    previous_folders = store.current_folders()["counts"]
    store.publish(COUNTS, create_df(spark, [("new", 1)], COUNTS.schema))
    assert store.superseded_folders() == previous_folders
    assert_rows(previous_df, [("old", 1)])


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    checkpoint_uri = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir = Path(urlparse(checkpoint_uri).path)
    assert Path(urlparse(scoped_file).path).is_relative_to(checkpoint_dir)
    assert not Path(urlparse(scoped_file).path).exists()
    assert unscoped_df.count() == 3


def test_loop_scratch_retains_only_latest_iteration(spark):
    with scratch_scope(spark):
        scratch, df = LoopScratch(), spark.range(1)
        for _ in range(4):
            df, _ = scratch.materialize(df.selectExpr("id + 1 as id"))
        assert (
            len(
                list(
                    Path(urlparse(new_scratch_path(spark, "any")).path).parent.iterdir()
                )
            )
            == 1
        )
        assert_rows(df, [(4,)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_failed_transaction_can_be_retried_on_same_store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    batch_df = create_df(spark, [("a", 1)], COUNTS.schema)
    with pytest.raises(InterruptedError), store.transaction("counting"):
        store.merge(COUNTS, batch_df)
        raise InterruptedError
    with store.transaction("counting"):
        store.merge(COUNTS, batch_df)
    assert_rows(Store(spark, str(tmp_path)).read(COUNTS), [("a", 1)])
