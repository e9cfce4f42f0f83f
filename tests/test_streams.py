"""Streaming jobs match batch results despite out-of-order data and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from tallyweave.cli import STREAM_JOBS
from tallyweave.operators.histories import pairs_in_ranges
from tallyweave.operators.intersections import split_lists
from tallyweave.plans.catalog import get_sql_definition
from tallyweave.plans.feeds import replay_table_as_stream
from tallyweave.plans.logs import REJECTED_LOG_LINES_SQL
from tallyweave.sources.store import Store
from tallyweave.sources.tables import SCHEMAS
from tallyweave.streaming import friends, logs, purchases, words
from tallyweave.streaming.runner import run_available_now, start_stream
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    make_timestamp,
    read_column,
    create_df,
    create_lines_df,
    make_log_line,
)


def split_into_files(
    tables_dir: str, table_name: str, target_dir: Path, num_files: int
) -> str:
    """Randomly distribute a table's rows across files so that duplicates can land in different files."""
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(11).sample(range(table.num_rows), table.num_rows)
    target_dir.mkdir()
    for file_index in range(num_files):
        pq.write_table(
            table.take(shuffled_indices[file_index::num_files]),
            target_dir / f"{file_index}.parquet",
        )
    return str(target_dir)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarted_stream_processes_each_row_exactly_once(
    spark, odd_tables, tmp_path, stop_before_commit, name
):
    job = STREAM_JOBS[name]
    input_dir = split_into_files(odd_tables, job.source, tmp_path / "in", 2)
    output_dir = str(tmp_path / "out")
    with stop_before_commit(after=1):
        run_available_now(spark, job, input_dir, output_dir, files_per_batch=1)
    result_df = run_available_now(spark, job, input_dir, output_dir, files_per_batch=1)
    if "mutual" in result_df.columns:
        result_df = result_df.withColumn("mutual", array_join("mutual", " "))
    assert_matches_sql(result_df, get_sql_definition(f"stream_{name}"), odd_tables)


@pytest.mark.parametrize("name", ["word_count", "relative_freq"])
def test_committed_batch_is_not_reapplied_after_restart(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    job = STREAM_JOBS[name]
    original_commit = Store.commit
    input_dir = split_into_files(odd_tables, job.source, tmp_path / "in", 2)
    output_dir = str(tmp_path / "out")

    def commit_then_fail(store, **progress):
        original_commit(store, **progress)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(Store, "commit", commit_then_fail)
        run_available_now(spark, job, input_dir, output_dir, files_per_batch=1)
    result_df = run_available_now(spark, job, input_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result_df, get_sql_definition(f"stream_{name}"), odd_tables)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    lines_df = create_df(
        spark, [(1, 1, None, make_timestamp(0), "a b a")], SCHEMAS["text_lines"]
    )
    lines_df.write.parquet(input_dir)
    query = start_stream(
        spark, words.WORD_COUNT, input_dir, output_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        lines_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        words.WORD_COUNT.result(Store(spark, output_dir)).select("word", "n"),
        [("a", 4), ("b", 2)],
    )


def test_multi_file_table_is_streamed_in_place(spark, odd_tables, tmp_path):
    split_into_files(odd_tables, "text_lines", tmp_path / "text_lines.parquet", 3)
    result_df = replay_table_as_stream(spark, str(tmp_path), words.WORD_COUNT)
    assert_matches_sql(result_df, get_sql_definition("stream_word_count"), odd_tables)


def test_new_stream_rejects_store_owned_by_another_stream(spark, odd_tables, tmp_path):
    input_dir = split_into_files(odd_tables, "text_lines", tmp_path / "in", 1)
    output_dir = str(tmp_path / "out")
    Store(spark, output_dir).commit(job="another stream", batch_no=5)
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        run_available_now(spark, words.WORD_COUNT, input_dir, output_dir)


def test_rejected_lines_are_quarantined_exactly_once(spark, odd_tables, tmp_path):
    input_dir = split_into_files(odd_tables, "access_log", tmp_path / "in", 2)
    output_dir = str(tmp_path / "out")
    run_available_now(
        spark, logs.HOST_MEAN_BYTES, input_dir, output_dir, files_per_batch=1
    )
    rejected_df = Store(spark, output_dir).read(logs.REJECTED_LINES)
    assert_matches_sql(
        rejected_df, f"SELECT DISTINCT * FROM ({REJECTED_LOG_LINES_SQL})", odd_tables
    )


def test_line_delayed_over_two_hours_is_late(spark, tmp_path):
    line = make_log_line("h", "12/Feb/2024:10:00:00 +0000")
    store = Store(spark, str(tmp_path))
    log_df = create_df(
        spark,
        [
            (1, None, make_timestamp(0, 12), line),
            (2, None, make_timestamp(0, 12.000001), line),
        ],
        SCHEMAS["access_log"],
    )
    logs.update_hourly_traffic(store, log_df)
    assert_rows(store.read(logs.LATE_LINES).select("line_id", "line"), [(2, line)])


def test_hub_lists_are_intersected_across_batches(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(friends, "split_lists", partial(split_lists, max_length=12))
    monkeypatch.setattr(friends, "MAX_LIGHT_LENGTH", 15)
    input_dir = split_into_files(odd_tables, "friend_lists", tmp_path / "in", 2)
    result_df = run_available_now(
        spark,
        friends.MUTUAL_FRIENDS,
        input_dir,
        str(tmp_path / "out"),
        files_per_batch=1,
    )
    assert_rows(
        result_df, brute_force.mutual_friends(read_column(odd_tables, "friend_lists"))
    )


def test_stored_pairs_are_correct_after_each_batch_with_hub_and_hot_key(
    spark, tmp_path
):
    hub_line = " ".join(["hub", *(f"f{n}" for n in range(1_025))])
    batches = [
        ["f0 hub f1 x", hub_line],
        [f"busy f2 hub f{n}" for n in range(33)],
        ["f3 hub f4 y"],
        [hub_line, "f2 busy f2 hub"],
    ]
    store = Store(spark, str(tmp_path), folder_bytes=10_000)
    processed_lines = []
    for batch in batches:
        friends.update_mutual_friends(store, create_lines_df(spark, batch))
        processed_lines += batch
        pairs, hub_lists = (
            collect_rows(spark.read.parquet(*store.current_folders()[name]))
            for name in ("pairs", "hub_lists")
        )
        resolved_pairs = [
            (a, b, n_lines, dict(hub_lists).get(list_id, mutual))
            for a, b, n_lines, mutual, list_id, _ in pairs
        ]
        assert sorted(resolved_pairs) == sorted(
            brute_force.mutual_friends(processed_lines)
        )
        assert len(hub_lists) == 1


def test_relative_frequencies_are_recomputed_on_write_in_multi_bucket_table(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), folder_bytes=10_000)
    for batch in (["A B", *(f"u{n} v{n}" for n in range(3_000))], ["A C"]):
        purchases.update_pair_shares(store, create_lines_df(spark, batch))
    folders = store.current_folders()["pair_shares"]
    assert len(folders) > 2
    assert_rows(
        spark.read.parquet(*folders).filter("u = 'A'"),
        [("A", "B", 1, 0.5), ("A", "C", 1, 0.5)],
    )


def test_new_purchase_does_not_reprocess_full_history(spark, tmp_path, monkeypatch):
    def make_purchases(seconds_df: DataFrame, item_expr: str) -> DataFrame:
        return seconds_df.selectExpr(
            "id as event_id",
            "7L as customer_id",
            item_expr,
            "timestamp_seconds(id) as bought_at",
        )

    def spy_on_pairs_in_ranges(
        ranges: DataFrame, events: DataFrame, **options
    ) -> DataFrame:
        scanned_event_counts.append(events.count())
        return pairs_in_ranges(ranges, events, **options)

    store = Store(spark, str(tmp_path))
    scanned_event_counts = []
    purchases.update_customer_pair_counts(
        store, make_purchases(spark.range(100_000), "if(id % 2 = 0, 'A', 'B') as item")
    )
    monkeypatch.setattr(purchases, "pairs_in_ranges", spy_on_pairs_in_ranges)
    purchases.update_customer_pair_counts(
        store, make_purchases(spark.range(100_000, 100_001), "'C' as item")
    )
    purchases.update_customer_pair_counts(
        store, make_purchases(spark.range(99_996, 99_997), "'C' as item")
    )
    assert scanned_event_counts == [1, 0, 1, 4]
    expected = [
        ("A", "B", 50_000),
        ("B", "A", 49_999),
        ("A", "C", 2),
        ("B", "C", 2),
        ("C", "A", 1),
        ("C", "B", 2),
    ]
    assert_rows(store.read(purchases.PAIR_COUNTS), expected)


def test_late_line_merges_two_sessions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for line_id, event_time in enumerate(
        ["10:00:00", "11:00:00", "11:30:01", "10:30:00"]
    ):
        row = (
            line_id,
            None,
            make_timestamp(line_id),
            make_log_line("h", f"12/Feb/2024:{event_time} +0000"),
        )
        logs.update_sessions(store, create_df(spark, [row, row], SCHEMAS["access_log"]))
    sessions_df = store.read(logs.SESSIONS).selectExpr(
        "bigint(ended_at) - bigint(started_at)", "n_lines", "total"
    )
    assert_rows(sessions_df, [(3_600, 3, 300), (0, 1, 100)])
