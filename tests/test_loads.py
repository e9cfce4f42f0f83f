"""Incremental loads produce the same tables regardless of batching, ordering, replays or interruptions."""

import pytest
from pyspark.sql.functions import concat

from tallyweave.jobs import daily_loads, friend_loads, log_loads
from tallyweave.operators.hosts import with_avg_bytes
from tallyweave.plans import feeds, friends, logs, sequences, text
from tallyweave.sources.store import Store
from tallyweave.sources.tables import SCHEMAS, read_table
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.tables import make_timestamp, read_column, create_df, make_log_line


@pytest.fixture
def load_roughly(spark, odd_tables, tmp_path, stop_before_commit):
    """Load a table in two batches, interrupting and retrying the second, then replay the full table."""

    def run_loads(job, table: str, newest_first: bool = True) -> Store:
        source_df = read_table(spark, odd_tables, table)
        batches = feeds.split_into_daily_loads(source_df, 2)
        first_batch, second_batch = reversed(batches) if newest_first else batches
        job(Store(spark, str(tmp_path)), first_batch)
        with stop_before_commit():
            job(Store(spark, str(tmp_path)), second_batch)
        job(Store(spark, str(tmp_path)), second_batch)
        job(Store(spark, str(tmp_path)), source_df)
        return Store(spark, str(tmp_path))

    return run_loads


def test_word_counts(load_roughly, odd_tables):
    store = load_roughly(daily_loads.load_word_counts, "text_lines")
    assert_matches_sql(
        store.read(daily_loads.WORD_STATS),
        text.WORD_COUNTS_DAILY_UPSERT_SQL,
        odd_tables,
    )


def test_rolling_relative_frequencies(load_roughly, odd_tables):
    store = load_roughly(
        daily_loads.load_rolling_shares, "purchase_sequences", newest_first=False
    )
    assert_matches_sql(
        store.read(daily_loads.ROLLING_FREQUENCIES),
        sequences.ROLLING_RELATIVE_FREQ_SQL,
        odd_tables,
    )


def test_day_with_only_blank_lines_advances_rolling_window(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch in (
        [(1, make_timestamp(0), "A B"), (2, make_timestamp(1), "A C")],
        [(3, make_timestamp(7), None)],
    ):
        daily_loads.load_rolling_shares(
            store, create_df(spark, batch, SCHEMAS["purchase_sequences"])
        )
    assert_rows(store.read(daily_loads.ROLLING_FREQUENCIES), [("A", "C", 1, 1.0)])


def test_each_line_is_loaded_or_quarantined_exactly_once(load_roughly, odd_tables):
    store = load_roughly(log_loads.load_requests, "access_log")
    requests_df = store.read(log_loads.REQUESTS)
    quarantined_df = store.read(log_loads.QUARANTINED_LINES)
    assert_matches_sql(
        requests_df.drop("request_day"), logs.LOAD_REQUESTS_SQL, odd_tables
    )
    line_ids_df = requests_df.select("line_id").union(quarantined_df.select("line_id"))
    assert_rows(line_ids_df, zip(set(read_column(odd_tables, "access_log", "line_id"))))


def test_host_day_states(load_roughly, odd_tables):
    store = load_roughly(log_loads.load_host_day_states, "access_log")
    assert_matches_sql(
        with_avg_bytes(store.read(log_loads.HOST_DAY_STATES)),
        logs.HOST_DAY_STATES_UPSERT_SQL,
        odd_tables,
    )


def test_late_line_rewrites_only_its_date_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    monday_line = make_log_line("h", "12/Feb/2024:10:00:00 +0000")
    tuesday_line = make_log_line("h", "13/Feb/2024:10:00:00 +0000")
    on_time_df = create_df(
        spark,
        [
            (1, None, make_timestamp(0), monday_line),
            (2, None, make_timestamp(1), tuesday_line),
        ],
        SCHEMAS["access_log"],
    )
    log_loads.load_host_day_states(store, on_time_df)
    tuesday_files = store.read(log_loads.HOST_DAY_STATES, ["2024-02-13"]).inputFiles()
    log_loads.load_host_day_states(
        store,
        create_df(
            spark, [(3, None, make_timestamp(20), monday_line)], SCHEMAS["access_log"]
        ),
    )
    assert (
        store.read(log_loads.HOST_DAY_STATES, ["2024-02-13"]).inputFiles()
        == tuesday_files
    )
    assert_rows(
        store.read(log_loads.HOST_DAY_STATES),
        [
            ("h", make_timestamp(0).date(), 200, 2),
            ("h", make_timestamp(1).date(), 100, 1),
        ],
    )


def test_friend_lists(load_roughly, odd_tables):
    stored_df = load_roughly(friend_loads.load_friend_lists, "friend_lists").read(
        friend_loads.CURRENT_LISTS
    )
    _, expected = run_sql(friends.FRIEND_LISTS_UPSERT_SQL, odd_tables)
    assert_rows(
        stored_df, [(*key, brute_force.fields(names)) for *key, _, names in expected]
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_incremental_mutual_friends_match_full_recompute(
    load_roughly, odd_tables, newest_first
):
    store = load_roughly(
        friend_loads.refresh_mutual_friends, "friend_lists", newest_first
    )
    _, current_lists = run_sql(friends.FRIEND_LISTS_UPSERT_SQL, odd_tables)
    expected = brute_force.mutual_friends(
        [f"{person} {names}" for person, *_, names in current_lists]
    )
    assert_rows(
        store.read(friend_loads.CURRENT_MUTUAL_FRIENDS),
        [(a, b, mutual) for a, b, _, mutual in expected],
    )


def test_refresh_reports_added_removed_and_changed_pairs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_batch = [
        (1, make_timestamp(0), "A B C"),
        (2, make_timestamp(0), "B A C"),
        (3, make_timestamp(0), "X Y"),
    ]
    update_batch = [(4, make_timestamp(1), "A B D"), (5, make_timestamp(1), "X")]
    for batch in (initial_batch, update_batch, update_batch):
        friend_loads.refresh_mutual_friends(
            store, create_df(spark, batch, SCHEMAS["friend_lists"])
        )
    changes_df = store.read(friend_loads.LATEST_CHANGES).select(
        concat("a", "b"), "change_type"
    )
    assert_rows(
        changes_df,
        [("AB", "changed"), ("AC", "removed"), ("AD", "added"), ("XY", "removed")],
    )


def test_refresh_rewrites_only_affected_buckets_and_noop_reports_no_changes(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), folder_bytes=20_000)

    def refresh(day: int, *lines: str | None) -> set[str]:
        batch_df = create_df(
            spark,
            [(n, make_timestamp(day), line) for n, line in enumerate(lines)],
            SCHEMAS["friend_lists"],
        )
        friend_loads.refresh_mutual_friends(store, batch_df)
        return set(store.current_folders()["mutual_friends"])

    folders_before = refresh(0, *(f"p{n} q{n}" for n in range(4_000)))
    folders_after = refresh(1, "A B")
    assert len(folders_before) > 4 and len(folders_after - folders_before) == 1
    assert store.read(friend_loads.LATEST_CHANGES).count() == 1
    assert refresh(2, None) == folders_after
    assert store.read(friend_loads.LATEST_CHANGES).isEmpty()


def test_list_history(load_roughly, odd_tables):
    periods_df = load_roughly(friend_loads.load_list_history, "friend_lists").read(
        friend_loads.LISTING_PERIODS
    )
    assert_matches_sql(periods_df, friends.FRIEND_LIST_HISTORY_SQL, odd_tables)


def test_late_list_splits_validity_period_and_highest_id_breaks_ties(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch in (
        [(1, make_timestamp(0), "A B C"), (2, make_timestamp(2), "A C B A")],
        [(4, make_timestamp(1), "A C")],
        [(3, make_timestamp(1), "A B")],
    ):
        friend_loads.load_list_history(
            store, create_df(spark, batch, SCHEMAS["friend_lists"])
        )
    days = [make_timestamp(day).replace(tzinfo=None) for day in range(3)]
    expected = [
        ("B", days[0], days[1]),
        ("B", days[2], None),
        ("C", days[0], None),
        ("A", days[2], None),
    ]
    assert_rows(store.read(friend_loads.LISTING_PERIODS).drop("person"), expected)


def test_two_jobs_cannot_share_a_store(spark, tmp_path):
    log_df = create_df(
        spark, [(1, None, make_timestamp(0), make_log_line("h"))], SCHEMAS["access_log"]
    )
    log_loads.load_requests(Store(spark, str(tmp_path)), log_df)
    with pytest.raises(ValueError, match="belongs to the request load"):
        log_loads.load_host_day_states(Store(spark, str(tmp_path)), log_df)
