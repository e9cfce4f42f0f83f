"""Small tests with hand-computed results, to catch bugs shared by a query and its SQL. All input data is synthetic."""

import math
from datetime import datetime

import pytest

from tallyweave.plans import affinities, logs, purchases, text
from tallyweave.sources.store import Store
from tests.support.compare import assert_rows
from tests.support.tables import (
    EDGE_CASE_EVENTS,
    make_timestamp,
    make_log_line,
    write_tables,
)


@pytest.fixture
def table(small_tables, tmp_path):
    """Return a function that writes one input table from raw lines or dicts of column values."""

    def write_table(table_name: str, *rows: str | dict | None) -> str:
        row_dicts = (row if isinstance(row, dict) else {"line": row} for row in rows)
        records = [
            {"line_id": i, "file_id": i, "received_at": make_timestamp(0)} | row
            for i, row in enumerate(row_dicts)
        ]
        return write_tables(small_tables, tmp_path, {table_name: records})

    return write_table


def make_visit_log_line(
    host: str, time_str: str, path: str = "/", size: str = "100"
) -> str:
    return make_log_line(host, f"12/Feb/2024:{time_str} +0000", path, size)


def parse_time(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2024-02-12 {time_str}")


def test_session_ends_when_inactivity_exceeds_30_minutes(spark, table):
    lines = [
        make_visit_log_line("a", "10:00:00"),
        make_visit_log_line("a", "10:30:00", size="-"),
        make_visit_log_line("a", "11:00:01", size="-"),
        "a 5",
    ]
    expected = [
        ("a", parse_time("10:00"), parse_time("10:30"), 2, 100),
        ("a", parse_time("11:00:01"), parse_time("11:00:01"), 1, 0),
    ]
    assert_rows(
        logs.host_sessions(
            spark, table("access_log", *lines, {"line_id": 0, "line": lines[0]})
        ),
        expected,
    )


def test_host_size_profile(spark, table):
    profile_df = logs.host_size_profile(
        spark, table("access_log", *(f"a {size}" for size in (2, 4, 4, 4, 5, 5, 7, 9)))
    )
    assert_rows(profile_df, [("a", 8, 2, 9, 5.0, 2.0, 4, 9)])


def test_traffic_rollup(spark, table):
    rows = [
        {"site": "s", "line": "a 10"},
        {"site": "s", "line": "b -"},
        {"line": "a 30", "received_at": make_timestamp(1)},
    ]
    monday = make_timestamp(0).date()
    tuesday = make_timestamp(1).date()
    site_metrics = (2, 1, 1, 10, 10.0)
    null_site_metrics = (1, 0, 1, 30, 30.0)
    expected = [
        ("site_day", "s", monday, *site_metrics),
        ("site_day", None, tuesday, *null_site_metrics),
        ("site", "s", None, *site_metrics),
        ("site", None, None, *null_site_metrics),
        ("day", None, monday, *site_metrics),
        ("day", None, tuesday, *null_site_metrics),
        ("all", None, None, 3, 1, 1, 40, 20.0),
    ]
    assert_rows(logs.traffic_rollup(spark, table("access_log", *rows)), expected)


def test_rejection_reasons(spark, table):
    lines = [
        "a 1",
        "a 2",
        None,
        " ",
        "a -",
        "a 2147483648",
        "a 1.5",
        make_log_line("a") + ' "-" "agent"',
    ]
    reasons = (
        "no body",
        "size beyond 32 bits",
        "not a whole number",
        "more than ten fields",
    )
    expected = [
        (None, "blank line", 2, 0.25),
        *((None, reason, 1, 0.125) for reason in reasons),
    ]
    assert_rows(
        logs.rejected_line_reasons(spark, table("access_log", *lines)), expected
    )


def test_counts_page_entries_exits_and_bounces(spark, table):
    page_views = [
        ("10:00:00", "/in?q=1"),
        ("10:01:00", "/middle"),
        ("10:02:00", "/out"),
        ("15:00:00", "/in"),
    ]
    entry_exit_df = logs.page_entries_and_exits(
        spark,
        table("access_log", *(make_visit_log_line("a", *view) for view in page_views)),
    )
    assert_rows(entry_exit_df, [("/in", 2, 1, 1), ("/out", 0, 1, 0)])


def test_incidents_merge_consecutive_windows_with_error_rate_at_least_10_percent(
    spark, table
):
    failed_requests = [
        ("a", "10:00:00"),
        ("a", "10:19:59"),
        ("b", "10:10:00"),
        ("a", "10:20:00"),
        ("c", "10:30:00"),
    ]
    lines = [
        make_visit_log_line(*request).replace(" 200 ", " 503 ")
        for request in failed_requests
    ]
    lines += [make_visit_log_line("fine", "10:05:00")] * 9 + [
        make_visit_log_line("fine", "10:25:00")
    ] * 10
    expected = [
        (None, parse_time("10:00"), parse_time("10:20"), 12, 3, 2),
        (None, parse_time("10:30"), parse_time("10:40"), 1, 1, 1),
    ]
    assert_rows(logs.site_error_incidents(spark, table("access_log", *lines)), expected)


def test_weekly_drift(spark, table):
    second_week_rows = (
        {"line": line, "received_at": make_timestamp(7)}
        for line in ("A B C C C", "X Z")
    )
    drift_df = affinities.weekly_stripe_drift(
        spark, table("purchase_sequences", "A B", "X Y", *second_week_rows)
    )
    assert_rows(
        drift_df,
        [
            ("A", make_timestamp(7).date(), 4, 1, 0.75),
            ("X", make_timestamp(7).date(), 1, 1, 1.0),
        ],
    )


def test_hit_rate_at_k(spark, table):
    holdout_row = {"line": "A A B A C D", "received_at": make_timestamp(7)}
    hit_rates_df = affinities.follower_hit_rate(
        spark, table("purchase_sequences", "A B B C", holdout_row)
    )
    assert_rows(
        hit_rates_df,
        [(1, 4, 1, 0.25), (5, 4, 2, 0.5), (10, 4, 2, 0.5), (20, 4, 2, 0.5)],
    )


def test_repurchases(spark, table):
    repurchases_df = affinities.item_repurchases(
        spark, table("purchase_sequences", "A B B B A A", "A C")
    )
    assert_rows(
        repurchases_df, [("A", 2, 0.5, 1.5), ("B", 1, 1.0, 0.0), ("C", 1, 0.0, None)]
    )


def test_distinctive_words_include_only_words_overrepresented_in_source(spark, table):
    rows = [
        {"source": "s", "line": "x x x y even"},
        {"source": "t", "line": "x y y y even"},
    ]
    z_score = math.log(3.5 * 4.5 / (2.5 * 1.5)) / math.sqrt(
        1 / 3.5 + 1 / 2.5 + 1 / 1.5 + 1 / 4.5
    )
    distinctive_words_df = text.distinctive_words_by_source(
        spark, table("text_lines", *rows)
    )
    assert_rows(
        distinctive_words_df, [("s", 1, "x", 3, z_score), ("t", 1, "y", 3, z_score)]
    )


def test_inverted_index_splits_postings_into_blocks(spark, table):
    index_df = text.inverted_index(spark, table("text_lines", *["w"] * 2_000, "w w"))
    full_blocks = [
        (
            "w",
            block,
            1_000,
            " ".join(f"{1_000 * block + offset}:1" for offset in range(1_000)),
        )
        for block in range(2)
    ]
    assert_rows(index_df, [*full_blocks, ("w", 2, 1, "2000:2")])


def test_invalid_purchases_are_quarantined_with_reason(spark, table, tmp_path):
    events = (
        dict(zip(("event_id", "customer_id", "item", "bought_at"), event))
        for event in EDGE_CASE_EVENTS
    )
    output_path = f"{tmp_path}/out"
    purchases.customer_sequences(spark, table("purchase_events", *events), output_path)
    assert_rows(spark.read.text(output_path), [("tab\titem A B A",), ("A",)])
    reasons = [
        "no customer",
        "no item",
        "no item",
        *["item holds a separator"] * 2,
        "no purchase time",
    ]
    quarantined_df = Store(spark, output_path).read(purchases.SKIPPED_EVENTS)
    assert_rows(quarantined_df.select("event_id", "reason"), enumerate(reasons, 1))
