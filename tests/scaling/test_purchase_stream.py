"""Tests that a purchase batch is grouped by customer once and its deltas are summed with stored counts in one pass."""

import re

from tallyweave.operators.purchases import clean_purchases, count_customer_pairs
from tallyweave.sources.store import Store
from tallyweave.sources.tables import SCHEMAS
from tallyweave.streaming import purchases
from tests.support.compare import assert_rows, recorded_plans, collect_rows
from tests.support.tables import make_timestamp, create_df

INVALID_EVENTS = [
    (1, None, "A", make_timestamp(0)),
    (2, 1, None, make_timestamp(0)),
    (3, 1, "", make_timestamp(0)),
    (4, 1, "A B", make_timestamp(0)),
    (5, 1, "A", None),
]
EARLIER_EVENTS = [
    (6, 1, "B", make_timestamp(0, 1)),
    (6, 1, "B", make_timestamp(0, 1)),
    (6, 1, "D", make_timestamp(0, 1)),
    (7, 2, "A", make_timestamp(0, 2)),
    *INVALID_EVENTS,
]
LATER_EVENTS = [
    (8, 1, "A", make_timestamp(1, 1)),
    (9, 1, "B", make_timestamp(1, 2)),
    (10, 1, "C", make_timestamp(1, 3)),
    (11, 3, "C", make_timestamp(1, 3)),
    *INVALID_EVENTS,
]


def make_events(spark, rows):
    return create_df(
        spark, [(*row, make_timestamp(2)) for row in rows], SCHEMAS["purchase_events"]
    )


def compute_batch_pair_counts(spark, rows):
    return collect_rows(count_customer_pairs(clean_purchases(make_events(spark, rows))))


def test_customers_and_count_deltas_are_each_aggregated_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    purchases.update_customer_pair_counts(store, make_events(spark, LATER_EVENTS))
    with recorded_plans() as plans:
        purchases.update_customer_pair_counts(
            store, make_events(spark, EARLIER_EVENTS + LATER_EVENTS)
        )
    assert_rows(
        store.read(purchases.PAIR_COUNTS),
        compute_batch_pair_counts(spark, EARLIER_EVENTS + LATER_EVENTS),
    )
    partial_agg_keys = re.findall(
        r"Aggregate\(keys?=\[([^]]*)], functions=\[partial_", "".join(plans)
    )
    grouping_keys = [re.sub(r"#\d+L?", "", keys) for keys in partial_agg_keys]
    assert (grouping_keys.count("customer_id"), grouping_keys.count("u, v")) == (1, 1)


def test_skewed_customer_counts_match_batch_across_multiple_buckets(spark, tmp_path):
    skewed_events = [
        (100 + n, 9, f"i{n}", make_timestamp(1, n / 100)) for n in range(300)
    ]
    batches = [
        skewed_events + LATER_EVENTS,
        [(99, 9, "i299", make_timestamp(0)), *EARLIER_EVENTS],
        INVALID_EVENTS,
    ]
    store = Store(spark, str(tmp_path), folder_bytes=10_000)
    for batch in batches:
        purchases.update_customer_pair_counts(store, make_events(spark, batch))
    assert len(store.stored_slots(purchases.PAIR_COUNTS)) > 1
    assert_rows(
        store.read(purchases.PAIR_COUNTS),
        compute_batch_pair_counts(spark, sum(batches, [])),
    )
