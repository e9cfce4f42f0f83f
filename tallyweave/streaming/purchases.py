"""Compute item pair counts and relative frequencies from streams of purchase sequences or purchase events."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tallyweave.functions.days import utc_day
from tallyweave.operators.followers import (
    pair_counts,
    parse_sequences,
    relative_frequencies,
)
from tallyweave.operators.grouping import ROWS_PER_SALT, join_skewed_lookup, sum_by
from tallyweave.operators.histories import pairs_in_ranges
from tallyweave.operators.purchases import (
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    clean_purchases,
)
from tallyweave.sources.scratch import materialize, materialize_with_metrics
from tallyweave.sources.store import Store, Table
from tallyweave.streaming.runner import StreamJob


def _get_first_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id", "item").agg(
        F.min("position").alias("position")
    )


PAIR_COUNTS = Table(
    "pair_counts",
    "u string, v string, n bigint",
    bucket_by=("v",),
    combine=partial(sum_by, keys=["u", "v"]),
)
PAIR_SHARES = Table(
    "pair_shares",
    "u string, v string, n bigint, rel_freq double",
    bucket_by=("u",),
    combine=lambda df: relative_frequencies(sum_by(df, ["u", "v"])),
)
PURCHASES = Table(
    "purchases",
    "customer_id bigint, bought_at timestamp, event_id bigint, item string, bought_day date",
    day_column="bought_day",
)
FIRST_PURCHASES = Table(
    "first_purchases",
    "customer_id bigint, item string, position struct<bought_at: timestamp, event_id: bigint, item: string>",
    bucket_by=("customer_id",),
    combine=_get_first_purchases,
)


def update_pair_shares(store: Store, lines: DataFrame) -> None:
    """Update each item pair's count and its relative frequency among pairs with the same first item."""
    counts = pair_counts(parse_sequences(lines))
    store.merge(PAIR_SHARES, counts.selectExpr("*", "double(null) as rel_freq"))


def update_customer_pair_counts(store: Store, events: DataFrame) -> None:
    """Incrementally update pair counts over full customer histories, handling late and duplicate purchases.

    An item is paired with every purchase after its own first purchase, so counts only increase, in two ways. A new
    purchase is paired with every item first bought before it. If a late event moves an item's first purchase earlier,
    the item is also paired with the stored purchases between the two positions. Histories are never recomputed.
    """
    incoming = clean_purchases(events).withColumn("bought_day", utc_day("bought_at"))
    days = store.slots_of(PURCHASES, incoming)
    new_purchases = _with_position(
        materialize(
            incoming.join(
                store.read(PURCHASES, days), list(PURCHASE_COLUMNS), "left_anti"
            )
        )
    )

    stored = store.read(FIRST_PURCHASES, store.slots_of(FIRST_PURCHASES, new_purchases))
    stored = join_skewed_lookup(
        stored,
        new_purchases.select("customer_id").distinct(),
        ["customer_id"],
        "left_semi",
    )
    combined = stored.withColumn("former", col("position")).unionByName(
        new_purchases, allowMissingColumns=True
    )
    position_changed = expr("not position <=> former")
    first_purchases, metrics = materialize_with_metrics(
        combined.groupBy("customer_id", "item").agg(
            F.min("position").alias("position"), F.min("former").alias("former")
        ),
        since=F.min(when(position_changed, utc_day("position.bought_at"))).cast(
            "string"
        ),
    )
    earliest_changes, skewed_customers = _summarize_customers(
        first_purchases, position_changed
    )

    open_ranges = first_purchases.selectExpr(
        "customer_id", "item", "position as after", "null as before"
    )
    skewed_item_counts = skewed_customers.withColumnRenamed("n_items", "n")
    increments = pairs_in_ranges(
        open_ranges, new_purchases, history=["customer_id"], crowded=skewed_item_counts
    )
    follower_items = new_purchases.select("item")
    if backfill_days := [
        day
        for day in store.stored_slots(PURCHASES)
        if metrics["since"] and day >= metrics["since"]
    ]:
        gaps = first_purchases.filter(position_changed).selectExpr(
            "customer_id", "item", "position as after", "former as before"
        )
        later_purchases = join_skewed_lookup(
            _with_position(store.read(PURCHASES, backfill_days)),
            earliest_changes,
            ["customer_id"],
        )
        later_purchases = materialize(later_purchases.filter("position > earliest"))
        skewed_gap_counts = skewed_customers.withColumnRenamed("n_moved", "n")
        increments = increments.union(
            pairs_in_ranges(
                gaps,
                later_purchases,
                history=["customer_id"],
                crowded=skewed_gap_counts,
            )
        )
        follower_items = follower_items.union(later_purchases.select("item"))

    # Derive the buckets from the follower items so the increments are aggregated only once, with the stored counts.
    store.merge(
        PAIR_COUNTS, increments, store.slots_of(PAIR_COUNTS, follower_items.toDF("v"))
    )
    store.merge(FIRST_PURCHASES, first_purchases.filter(position_changed))
    store.merge(PURCHASES, new_purchases, days)


def _summarize_customers(
    first_purchases: DataFrame, position_changed: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute per-customer statistics for the batch's joins in a single pass over the first purchases.

    Returns ``(customer_id, earliest)`` with the earliest new or changed first purchase, and ``(customer_id, n_items,
    n_moved)`` for skewed customers with too many items for one task.
    """
    customers = first_purchases.groupBy("customer_id").agg(
        count("*").alias("n_items"),
        count_if(position_changed).alias("n_moved"),
        F.min(when(position_changed, col("position"))).alias("earliest"),
    )
    is_skewed = col("n_items") >= ROWS_PER_SALT
    has_changes = col("n_moved") > 0
    customers, metrics = materialize_with_metrics(
        customers.filter(is_skewed | has_changes), crowded=count_if(is_skewed)
    )
    skewed_customers = customers.filter(is_skewed).drop("earliest")
    skewed_customers = (
        materialize(skewed_customers)
        if metrics["crowded"]
        else skewed_customers.limit(0)
    )
    return (
        customers.filter(has_changes).select("customer_id", "earliest"),
        skewed_customers,
    )


def _with_position(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("position", struct(*PURCHASE_ORDER))


RELATIVE_FREQ = StreamJob(
    "purchase_sequences", update_pair_shares, lambda store: store.read(PAIR_SHARES)
)
CUSTOMER_PAIR_COUNTS = StreamJob(
    "purchase_events",
    update_customer_pair_counts,
    lambda store: store.read(PAIR_COUNTS),
)
