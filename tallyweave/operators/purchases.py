"""Build ordered purchase histories from purchase events and order tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from tallyweave.operators.histories import count_history_pairs
from tallyweave.operators.ordering import CHUNK_SIZE, concat_in_order
from tallyweave.sources.scratch import materialize

PURCHASE_COLUMNS = ("customer_id", "bought_at", "event_id", "item")
# Items in the same checkout share a timestamp, so ordering a history requires tiebreakers.
PURCHASE_ORDER = ("bought_at", "event_id", "item")


def clean_purchases(events: DataFrame) -> DataFrame:
    """Filter out invalid purchases and deduplicate redelivered events."""
    return (
        events.filter(_rejection_reason().isNull()).select(*PURCHASE_COLUMNS).distinct()
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the rows that ``clean_purchases`` rejects, with a ``reason`` column."""
    return events.withColumn("reason", _rejection_reason()).filter("reason is not null")


def build_customer_sequences(
    purchases: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``(customer_id, n_items, first_bought_at, last_bought_at, line)``, with each history as one line."""
    purchases = materialize(purchases)
    lines = concat_in_order(
        purchases,
        "item",
        keys=["customer_id"],
        order=PURCHASE_ORDER,
        chunk_size=chunk_size,
    )
    customer_stats = purchases.groupBy("customer_id").agg(
        count("*").alias("n_items"),
        F.min("bought_at").alias("first_bought_at"),
        F.max("bought_at").alias("last_bought_at"),
    )
    return customer_stats.join(lines, "customer_id")


def count_customer_pairs(
    purchases: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return pair counts ``(u, v, n)`` across all customer histories."""
    return count_history_pairs(
        purchases, history=["customer_id"], order=PURCHASE_ORDER, chunk_size=chunk_size
    )


def count_brand_pairs(
    orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Return pair counts ``(u, v, n)`` for the brands each customer ordered, with one purchase per line item."""
    branded_items = lineitem.join(
        part.filter("p_brand is not null"), expr("l_partkey = p_partkey")
    )
    purchases = branded_items.join(
        orders.filter("o_custkey is not null"), expr("l_orderkey = o_orderkey")
    )
    sort_cols = ["o_orderdate", "o_orderkey", "l_linenumber", "l_partkey"]
    return count_history_pairs(
        purchases, history=["o_custkey"], order=sort_cols, item="p_brand"
    )


def build_copurchase_edges(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Return edges ``(a, b)``, with ``a < b``, between parts of the same type in the same order.

    Parts are identified by their keys cast to strings. Sorted by that string, the parts of each order and
    type form a history in which ``b`` follows ``a``.
    """
    typed_items = lineitem.join(
        part.filter("p_type is not null"), expr("l_partkey = p_partkey")
    )
    purchases = typed_items.selectExpr(
        "l_orderkey", "p_type", "string(p_partkey) as item"
    )
    edges = count_history_pairs(
        purchases, history=["l_orderkey", "p_type"], order=["item"]
    )
    return edges.selectExpr("u as a", "v as b")


def _rejection_reason() -> Column:
    return (
        when(isnull("customer_id"), "no customer")
        .when(isnull("bought_at"), "no purchase time")
        .when(expr("item is null or item = ''"), "no item")
        .when(col("item").rlike(r"[ \n\r]"), "item holds a separator")
    )
