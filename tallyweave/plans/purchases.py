"""Queries over individual purchases: ``purchase_events``, and ``orders`` joined with ``lineitem`` and ``part``."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import purchases
from tallyweave.operators.followers import relative_frequencies
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.graph.triangles import find_common_neighbours
from tallyweave.plans.sql_views import FOLLOWERS, PURCHASED_ITEMS
from tallyweave.sources.store import Table, open_store
from tallyweave.sources.tables import SCHEMAS, read_table
from tallyweave.sources.text_files import LINE_SCHEMA

CUSTOMER_SEQUENCES = Table(
    "customer_sequences",
    "customer_id bigint, n_items bigint, first_bought_at timestamp, last_bought_at timestamp, line string",
)
SEQUENCE_LINES = Table("sequence_lines", LINE_SCHEMA, file_format="text", at_top=True)
SKIPPED_EVENTS = Table("skipped_events", SCHEMAS["purchase_events"] + ", reason string")


def customer_sequences(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build one ordered purchase sequence per customer, also written as text files for the report jobs.

    Events without a customer ID, a timestamp or a valid item go to a quarantine table.
    """
    events = read_table(spark, tables, "purchase_events")
    store = open_store(spark, output)
    store.replace(SKIPPED_EVENTS, purchases.get_rejected_events(events))
    sequences = store.replace(
        CUSTOMER_SEQUENCES,
        purchases.build_customer_sequences(purchases.clean_purchases(events)),
    )
    store.publish(SEQUENCE_LINES, sequences)
    return sequences


CUSTOMER_SEQUENCES_SQL = f"""WITH {PURCHASED_ITEMS}
SELECT seq AS customer_id, count(*) AS n_items, timezone('UTC', min(bought_at)) AS first_bought_at,
       timezone('UTC', max(bought_at)) AS last_bought_at, string_agg(item, ' ' ORDER BY pos) AS line
FROM items GROUP BY seq"""


def customer_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative frequency of ``v`` among items purchased after ``u``, directly from purchase events."""
    valid_purchases = purchases.clean_purchases(
        read_table(spark, tables, "purchase_events")
    )
    return relative_frequencies(purchases.count_customer_pairs(valid_purchases))


CUSTOMER_RELATIVE_FREQ_SQL = (
    f"WITH {PURCHASED_ITEMS}, {FOLLOWERS} SELECT u, v, n, rel_freq FROM shares"
)


def brand_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative frequency of brand ``v`` among brands that customers order after brand ``u``."""
    orders, lineitem, part = (
        read_table(spark, tables, name) for name in ("orders", "lineitem", "part")
    )
    return relative_frequencies(purchases.count_brand_pairs(orders, lineitem, part))


BRAND_RELATIVE_FREQ_SQL = f"""WITH
items AS (
    SELECT o_custkey AS seq, p_brand AS item, row_number() OVER (PARTITION BY o_custkey
               ORDER BY o_orderdate NULLS FIRST, o_orderkey, l_linenumber NULLS FIRST, l_partkey) AS pos
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_custkey IS NOT NULL AND p_brand IS NOT NULL), {FOLLOWERS}
SELECT u, v, n, rel_freq FROM shares"""


def copurchase_mutual_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Find the common neighbors of each edge in the co-purchase graph, which links same-type parts in an order."""
    edges = purchases.build_copurchase_edges(
        read_table(spark, tables, "lineitem"), read_table(spark, tables, "part")
    )
    mutual_parts = find_common_neighbours(FriendGraph.from_pairs(edges))
    return mutual_parts.selectExpr(
        "a",
        "b",
        "bigint(size(mutual)) as n_mutual",
        "array_join(mutual, ',') as mutual",
    )


COPURCHASE_MUTUAL_PARTS_SQL = """WITH
bought AS (
    SELECT DISTINCT l_orderkey, p_type, CAST(p_partkey AS VARCHAR) AS name
    FROM lineitem JOIN part ON p_partkey = l_partkey),
links AS (
    SELECT DISTINCT x.name AS a, y.name AS b
    FROM bought x JOIN bought y USING (l_orderkey, p_type) WHERE x.name <> y.name),
shared AS (SELECT x.a, y.a AS b, x.b AS name FROM links x JOIN links y ON y.b = x.b)
SELECT a, b, count(name) AS n_mutual, coalesce(string_agg(name, ',' ORDER BY name), '') AS mutual
FROM links LEFT JOIN shared USING (a, b) WHERE a < b GROUP BY a, b"""
