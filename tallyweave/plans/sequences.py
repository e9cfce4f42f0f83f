"""Co-occurrence queries over ``purchase_sequences``: forward windows, pairs, stripes and relative frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, posexplode, spark_partition_id

from tallyweave.functions.days import utc_day
from tallyweave.functions.rendering import render_map
from tallyweave.jobs.daily_loads import ROLLING_FREQUENCIES, load_rolling_shares
from tallyweave.operators import followers, stripes, windows
from tallyweave.operators.reports import shard_by_key
from tallyweave.plans.feeds import split_into_daily_loads
from tallyweave.plans.inputs import read_sequences
from tallyweave.plans.sql_views import FOLLOWERS, ITEMS
from tallyweave.sources.store import Table, open_store
from tallyweave.sources.tables import read_table

DAILY_STRIPES = Table(
    "daily_stripes",
    "received_day date, u string, stripe map<string, bigint>",
    day_column="received_day",
)
PAIR_COUNT_SHARDS = Table(
    "pair_counts", "u string, v string, n bigint, shard int", at_top=True
)


def parse_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Explode sequences into one row per purchased item, with its line ID and position."""
    items = read_sequences(spark, tables).select(
        "line_id", posexplode("items").alias("pos", "item")
    )
    return items.withColumn("pos", col("pos").cast("bigint"))


PARSE_SEQUENCES_SQL = f"WITH {ITEMS} SELECT seq AS line_id, pos, item FROM items"


def neighbor_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each item occurrence with every item in its forward window."""
    return windows.build_neighbor_pairs(
        read_sequences(spark, tables).drop("received_at")
    )


NEIGHBOR_PAIRS_SQL = (
    f"WITH {ITEMS}, {FOLLOWERS} SELECT seq AS line_id, pos, u, v_pos, v FROM neighbors"
)


def occurrence_stripes(spark: SparkSession, tables: str) -> DataFrame:
    """Build a stripe of forward-window counts for each item occurrence except the last in its sequence."""
    stripes_df = windows.build_occurrence_stripes(
        read_sequences(spark, tables).drop("received_at")
    )
    return stripes_df.withColumn("stripe", render_map("stripe"))


OCCURRENCE_STRIPES_SQL = f"""WITH {ITEMS}, {FOLLOWERS},
counts AS (SELECT seq, pos, v, count(*) AS n FROM neighbors GROUP BY ALL)
SELECT seq AS line_id, pos, item AS u, CAST(coalesce(sum(n), 0) AS BIGINT) AS window_size,
       concat_ws(' ', '{{', string_agg(v || '=' || n, ', ' ORDER BY v), '}}') AS stripe
FROM items LEFT JOIN counts USING (seq, pos) WHERE pos < length - 1 GROUP BY ALL"""


def pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often ``v`` occurs in a forward window of ``u``."""
    return followers.pair_counts(read_sequences(spark, tables))


PAIR_COUNTS_SQL = f"WITH {ITEMS}, {FOLLOWERS} SELECT u, v, n FROM shares"


def item_marginals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's marginal count (the relative frequency denominator) and distinct follower count."""
    return followers.item_marginals(pair_counts(spark, tables))


ITEM_MARGINALS_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, count(*) AS total, count(DISTINCT v) AS n_followers FROM neighbors GROUP BY u"""


def relative_freq_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative frequency of ``v`` among items following ``u``."""
    return followers.relative_frequencies(pair_counts(spark, tables))


RELATIVE_FREQ_PAIRS_SQL = (
    f"WITH {ITEMS}, {FOLLOWERS} SELECT u, v, n, rel_freq FROM shares"
)


def relative_freq_stripes(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each item's relative frequency stripe. An empty stripe yields one row with a null follower."""
    stripes_df = stripes.with_relative_freqs(
        stripes.count_stripes(read_sequences(spark, tables))
    )
    return stripes_df.select("u", explode_outer("shares").alias("v", "rel_freq"))


RELATIVE_FREQ_STRIPES_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, v, rel_freq
FROM (SELECT DISTINCT item AS u FROM items WHERE pos < length - 1) LEFT JOIN shares USING (u)"""


def pairs_to_stripes(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate pair counts into one stripe of follower counts per item, rendered as text."""
    return stripes.pairs_to_stripes(pair_counts(spark, tables)).withColumn(
        "stripe", render_map("stripe")
    )


PAIRS_TO_STRIPES_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, '{{ ' || string_agg(v || '=' || n, ', ' ORDER BY v) || ' }}' AS stripe FROM shares GROUP BY u"""


def merge_stripes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store daily stripes and sum them into one stripe of follower counts per item."""
    sequences = read_sequences(spark, tables).withColumn(
        "received_day", utc_day("received_at")
    )
    daily_stripes = open_store(spark, output).publish(
        DAILY_STRIPES, stripes.count_stripes(sequences, ["received_day"])
    )
    merged_stripes = stripes.merge_stripes(daily_stripes).withColumnRenamed(
        "n_stripes", "n_days"
    )
    return merged_stripes.withColumn("stripe", render_map("stripe"))


MERGE_STRIPES_SQL = f"""WITH {ITEMS}, {FOLLOWERS},
days AS (SELECT item AS u, count(DISTINCT received_day) AS n_days FROM items WHERE pos < length - 1 GROUP BY u)
SELECT u, n_days, concat_ws(' ', '{{', string_agg(v || '=' || n, ', ' ORDER BY v), '}}') AS stripe
FROM days LEFT JOIN shares USING (u) GROUP BY u, n_days"""


def sharded_pair_counts(
    spark: SparkSession, tables: str, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Write pair counts as sorted files sharded by ``u`` and read them back with per-file row numbers."""
    sharded = shard_by_key(
        pair_counts(spark, tables), shards, by=["u"], order=["u", "v"]
    )
    stored = open_store(spark, output).publish(
        PAIR_COUNT_SHARDS, sharded.withColumn("shard", spark_partition_id())
    )
    return stored.withColumn("row_no", col("_metadata.row_index") + 1)


def rolling_relative_freq(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load sequences in batches of whole days and return the stored relative frequencies for the latest seven days."""
    store = open_store(spark, output)
    for batch_df in split_into_daily_loads(
        read_table(spark, tables, "purchase_sequences")
    ):
        load_rolling_shares(store, batch_df)
    return store.read(ROLLING_FREQUENCIES)


ROLLING_RELATIVE_FREQ_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, v, count(*) AS n, n / sum(n) OVER (PARTITION BY u) AS rel_freq FROM neighbors
WHERE received_day > (SELECT CAST(timezone('UTC', max(received_at)) AS DATE) - 7 FROM purchase_sequences)
GROUP BY u, v"""
