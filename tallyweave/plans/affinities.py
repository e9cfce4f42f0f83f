"""Item affinity and recommendation queries over ``purchase_sequences``."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.functions.days import utc_week
from tallyweave.operators import followers, pair_scores, patterns, recommendations
from tallyweave.operators.graph import modularity, ranking
from tallyweave.operators.holdout import split_latest_days
from tallyweave.plans.inputs import read_sequences
from tallyweave.plans.sequences import pair_counts
from tallyweave.plans.sql_views import FOLLOWERS, ITEMS
from tallyweave.sources.store import Table, open_store

TOP_FOLLOWERS = Table(
    "top_followers",
    "u string, place bigint, v string, n bigint, rel_freq double",
    at_top=True,
)


def top_followers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish and return the table of the ten items most often bought after each item."""
    return open_store(spark, output).publish(
        TOP_FOLLOWERS, followers.top_followers(pair_counts(spark, tables), 10)
    )


TOP_FOLLOWERS_SQL = f"WITH {ITEMS}, {FOLLOWERS} SELECT u, place, v, n, rel_freq FROM shares WHERE place <= 10"


def next_item_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute transition probabilities: the fraction of purchases directly after ``u`` that are ``v``."""
    transitions = followers.transition_counts(read_sequences(spark, tables))
    return followers.relative_frequencies(transitions).withColumnRenamed(
        "rel_freq", "share"
    )


NEXT_ITEM_SHARES_SQL = f"""WITH {ITEMS}
SELECT x.item AS u, y.item AS v, count(*) AS n, n / sum(n) OVER (PARTITION BY u) AS share
FROM items x JOIN items y ON y.seq = x.seq AND y.pos = x.pos + 1 GROUP BY u, v"""


def item_repurchases(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's repurchase rate within a history and the mean number of purchases between repeats."""
    return followers.repurchase_stats(read_sequences(spark, tables))


ITEM_REPURCHASES_SQL = f"""WITH {ITEMS},
gaps AS (SELECT *, pos - lag(pos) OVER (PARTITION BY seq, item ORDER BY pos) - 1 AS gap FROM items)
SELECT item, count(DISTINCT seq) AS n_lines, count(DISTINCT seq) FILTER (gap IS NOT NULL) / n_lines AS repurchase_rate,
       avg(gap) AS mean_gap
FROM gaps GROUP BY item"""


def sequence_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend five new items per purchase history, from the top 20 followers of each of its items."""
    candidates = followers.top_followers(pair_counts(spark, tables), 20)
    return recommendations.recommend_for_sequences(
        read_sequences(spark, tables), candidates, 5
    )


SEQUENCE_RECOMMENDATIONS_SQL = f"""WITH {ITEMS}, {FOLLOWERS},
owned AS (SELECT DISTINCT seq AS line_id, item FROM items),
scores AS (
    SELECT line_id, v AS item, sum(rel_freq) AS score
    FROM owned JOIN shares ON u = item WHERE place <= 20 GROUP BY line_id, v)
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 9) DESC, item) AS place, item, score
FROM scores ANTI JOIN owned USING (line_id, item) QUALIFY place <= 5"""


def follower_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the next-purchase hit rate of the top 1, 5, 10 and 20 followers, holding out the latest week."""
    training, test = split_latest_days(read_sequences(spark, tables), "received_at")
    return recommendations.follower_hit_rate(training, test, (1, 5, 10, 20))


FOLLOWER_HIT_RATE_SQL = f"""WITH {ITEMS}, {FOLLOWERS},
cutoff AS (SELECT CAST(timezone('UTC', max(received_at)) AS DATE) - 7 FROM purchase_sequences),
ranked AS (
    SELECT u, v, row_number() OVER (PARTITION BY u ORDER BY count(*) DESC, v) AS place
    FROM neighbors WHERE received_day <= (FROM cutoff) GROUP BY u, v),
cases AS (
    SELECT place FROM items x JOIN items y ON y.seq = x.seq AND y.pos = x.pos + 1 AND y.item <> x.item
    LEFT JOIN ranked ON u = x.item AND v = y.item WHERE x.received_day > (FROM cutoff)),
counted AS (
    SELECT k, (SELECT count(*) FROM cases) AS n_cases, (SELECT count(*) FROM cases WHERE place <= k) AS n_hits
    FROM (VALUES (1), (5), (10), (20)) lengths(k))
SELECT *, n_hits / nullif(n_cases, 0) AS hit_rate FROM counted"""


def pair_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lift and reverse pair count for pairs that occur at least five times."""
    return pair_scores.compute_pair_lift(pair_counts(spark, tables), 5)


PAIR_LIFT_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT s.u, s.v, s.n,
       s.n * sum(s.n) OVER () / (sum(s.n) OVER (PARTITION BY s.u) * sum(s.n) OVER (PARTITION BY s.v)) AS lift,
       coalesce(r.n, 0) AS reverse_n
FROM shares s LEFT JOIN shares r ON r.u = s.v AND r.v = s.u QUALIFY s.n >= 5"""


def weekly_stripe_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the week-over-week drift of each item's follower distribution as total variation distance (0 to 1)."""
    weekly = read_sequences(spark, tables).withColumn(
        "week_start", utc_week("received_at")
    )
    return pair_scores.compute_weekly_drift(
        followers.pair_counts(weekly, ["week_start"])
    )


WEEKLY_STRIPE_DRIFT_SQL = f"""WITH {ITEMS}, {FOLLOWERS},
weekly AS (
    SELECT u, v, CAST(date_trunc('week', received_day) AS DATE) AS week_start, count(*) AS n
    FROM neighbors GROUP BY ALL),
compared AS (
    SELECT u, week_start, coalesce(n, 0) AS n, coalesce(previous_n, 0) AS previous_n,
           CAST(sum(n) OVER item_week AS BIGINT) AS total,
           CAST(sum(previous_n) OVER item_week AS BIGINT) AS previous_total
    FROM weekly FULL JOIN (SELECT u, v, week_start + 7 AS week_start, n AS previous_n FROM weekly)
        USING (u, v, week_start)
    WINDOW item_week AS (PARTITION BY u, week_start))
SELECT u, week_start, total, previous_total, sum(abs(n / total - previous_n / previous_total)) / 2 AS drift
FROM compared WHERE total > 0 AND previous_total > 0 GROUP BY ALL"""


def frequent_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Mine itemsets of two to four items with a minimum support of five lines and 0.1% of all lines."""
    return patterns.mine_frequent_itemsets(read_sequences(spark, tables), 4)


FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {ITEMS},
all_lines AS (SELECT count(DISTINCT seq) FROM items),
baskets AS (SELECT DISTINCT seq, item FROM items),
matches(seq, item, itemset, n_items) AS (
    SELECT seq, item, item, 1 FROM baskets
    UNION ALL
    SELECT seq, b.item, m.itemset || ' ' || b.item AS longer, n_items + 1
    FROM matches m JOIN baskets b USING (seq) WHERE b.item > m.item AND n_items < 4
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM all_lines) / 1000))
SELECT itemset, n_items, count(*) AS n_lines, n_lines / (FROM all_lines) AS support
FROM matches WHERE n_items > 1 GROUP BY itemset, n_items"""


def frequent_subsequences(spark: SparkSession, tables: str) -> DataFrame:
    """Mine sequential patterns of two or three items with a minimum support of five lines and 0.1% of all lines."""
    return patterns.mine_frequent_subsequences(read_sequences(spark, tables), 3)


FREQUENT_SUBSEQUENCES_SQL = f"""WITH RECURSIVE {ITEMS},
all_lines AS (SELECT count(DISTINCT seq) FROM items),
matches(seq, pos, pattern, n_items) AS (
    SELECT seq, min(pos), item, 1 FROM items GROUP BY seq, item
    UNION ALL
    SELECT seq, min(i.pos), m.pattern || ' ' || i.item AS longer, n_items + 1
    FROM matches m JOIN items i USING (seq) WHERE i.pos > m.pos AND n_items < 3 GROUP BY seq, longer, n_items
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM all_lines) / 1000))
SELECT pattern, n_items, count(*) AS n_lines, n_lines / (FROM all_lines) AS support
FROM matches WHERE n_items > 1 GROUP BY pattern, n_items"""


def item_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each item's PageRank on the follower graph weighted by relative frequency, to within 0.1%."""
    return ranking.compute_item_pagerank(read_sequences(spark, tables))


def item_families(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of items that are bought after one another, using only the follower counts."""
    return modularity.detect_item_communities(pair_counts(spark, tables))
