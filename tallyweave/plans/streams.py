"""Streaming queries. Each replays a full input table and returns the stored result after the last micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyweave.plans.feeds import replay_table_as_stream
from tallyweave.plans.friends import MUTUAL_FRIENDS_SQL
from tallyweave.plans.logs import HOST_SESSIONS_SQL
from tallyweave.plans.sequences import RELATIVE_FREQ_PAIRS_SQL
from tallyweave.plans.sql_views import FOLLOWERS, LOG, PURCHASED_ITEMS, WORDS
from tallyweave.streaming import friends, logs, purchases, words


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a running count and last-seen timestamp for each word."""
    return replay_table_as_stream(spark, tables, words.WORD_COUNT)


STREAM_WORD_COUNT_SQL = f"""WITH {WORDS}
SELECT word, count(*) AS n, timezone('UTC', max(received_at)) AS last_seen_at FROM words GROUP BY word"""


def stream_trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top ten words by day-over-day growth, among those with at least three occurrences."""
    return replay_table_as_stream(spark, tables, words.TRENDING_WORDS)


STREAM_TRENDING_WORDS_SQL = f"""WITH {WORDS},
daily AS (SELECT received_day, word, count(*) AS n FROM words GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(p.n, 0) AS previous_n, d.n / (previous_n + 1) AS growth
    FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.received_day = d.received_day - 1 WHERE d.n >= 3)
SELECT received_day, row_number() OVER (PARTITION BY received_day ORDER BY growth DESC, n DESC, word) AS place,
       word, n, previous_n, growth
FROM compared QUALIFY place <= 10"""


def stream_host_mean_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the running mean response size per host, deduplicating redelivered lines."""
    return replay_table_as_stream(spark, tables, logs.HOST_MEAN_BYTES)


STREAM_HOST_MEAN_BYTES_SQL = f"""WITH {LOG}
SELECT host, CAST(sum(bytes) AS BIGINT) AS total, count(*) AS n, total / n AS avg_bytes
FROM (SELECT DISTINCT line_id, host, bytes FROM responses) GROUP BY host"""


def stream_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate requests and mean response size by site and hour, counting lines over two hours late separately."""
    return replay_table_as_stream(spark, tables, logs.HOURLY_TRAFFIC)


STREAM_HOURLY_TRAFFIC_SQL = f"""WITH {LOG},
judged AS (
    SELECT *, timezone('UTC', received_at) > requested_at + INTERVAL 2 HOURS AS late
    FROM timed_once WHERE bytes IS NOT NULL)
SELECT site, date_trunc('hour', requested_at) AS hour_start, count(*) FILTER (NOT late) AS n,
       count(*) FILTER (late) AS n_late, sum(bytes) FILTER (NOT late) / n AS avg_bytes
FROM judged GROUP BY site, hour_start"""


def stream_host_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Find ten-minute windows, sliding every five minutes, in which a host sent at least ten requests."""
    return replay_table_as_stream(spark, tables, logs.HOST_BURSTS)


STREAM_HOST_BURSTS_SQL = f"""WITH {LOG},
slots AS (SELECT host, time_bucket(INTERVAL 5 MINUTES, requested_at) AS slot FROM timed_once)
SELECT host, window_start, count(*) AS n
FROM (SELECT host, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start FROM slots)
GROUP BY host, window_start HAVING n >= 10"""


def stream_host_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally sessionize requests by host. Late data can extend a session or merge two."""
    return replay_table_as_stream(spark, tables, logs.HOST_SESSIONS, in_order=True)


STREAM_HOST_SESSIONS_SQL = HOST_SESSIONS_SQL


def stream_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Update pair counts and relative frequencies as purchase sequences arrive."""
    return replay_table_as_stream(spark, tables, purchases.RELATIVE_FREQ)


STREAM_RELATIVE_FREQ_SQL = RELATIVE_FREQ_PAIRS_SQL


def stream_customer_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Update pair counts over full customer histories as individual purchase events arrive."""
    return replay_table_as_stream(spark, tables, purchases.CUSTOMER_PAIR_COUNTS)


STREAM_CUSTOMER_PAIR_COUNTS_SQL = (
    f"WITH {PURCHASED_ITEMS}, {FOLLOWERS} SELECT u, v, n FROM shares"
)


def stream_mutual_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Update the mutual friends of every listed pair as friend lists arrive."""
    pairs_df = replay_table_as_stream(spark, tables, friends.MUTUAL_FRIENDS)
    return pairs_df.withColumn("mutual", array_join("mutual", " "))


STREAM_MUTUAL_FRIENDS_SQL = MUTUAL_FRIENDS_SQL
