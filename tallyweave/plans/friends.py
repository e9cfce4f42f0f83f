"""Queries over the raw ``friend_lists`` export, including unreciprocated and duplicate entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyweave.jobs import friend_loads
from tallyweave.operators import friend_lists, intersections
from tallyweave.operators.holdout import split_latest_days
from tallyweave.plans.feeds import split_into_daily_loads
from tallyweave.plans.inputs import read_lists
from tallyweave.plans.sql_views import LISTS, MUTUAL
from tallyweave.sources.store import open_store
from tallyweave.sources.tables import read_table


def parse_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each line into a person and a space-separated list of friends, preserving their order."""
    return read_lists(spark, tables).selectExpr(
        "line_id", "person", "array_join(friends, ' ') as friends"
    )


PARSE_ADJACENCY_SQL = f"""WITH {LISTS}
SELECT line_id, person, coalesce(array_to_string(friends, ' '), '') AS friends FROM lists"""


def friend_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Explode friend lists into one edge per entry, as an ordered pair of names."""
    edges = friend_lists.friend_edges(read_lists(spark, tables))
    return edges.select("line_id", "pos", "person", "a", "b", "list_size")


FRIEND_EDGES_SQL = (
    f"WITH {LISTS} SELECT line_id, pos, person, a, b, list_size FROM entries"
)


def mutual_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Find each listed pair's mutual friends by intersecting all friend lists that produce the pair."""
    return intersections.mutual_friends(read_lists(spark, tables)).withColumn(
        "mutual", array_join("mutual", " ")
    )


MUTUAL_FRIENDS_SQL = f"""WITH {MUTUAL}
SELECT a, b, n_lines, coalesce(array_to_string(names, ' '), '') AS mutual FROM mutual"""


def friend_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each person for missing, duplicate, unreciprocated and self-loop entries that distort mutual friends."""
    return friend_lists.audit_lists(read_lists(spark, tables))


FRIEND_LIST_AUDIT_SQL = f"""WITH {LISTS},
listed AS (SELECT DISTINCT person, friend FROM entries WHERE person <> friend),
one_sided AS (SELECT person, friend FROM listed EXCEPT SELECT friend, person FROM listed)
SELECT name AS person,
       (SELECT count(*) FROM lists l WHERE l.person = name) AS n_lines,
       (SELECT count(*) FROM listed l WHERE l.person = name) AS n_listed,
       (SELECT count(*) FROM listed l WHERE l.friend = name) AS n_listed_by,
       (SELECT count(*) FROM one_sided o WHERE o.person = name) AS n_one_sided,
       (SELECT count(*) - count(DISTINCT (line_id, friend)) FROM entries e WHERE e.person = name) AS n_repeats,
       EXISTS (FROM entries e WHERE e.person = name AND e.friend = name) AS lists_self
FROM (SELECT person AS name FROM lists UNION SELECT friend FROM entries)"""


def friend_lists_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each person's latest friend list in incremental loads and return the stored table."""
    store = open_store(spark, output)
    for batch_df in split_into_daily_loads(read_table(spark, tables, "friend_lists")):
        friend_loads.load_friend_lists(store, batch_df)
    return store.read(friend_loads.CURRENT_LISTS).selectExpr(
        "person",
        "line_id",
        "received_at",
        "bigint(size(friends)) as n_friends",
        "array_join(friends, ' ') as friends",
    )


FRIEND_LISTS_UPSERT_SQL = f"""WITH {LISTS}
SELECT person, line_id, timezone('UTC', received_at) AS received_at, len(list_distinct(friends)) AS n_friends,
       coalesce(array_to_string(list_sort(list_distinct(friends)), ' '), '') AS friends
FROM lists QUALIFY row_number() OVER (PARTITION BY person ORDER BY received_at DESC, line_id DESC) = 1"""


def friend_list_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table of friend list entries, loading the oldest batch last as late-arriving data."""
    store = open_store(spark, output)
    batches = split_into_daily_loads(read_table(spark, tables, "friend_lists"))
    for batch_df in batches[1:] + batches[:1]:
        friend_loads.load_list_history(store, batch_df)
    return store.read(friend_loads.LISTING_PERIODS)


FRIEND_LIST_HISTORY_SQL = f"""WITH {LISTS},
versions AS (
    SELECT person, friends, timezone('UTC', received_at) AS since, row_number() OVER in_order AS version_no,
           timezone('UTC', lead(received_at) OVER in_order) AS until
    FROM (FROM lists QUALIFY row_number() OVER (PARTITION BY person, received_at ORDER BY line_id DESC) = 1)
    WINDOW in_order AS (PARTITION BY person ORDER BY received_at)),
runs AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY person, friend ORDER BY version_no) AS run
    FROM (SELECT *, unnest(list_distinct(friends)) AS friend FROM versions))
SELECT person, friend, min(since) AS valid_from, last(until ORDER BY version_no) AS valid_to
FROM runs GROUP BY person, friend, run"""


def mutual_friends_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh stored mutual friends with the latest day's lists and return the added, removed and changed pairs."""
    store = open_store(spark, output)
    for batch_df in split_latest_days(
        read_table(spark, tables, "friend_lists"), "received_at", days=1
    ):
        friend_loads.refresh_mutual_friends(store, batch_df)
    string_cols = {
        column: array_join(column, " ") for column in ("old_mutual", "new_mutual")
    }
    return store.read(friend_loads.LATEST_CHANGES).withColumns(string_cols)


MUTUAL_FRIENDS_REFRESH_SQL = f"""WITH {LISTS},
last_day AS (SELECT date_trunc('day', timezone('UTC', max(received_at))) FROM friend_lists),
states AS (
    SELECT state, line_id FROM (
        SELECT 'new' AS state, * FROM lists
        UNION ALL SELECT 'old', * FROM lists WHERE timezone('UTC', received_at) < (FROM last_day))
    QUALIFY row_number() OVER (PARTITION BY state, person ORDER BY received_at DESC, line_id DESC) = 1),
namings AS (SELECT DISTINCT state, a, b, line_id FROM states JOIN entries USING (line_id)),
votes AS (
    SELECT state, n.a, n.b, friend, count(DISTINCT line_id) AS n_lines
    FROM namings n JOIN entries USING (line_id) GROUP BY ALL),
sets AS (
    SELECT state, a, b, coalesce(string_agg(friend, ' ' ORDER BY friend), '') AS mutual
    FROM (SELECT state, a, b, count(*) AS n_lines FROM namings GROUP BY ALL)
    LEFT JOIN votes USING (state, a, b, n_lines) GROUP BY ALL),
compared AS (
    SELECT a, b, max(mutual) FILTER (state = 'old') AS old_mutual, max(mutual) FILTER (state = 'new') AS new_mutual
    FROM sets GROUP BY a, b)
SELECT a, b, CASE WHEN old_mutual IS NULL THEN 'added' WHEN new_mutual IS NULL THEN 'removed'
                  ELSE 'changed' END AS change_type, old_mutual, new_mutual
FROM compared WHERE old_mutual IS DISTINCT FROM new_mutual"""
