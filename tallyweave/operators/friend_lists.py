"""Transformations for exported friend lists, where each line holds a person followed by the friends they list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    posexplode_outer,
    size,
    sort_array,
    trim,
)

from tallyweave.functions.pairs import ordered_pair
from tallyweave.functions.text import fields
from tallyweave.operators.grouping import top_k_per_group
from tallyweave.operators.ordering import with_row_number
from tallyweave.sources.scratch import materialize


def parse_adjacency(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Replace the line column with ``(person, friends)``, skipping blank lines. Other columns pass through."""
    tokenized = lines.filter(trim(line) != "").withColumn("names", fields(line))
    parsed_cols = {
        "person": get("names", 0),
        "friends": F.slice("names", 2, size("names")),
    }
    return tokenized.withColumns(parsed_cols).drop(line, "names")


def friend_edges(lists: DataFrame) -> DataFrame:
    """Explode ``friends`` into one ``(pos, a, b, list_size)`` row per entry. Other columns pass through."""
    keep_cols = [column for column in lists.columns if column != "friends"]
    with_size = lists.withColumn("list_size", size("friends").cast("bigint"))
    entries = with_size.select(
        *keep_cols, "list_size", posexplode_outer("friends").alias("pos", "friend")
    )
    valid_entries = entries.filter("friend is not null")
    return valid_entries.select(
        *keep_cols,
        col("pos").cast("bigint"),
        *ordered_pair("person", "friend"),
        "list_size",
    )


def deduplicate_friends(lists: DataFrame) -> DataFrame:
    """Deduplicate and sort each friend list."""
    return lists.withColumn("friends", sort_array(array_distinct("friends")))


def latest_lists(lists: DataFrame) -> DataFrame:
    """Return each person's latest list by ``received_at``, breaking ties by highest ``line_id``."""
    return top_k_per_group(
        lists, ["person"], [desc("received_at"), desc("line_id")], 1
    ).drop("place")


def list_versions(lists: DataFrame) -> DataFrame:
    """Deduplicate lists on ``(person, received_at)``, keeping the row with the highest ``line_id``."""
    return top_k_per_group(lists, ["person", "received_at"], [desc("line_id")], 1).drop(
        "place"
    )


def listing_periods(versions: DataFrame) -> DataFrame:
    """Return ``(person, friend, valid_from, valid_to)`` for each run of consecutive versions that list the friend.

    ``valid_to`` is the ``received_at`` of the first version without the friend, or null if still listed. Additions and
    removals alternate, so each pair of changes forms a period. No stage requires all of a person's rows in one task.
    """
    numbered = with_row_number(
        versions, keys=["person"], order=["received_at"], name="version_no"
    )
    previous = numbered.selectExpr(
        "person", "version_no + 1 as version_no", "friends as before"
    )
    with_previous = numbered.join(previous, ["person", "version_no"], "left")
    diff_sql = "nvl2(before, concat(array_except(friends, before), array_except(before, friends)), friends)"
    changes = with_previous.selectExpr(
        "person", f"explode(array_distinct({diff_sql})) as friend", "received_at"
    )
    changes = with_row_number(
        materialize(changes),
        keys=["person", "friend"],
        order=["received_at"],
        name="change_no",
    )
    periods = changes.groupBy(
        "person", "friend", expr("(change_no + 1) div 2 as period_no")
    ).agg(
        F.min("received_at").alias("valid_from"),
        expr("max(received_at) filter (where change_no % 2 = 0) as valid_to"),
    )
    return periods.drop("period_no")


def audit_lists(lists: DataFrame) -> DataFrame:
    """Return per-person data quality metrics for missing, duplicate, unreciprocated and self-referencing entries."""
    list_stats = lists.groupBy("person").agg(
        count("*").alias("n_lines"),
        expr("sum(size(friends) - size(array_distinct(friends))) as n_repeats"),
        expr("bool_or(array_contains(friends, person)) as lists_self"),
    )
    entries = lists.selectExpr(
        "person", "explode(array_remove(friends, person)) as friend"
    )
    bidirectional = entries.selectExpr(
        "stack(2, person, friend, true, friend, person, false) as (person, other, own)"
    )
    edge_stats = (
        bidirectional.groupBy("person", "other")
        .agg(expr("bool_or(own) as lists"), expr("bool_or(not own) as listed_by"))
        .groupBy("person")
        .agg(
            count_if("lists").alias("n_listed"),
            count_if("listed_by").alias("n_listed_by"),
            expr("count_if(lists and not listed_by) as n_one_sided"),
        )
    )
    audit = list_stats.join(edge_stats, "person", "full").fillna(0).fillna(False)
    return audit.select(
        "person",
        "n_lines",
        "n_listed",
        "n_listed_by",
        "n_one_sided",
        "n_repeats",
        "lists_self",
    )
