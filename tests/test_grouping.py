"""Test that the skew-handling operators return exact results and distribute work across partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from tallyweave.operators.grouping import (
    join_skewed_lookup,
    salted_join,
    top_k_per_group,
    with_group_total,
)
from tallyweave.operators.ordering import (
    collect_in_order,
    concat_in_order,
    with_row_number,
    with_running_totals,
)
from tests.support.compare import assert_rows, get_executed_plan, collect_rows, settings
from tests.support.tables import create_df

# Make Spark plan a few thousand rows the way it would plan many gigabytes under the default configuration.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) as key", "id as n"
    )


@pytest.fixture(scope="module")
def groups():
    values = random.Random(1).sample(range(-500, 500), 120)
    return {
        "hot": values[:100],
        "warm": values[100:107],
        "cool": values[107:115],
        "cold": values[115:116],
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    rows = [
        (key, value, f"v{value}") for key, values in groups.items() for value in values
    ]
    return create_df(spark, rows, "key string, value int, text string")


def test_lookup_matches_null_keys(spark):
    df = create_df(spark, [(None, 1), ("", 2), ("a", 3)], "key string, n int")
    lookup_df = create_df(
        spark, [(None, "none"), ("", "empty")], "key string, label string"
    )
    assert_rows(
        join_skewed_lookup(df, lookup_df, ["key"], "left"),
        [(None, 1, "none"), ("", 2, "empty"), ("a", 3, None)],
    )


def test_group_total_uses_skew_join_for_hot_key(spark, skewed):
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(with_group_total(skewed, ["key"]))


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["key"], [desc("n")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_k)
    assert_rows(top_k.filter("key = 'hot'"), [("hot", 29_997, 1), ("hot", 29_994, 2)])


def test_salted_join_matches_inner_join_and_distributes_hot_key(spark, skewed):
    tags = create_df(
        spark,
        [("hot", "x"), ("hot", "y"), ("1", "x"), ("absent", "x")],
        "key string, tag string",
    )
    joined = salted_join(skewed, tags, ["key"], salt_by=["n"])
    assert_rows(joined, collect_rows(skewed.join(tags, "key")))
    rows_per_partition = Counter(
        collect_rows(joined.filter("key = 'hot'").select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_running_totals(grouped_rows, groups):
    block = floor(col("value") / 50)
    totals = with_running_totals(
        grouped_rows,
        {"total": col("value")},
        keys=["key"],
        block=block,
        order=["value"],
    )
    sorted_groups = {key: sorted(values) for key, values in groups.items()}
    expected = [
        (key, *pair)
        for key, values in sorted_groups.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows(totals.select("key", "value", "total"), expected)


def test_with_row_number(grouped_rows, groups):
    numbered = with_row_number(
        grouped_rows, keys=["key"], order=[desc("value")], name="row_no"
    )
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_rows(numbered.select("key", "row_no", "value"), expected)


def test_groups_spanning_multiple_range_partitions(spark, grouped_rows, groups):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_row_number(
            grouped_rows, keys=[], order=["value"], name="row_no"
        )
        lines = concat_in_order(
            grouped_rows, "text", keys=["key"], order=["value"], chunk_size=7
        )
    assert_rows(
        numbered.select("row_no", "value"),
        enumerate(sorted(sum(groups.values(), [])), 1),
    )
    assert_rows(
        lines,
        [
            (key, " ".join(f"v{value}" for value in sorted(values)))
            for key, values in groups.items()
        ],
    )


def test_collected_arrays_do_not_exceed_chunk_size(grouped_rows):
    unchunked, chunks = collect_in_order(
        grouped_rows, "value", keys=["key"], order=["value"], chunk_size=7
    )
    assert {key for key, _ in collect_rows(unchunked)} == {"warm", "cold"}
    assert max(len(items) for *_, items in collect_rows(chunks)) == 7
