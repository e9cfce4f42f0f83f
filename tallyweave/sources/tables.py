"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Columns required by the jobs. Input tables may have additional columns.
SCHEMAS = {
    "text_lines": "line_id bigint, file_id bigint, source string, received_at timestamp, line string",
    "access_log": "line_id bigint, site string, received_at timestamp, line string",
    "purchase_sequences": "line_id bigint, received_at timestamp, line string",
    "purchase_events": (
        "event_id bigint, customer_id bigint, item string, bought_at timestamp, received_at timestamp"
    ),
    "friend_lists": "line_id bigint, received_at timestamp, line string",
    "documents": "doc_id bigint, text string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
    "part": "p_partkey bigint, p_brand string, p_type string",
}


def table_path(tables_dir: str, table_name: str) -> str:
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return (
        spark.sql("select 1")
        .select(inline(structs.cast(f"array<struct<{schema}>>")))
        .limit(len(rows))
    )
