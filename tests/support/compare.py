"""Compare Spark results with expected rows, ignoring row order."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    return [
        tuple(map(_to_naive_utc, record.values()))
        for record in df.toArrow().to_pylist()
    ]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_rows(df), key=_non_float_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(x, rel=tolerance) if isinstance(x, float) else x
                for x in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        return [description[0] for description in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    columns, expected = run_sql(sql, tables_dir)
    assert df.columns == columns, f"got columns {df.columns}, expected {columns}"
    assert_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, whether to scratch space or to a store."""
    plans = []
    df_class = type(SparkSession.active().range(0))
    original_write = df_class.write.fget

    def write_spy(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with patch.object(df_class, "write", property(write_spy)):
        yield plans


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
