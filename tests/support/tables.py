"""Build input tables for tests. All hosts, names and malformed lines are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.sources.tables import SCHEMAS

FIRST_EDGE_CASE_ID = 8_000_000_000_000


def make_timestamp(day: int, hours: float = 12) -> datetime:
    """Return a UTC timestamp on the given day, where day 0 is Monday 12 February 2024."""
    return datetime(2024, 2, 12, tzinfo=timezone.utc) + timedelta(days=day, hours=hours)


def make_log_line(
    host: str,
    time: str = "12/Feb/2024:10:00:00 +0000",
    path: str = "/",
    size: str = "100",
) -> str:
    return f'{host} - - [{time}] "GET {path} HTTP/1.1" 200 {size}'


EDGE_CASE_TEXT = [
    None,
    "",
    " \t\f ",
    "a\tA a, (a) a\fa",
    "vertical\vtab no\u00a0break null NULL",
    "café cafe\u0301 CAFÉ! --- ... ΟΔΟΣ οδος İz",
    "10 9 Z a ab \uffee \U0001f600 \U0001f600",
    "x " * 150 + "y",
    "w" * 3_000,
]
EDGE_CASE_LOG = [
    None,
    "",
    "   ",
    "42",
    "  h1   5  ",
    "h1 +12",
    "h1 -12",
    "h1 " + "0" * 30 + "7",
    "h1 -",
    "h1 1.5",
    "h1 12\t",
    "h1 ١٢",
    "h1 2147483648",
    "big 2147483647",
    "big 2147483647",
    "negative -2147483648",
    "tab\thost 3",
    *["exact 0"] * 9,
    "exact 70",
    make_log_line("gap", "12/Feb/2024:23:29:59 +0000", "/a"),
    make_log_line("gap", "12/Feb/2024:23:59:59 +0000", "/b?x=1?y"),
    make_log_line("gap", "13/Feb/2024:01:30:00 +0100", "/c", "-"),
    make_log_line("gap", "13/Feb/2024:00:30:00   -0000", "/a", "9" * 19),
    make_log_line("gap", "13/Feb/2024:00:40:00 +0000", "*"),
    make_log_line("zone", "14/Feb/2024:00:00:00 +1800"),
    make_log_line("zone", "14/Feb/2024:00:00:00 +1801"),
    make_log_line("zone", "14/Feb/2024:00:00:00 +0060"),
    make_log_line("zone", "29/Feb/2023:00:00:00 +0000"),
    make_log_line("zone", "14/FEB/2024:00:00:00 +0000"),
    make_log_line("zone", "14/Feb/2024:24:00:00 +0000"),
    make_log_line("zone", "31/Dec/1969:23:59:59 +0000"),
    make_log_line("agent") + ' "-" "browser/1.0"',
    'short - - [12/Feb/2024:10:00:00 +0000] "-" 400 0',
]
EDGE_CASE_SEQUENCES = [
    None,
    "",
    "   ",
    "alone",
    "self self self",
    "  A  B A   C ",
    "A * B !promo KIT:2 a=b, tab\titem",
    "A1 x A x 10 9",
    " ".join(f"long{index * index % 149}" for index in range(300)),
    *["P Q P R S Q"] * 6,
]
EDGE_CASE_FRIENDS = [
    None,
    "",
    "  ",
    "loner",
    "vain vain",
    "p q q r p",
    "p q s",
    "q p r s",
    "q p r s",
    " 9   10 tab\tname ",
    "10 9",
    "oneway r s t",
]
EDGE_CASE_EVENTS = [
    (1, None, "A", make_timestamp(0)),
    (2, 5, None, make_timestamp(0)),
    (3, 5, "", make_timestamp(0)),
    (4, 5, "two words", make_timestamp(0)),
    (5, 5, "line\nend", make_timestamp(0)),
    (6, 5, "A", None),
    (7, 5, "B", make_timestamp(1)),
    (7, 5, "B", make_timestamp(1)),
    (7, 5, "A", make_timestamp(1)),
    (7, 6, "A", make_timestamp(1)),
    (8, 5, "tab\titem", make_timestamp(0)),
    (9, 5, "A", make_timestamp(1)),
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(lines), "line_id bigint, line string")


def read_column(tables_dir: str, table_name: str, column_name: str = "line") -> list:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet")[column_name].to_pylist()


def read_records(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def write_tables(
    schema_dir: str, output_dir: Path, rows_by_table: Mapping[str, list[dict]]
) -> str:
    """Write each input table using its schema from ``schema_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(base_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``base_dir`` and append the edge-case rows."""
    log_rows = _make_ingested_rows(EDGE_CASE_LOG, site=[None, "", "odd.example"])
    edge_case_key = FIRST_EDGE_CASE_ID
    edge_cases = {
        "text_lines": _make_ingested_rows(
            EDGE_CASE_TEXT * 2, source=[None, "", "a/b=c", "news"], file_id=[9, 10, -1]
        ),
        "access_log": log_rows + log_rows[-12:],
        "purchase_sequences": _make_ingested_rows(EDGE_CASE_SEQUENCES),
        "friend_lists": _make_ingested_rows(EDGE_CASE_FRIENDS),
        "purchase_events": [
            {
                "event_id": event_id,
                "customer_id": customer_id,
                "item": item,
                "bought_at": bought_at,
                "received_at": make_timestamp(2 * n),
            }
            for n, (event_id, customer_id, item, bought_at) in enumerate(
                EDGE_CASE_EVENTS
            )
        ],
        "part": [{"p_partkey": edge_case_key}],
        "orders": [
            {"o_orderkey": edge_case_key, "o_custkey": 1},
            {"o_orderkey": edge_case_key + 1},
        ],
        "lineitem": [
            {
                "l_orderkey": order_key,
                "l_partkey": part_key,
                "l_linenumber": line_number,
            }
            for order_key in (edge_case_key, edge_case_key + 1, edge_case_key + 2)
            for part_key, line_number in (
                (None, 1),
                (edge_case_key, 1),
                (edge_case_key + 1, 1),
                (9, 2),
                (9, 2),
                (10, None),
            )
        ],
    }
    return write_tables(
        base_dir,
        output_dir,
        {
            name: read_records(base_dir, name) + rows
            for name, rows in edge_cases.items()
        },
    )


def _make_ingested_rows(
    lines: Sequence[str | None], **column_values: Sequence
) -> list[dict]:
    """Build one row per line, received at or just before UTC midnight, cycling through ``column_values``."""
    return [
        {
            "line_id": FIRST_EDGE_CASE_ID + n,
            "received_at": make_timestamp(27 - 5 * n % 28, 23.99 if n % 2 else 0),
            "line": line,
            **{name: values[n % len(values)] for name, values in column_values.items()},
        }
        for n, line in enumerate(lines)
    ]
