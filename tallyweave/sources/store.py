"""Transactional storage for a job's output, with atomic commits across tables.

Plain Parquet and text directories cannot be updated atomically, so every write goes to a new subdirectory.
A small commit manifest then lists the subdirectories that make up each table::

    output/_store/commits/0000000002.json
    output/_store/word_counts/0000000002-9f1c03ab/part-00000-....parquet

Readers use the latest commit. A run that fails before committing has no visible effect and is safe to
retry. The store never deletes data: ``superseded_folders`` lists what a retention job can remove.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyweave.sources import top_files
from tallyweave.sources.files import FileSystem
from tallyweave.sources.scratch import materialize, new_scratch_path, scratch_scope
from tallyweave.sources.tables import literal_table

# Spark and Hadoop ignore names that start with an underscore.
STORE_DIR = "_store"
COMMITS_DIR = f"{STORE_DIR}/commits"
# Largest directory size that is cheap to rewrite. Used as the threshold for rebucketing and for compacting appends.
FOLDER_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Its files never need a merge on read, so any tool can read them.

    A table may have partitions (*slots*) that are read and overwritten independently: ISO dates of ``day_column``,
    or hash buckets of ``bucket_by``, whose count grows with the table. ``combine`` reduces rows in the table's
    schema to one per key; it must be order-independent and must never combine rows across partitions.

    ``at_top`` marks the table as the job's primary output, whose files are published directly in the output root.
    """

    name: str
    schema: str
    day_column: str | None = None
    bucket_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"
    at_top: bool = False


@dataclass(frozen=True)
class Part:
    """Manifest entry for a data directory, with its path relative to ``STORE_DIR`` and its partition value, if any."""

    path: str
    size: int
    slot: str | None = None
    n_buckets: int = 1
    at_top: bool = False


class Store:
    """Table store in ``output_dir``. Writes are visible to this instance immediately and to others after ``commit``.

    ``progress`` is committed with the tables; jobs use it to track which input they have processed.
    Concurrent writers are not supported. Passing None for ``partitions`` applies no partition filter.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, folder_bytes: int = FOLDER_BYTES
    ) -> None:
        self.spark = spark
        self.folder = output_dir
        self._folder_bytes = folder_bytes
        self._files = FileSystem(spark, output_dir)
        commits = self._files.names(f"{output_dir}/{COMMITS_DIR}")
        manifest = (
            json.loads(
                self._files.read_text(f"{output_dir}/{COMMITS_DIR}/{commits[-1]}")
            )
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._parts = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    @contextmanager
    def transaction(self, job_name: str) -> Iterator[None]:
        """Commit the block's changes on success or roll them back on failure, then clean up its scratch storage.

        Committing makes ``job_name`` the store's owner, so another job cannot mistake this progress for its own.
        """
        if self.progress.get("job", job_name) != job_name:
            raise ValueError(
                f"{self.folder} belongs to {self.progress['job']}, not to {job_name}"
            )
        start_version = self.version
        snapshot = (dict(self._parts), dict(self.progress))
        with scratch_scope(self.spark):
            try:
                yield
                if (self._parts, self.progress) != snapshot:
                    self.commit(job=job_name)
            except BaseException:
                if self.version == start_version:
                    self._parts, self.progress = snapshot
                raise

    def slots_of(self, table: Table, df: DataFrame) -> list[str] | None:
        """Return the partitions ``df`` maps to, valid until the next write. Only partitioning columns are required."""
        partition_expr = _partition_expr(table, self._n_buckets(table))
        return (
            None
            if partition_expr is None
            else collect_distinct_values(df, partition_expr)
        )

    def stored_slots(self, table: Table) -> set[str]:
        """Return the non-empty partitions of a partitioned table."""
        return {part.slot for part in self._parts_of(table)}

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions. Returns an empty DataFrame if the table has never been written."""
        return self._scan(table, self._parts_of(table, partitions))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(table, df, replaced=[])

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the given partitions with ``df`` and return the written rows.

        The primary output's files move on commit, so re-read that table after committing.
        """
        return self._write(table, df, replaced=self._parts_of(table, partitions))

    def retire(self, table: Table, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table without deleting their files."""
        self._parts[table.name] = [
            part for part in self._parts_of(table) if part.slot not in partitions
        ]

    def clear(self) -> None:
        """Truncate all tables as part of the next commit."""
        self._parts = {name: [] for name in self._parts}

    def merge(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Upsert ``df``, rewriting only the affected partitions. Pass ``partitions`` to skip computing them.

        Without ``combine``, rows are appended and compacted with any small parts so small files do not accumulate.
        """
        df = _conform_to_schema(df, table)
        if (
            partitions is None
            and _partition_expr(table, self._n_buckets(table)) is not None
        ):
            df = materialize(df)
            partitions = self.slots_of(table, df)
        affected_parts = self._parts_of(table, partitions)
        replaced = (
            affected_parts if table.combine else self._worth_gathering(affected_parts)
        )
        merged_df = df.unionByName(self._scan(table, replaced))
        self._write(
            table, table.combine(merged_df) if table.combine else merged_df, replaced
        )

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table, commit and return the stored rows. Use for a final write outside a transaction."""
        self.replace(table, df)
        self.commit()
        return self.read(table)

    def commit(self, **progress: Any) -> None:
        """Commit all pending writes, together with the given progress markers."""
        version = self.version + 1
        self.progress.update(progress)
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in self._parts.items()
        }
        manifest = {"version": version, "progress": self.progress, "tables": tables}
        temp_path = f"{self.folder}/{COMMITS_DIR}/_draft-{uuid.uuid4().hex}"
        self._files.create(temp_path, json.dumps(manifest, indent=1).encode())
        self._files.rename(
            temp_path, f"{self.folder}/{COMMITS_DIR}/{version:010d}.json"
        )
        self.version = version
        for part in self._top_parts():
            top_files.publish_files(self._files, self.folder, self._location(part))

    def top_paths(self) -> list[str]:
        """Return paths covering exactly the primary output, even if a run was interrupted while publishing it."""
        return self._paths(self._top_parts())

    def current_folders(self) -> dict[str, list[str]]:
        """Return each table's current data directories, for tools that read them directly."""
        return {
            name: [
                self.folder if part.at_top else self._location(part) for part in parts
            ]
            for name, parts in self._parts.items()
            if parts
        }

    def superseded_folders(self) -> list[str]:
        """Return unreferenced directories left by superseded or incomplete writes."""
        referenced_dirs = {
            tuple(part.path.split("/")[:2])
            for parts in self._parts.values()
            for part in parts
        }
        return [
            f"{self.folder}/{STORE_DIR}/{table_name}/{dir_name}"
            for table_name in self._parts
            for dir_name in self._files.names(f"{self.folder}/{STORE_DIR}/{table_name}")
            if (table_name, dir_name) not in referenced_dirs
        ]

    def _parts_of(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[Part]:
        selected = None if partitions is None else set(partitions)
        return [
            part
            for part in self._parts.get(table.name, [])
            if selected is None or part.slot in selected
        ]

    def _top_parts(self) -> list[Part]:
        return [part for parts in self._parts.values() for part in parts if part.at_top]

    def _n_buckets(self, table: Table) -> int:
        return next((part.n_buckets for part in self._parts_of(table)), 1)

    def _location(self, part: Part) -> str:
        return f"{self.folder}/{STORE_DIR}/{part.path}"

    def _worth_gathering(self, parts: list[Part]) -> list[Part]:
        """Select parts to compact: small, or at most twice the size of their partition's newer selected parts."""
        parts_to_compact = []
        newer_bytes = dict.fromkeys((part.slot for part in parts), 0)
        for part in reversed(parts):
            if part.size <= max(self._folder_bytes, 2 * newer_bytes[part.slot]):
                parts_to_compact.append(part)
                newer_bytes[part.slot] += part.size
        return parts_to_compact

    def _paths(self, parts: list[Part]) -> list[str]:
        globs = (
            top_files.get_published_glob(self._files, self.folder, self._location(part))
            for part in parts
            if part.at_top
        )
        return [*map(self._location, parts), *filter(None, globs)]

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        if not parts:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.load(self._paths(parts), table.file_format, table.schema)

    def _write(self, table: Table, df: DataFrame, replaced: list[Part]) -> DataFrame:
        replaced = set(replaced)
        if table.at_top:
            top_files.require_only_managed_files(self._files, self.folder)
            if not replaced.issuperset(self._top_parts()):
                raise ValueError(
                    f"{self.folder} already holds another main result than {table.name}"
                )
        new_parts = self._save(
            table, _conform_to_schema(df, table), self._n_buckets(table)
        )
        parts = [
            part for part in self._parts_of(table) if part not in replaced
        ] + new_parts

        required_buckets = sum(part.size for part in parts) / self._folder_bytes
        if table.bucket_by and required_buckets > self._n_buckets(table):
            parts = self._save(
                table, self._scan(table, parts), 2 * math.ceil(required_buckets)
            )
        self._parts[table.name] = parts
        return self._scan(table, new_parts)

    def _save(self, table: Table, df: DataFrame, n_buckets: int) -> list[Part]:
        path = f"{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        location = f"{self.folder}/{STORE_DIR}/{path}"
        if (key_expr := _partition_expr(table, n_buckets)) is None:
            df.write.save(location, table.file_format)
            return [Part(path, self._files.size(location), at_top=table.at_top)]
        key = "utc_day" if table.day_column else "bucket"
        df.withColumn(key, key_expr).hint("rebalance", key).write.save(
            location, table.file_format, partitionBy=key
        )
        return [
            Part(
                f"{path}/{name}",
                self._files.size(f"{location}/{name}"),
                name.partition("=")[2],
                n_buckets,
            )
            for name in self._files.names(location)
        ]


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in ``output_dir``, or a temporary one in scratch storage if no directory is given."""
    return Store(spark, output_dir or new_scratch_path(spark, "store"))


def collect_distinct_values(df: DataFrame, column: Column | str) -> list[str]:
    """Collect the distinct values of a low-cardinality column, such as a date or bucket, as sorted strings."""
    distinct_df = df.select(column).toDF("value").distinct().selectExpr("string(value)")
    return sorted(value for (value,) in distinct_df.collect())


def _partition_expr(table: Table, n_buckets: int) -> Column | None:
    if table.day_column:
        return col(table.day_column)
    # Cast to string so a key hashes to the same bucket regardless of its integer type.
    keys = (col(key).cast("string") for key in table.bucket_by)
    return pmod(xxhash64(*keys), lit(n_buckets)) if n_buckets > 1 else None


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema. A missing column raises instead of being null-filled."""
    schema = StructType.fromDDL(table.schema)
    return df.selectExpr(*schema.names).to(schema)
