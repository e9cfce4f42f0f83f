"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results reused across steps or iterations are written there as Parquet. This truncates their lineage,
protects them from executor loss, and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyweave.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Run the block with a dedicated scratch directory that is deleted on exit.

    DataFrames built in the scope must not be used outside it. Without a scope, intermediate results are not deleted.
    """
    parent_dir = get_application_folder(spark)
    scratch_dir, cleanup = FileSystem(spark, parent_dir).temporary_folder(parent_dir)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        cleanup()


class LoopScratch:
    """Scratch storage for iterative jobs. Retains only the latest result so that checkpoints do not accumulate."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], object] = lambda: None

    def materialize(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call :func:`materialize_with_metrics`, then delete the previous result, invalidating its DataFrame."""
        parent_dir = _scope_folder.get() or get_application_folder(rows.sparkSession)
        scratch_dir, cleanup = FileSystem(
            rows.sparkSession, parent_dir
        ).temporary_folder(parent_dir)
        result = materialize_with_metrics(rows, f"{scratch_dir}/step", **aggregates)
        self._remove_latest()
        self._remove_latest = cleanup
        return result


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back. ``path`` must not already exist."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates over them in the same pass."""
    if not aggregates:
        return materialize(rows, path), {}
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path,
    )
    return df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    df, metrics = materialize_with_metrics(rows, n=count("*"))
    return df, metrics["n"]


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``. Only a local session may lack the setting."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_dir}/tallyweave-{sc.applicationId}"
    if not sc.getCheckpointDir():
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweave-"))
    return sc.getCheckpointDir()
