"""Intermediate tables in the cluster's shared folder.

A result that several steps read is written once as Parquet under ``spark.checkpoint.dir``. Unlike
a cache it survives executor loss, and unlike ``checkpoint()`` it gives the planner its actual size,
which keeps join strategy selection accurate and stops size estimates from compounding in loops.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shopsignals.sources.filesystem import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Materializes the state of each loop iteration, then deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._current: TemporaryFolder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, _scope.get() or _get_application_folder(spark))
        rows.write.parquet(f"{folder.path}/table")
        if self._current:
            self._current.remove()
        self._current = folder
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/table")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lives as long as the active ``scratch_scope``, or else the application."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent).path
    return _application_folders[cache_key]
