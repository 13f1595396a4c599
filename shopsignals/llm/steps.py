"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from shopsignals.plans.joins import lookup
from shopsignals.plans.scratch import new_scratch_path, scratch_scope

# Maximum row count for broadcasting a narrow table: about 50 MB as a hash table.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage and clean up the upstream shuffle files.

    This truncates the lineage, so only one step's shuffle files are on disk at a time.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return settle(build(), path)


def join_narrow(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a narrow, materialised ``table``, avoiding a shuffle of ``rows`` where possible.

    The table is broadcast if it has at most ``BROADCAST_ROWS`` rows. Otherwise both sides are
    shuffled in a way that lets Spark split skewed keys.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(join_keys), how)
    return lookup(rows, table, join_keys, how)


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def filter_documents_by_id(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop rows that match ``ids`` on ``doc_id`` and ``text_hash`` (null-safe)."""
    ids = settle(ids.select(struct("doc_id", "text_hash").alias("id")))
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    keyed_df = docs.select(join_key.alias("id"), struct("*").alias("row"))
    return join_narrow(
        keyed_df, ids, ["id"], "left_semi" if keep else "left_anti"
    ).select("row.*")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last writer exits; leave it on if it already was."""
    with _writers_lock:
        is_overridden = (
            bool(_active_writers[spark])
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        _active_writers[spark] += is_overridden
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= is_overridden
            if is_overridden and not _active_writers[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
