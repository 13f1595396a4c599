"""SparkSession builder for the CLI and accessors for the library's configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

TILE_ROWS_KEY = "spark.shopsignals.tileRows"
SLICE_ROWS_KEY = "spark.shopsignals.sliceRows"
TASK_ROWS_KEY = "spark.shopsignals.taskRows"
STORE_BUCKETS_KEY = "spark.shopsignals.storeBuckets"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state is never evicted, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Loops and micro-batches reuse more plans than the default 100-entry codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every expression makes plan building much slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_tile_rows(spark: SparkSession) -> int:
    """Return the maximum group size for generating pairs in a single task."""
    return int(spark.conf.get(TILE_ROWS_KEY, "256"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum group size for sorting and scanning in a single task."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "50000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target row count per task for steps that hold all their rows in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_store_buckets(spark: SparkSession) -> int:
    """Return the hash bucket count for a new store's keyed tables (default: one per core)."""
    return int(
        spark.conf.get(STORE_BUCKETS_KEY, str(spark.sparkContext.defaultParallelism))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
