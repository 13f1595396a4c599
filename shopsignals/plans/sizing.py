"""Partition sizing that keeps tasks bounded as data volume grows.

Spark sizes tasks and broadcasts by compressed bytes and a fixed shuffle partition count. Ids take
many times that space in a hash table or a sort, so those operations need more, smaller tasks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, when, xxhash64, zeroifnull

from shopsignals.plans.scratch import materialize
from shopsignals.session import get_shuffle_partitions, get_task_rows

# Approximate compressed size of a row of ids in a file or a shuffle.
_ROW_BYTES = 16
_SMALL_FILE_SIZE = "1m"

# Approximate number of rows sampled per task to detect hot keys.
_SAMPLES_PER_TASK = 40


def materialize_in_small_tasks(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, fan_out: int = 1
) -> DataFrame:
    """Materialize ``transform(df)`` in tasks of about ``get_task_rows`` rows each.

    ``fan_out`` is the approximate number of rows generated per input row. A table is broadcast only
    if its measured shuffle size is small or its files are tiny. The transform runs in a separate
    session, leaving the caller's configuration unchanged.
    """
    spark = df.sparkSession
    input_rows_per_task = math.ceil(get_task_rows(spark) / fan_out)
    task_bytes = get_task_rows(spark) * _ROW_BYTES
    broadcast_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_threshold,
        **spark.conf.getAll,
        "spark.sql.autoBroadcastJoinThreshold": (
            -1 if broadcast_threshold.startswith("-") else _SMALL_FILE_SIZE
        ),
        "spark.sql.shuffle.partitions": estimate_num_partitions(
            spark, df.count() * fan_out
        ),
        "spark.sql.files.maxPartitionBytes": input_rows_per_task * _ROW_BYTES,
        "spark.sql.files.openCostInBytes": input_rows_per_task,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
        # Parquet files can only be split at row group boundaries.
        "parquet.block.row.count.limit": input_rows_per_task,
    }
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in settings.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return materialize(transform(_rebind_to_session(df, session)), spark)


def aggregate_in_small_tasks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)``, optimized for nearly unique keys.

    Map-side partial aggregation would hash every row a task scans for no benefit. Rows are instead
    repartitioned first, and only hot keys are pre-aggregated. A sample identifies the hot keys and
    determines the partition count; it does not affect the result.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / get_task_rows(spark))
    sample_counts = (
        df.sample(fraction=sample_fraction, seed=1)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_key = when(col("count") >= _SAMPLES_PER_TASK / 2, col("key"))
    sample_size, hot_key_hashes = sample_counts.agg(
        zeroifnull(F.sum("count")), collect_list(hot_key)
    ).first()

    repartitioned = df.filter(~key_hash.isin(hot_key_hashes)).repartition(
        estimate_num_partitions(spark, round(sample_size / sample_fraction)), *keys
    )
    aggregated = repartitioned.groupBy(*keys).agg(*aggregates)
    if not hot_key_hashes:
        return aggregated
    return aggregated.union(
        df.filter(key_hash.isin(hot_key_hashes)).groupBy(*keys).agg(*aggregates)
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, at least the session's shuffle partitions."""
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_task_rows(spark))
    )


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"rows_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The dummy column changes the plan to protect the caller's cache.
    df.withColumn(view_name, lit(0)).createGlobalTempView(view_name)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        return session.table(f"{database}.{view_name}").drop(view_name)
    finally:
        session.catalog.dropGlobalTempView(view_name)
