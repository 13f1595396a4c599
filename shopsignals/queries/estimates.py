"""Approximate queries that use bounded-size sketches with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs import incremental
from shopsignals.operators import estimates
from shopsignals.operators.affinity import compute_product_scores
from shopsignals.queries.shared_sql import BASKETS_CTE
from shopsignals.sources.store import create_scratch_store
from shopsignals.sources.tables import read_table


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users and sessions viewed, carted and purchased each product."""
    return estimates.estimate_product_reach(read_table(spark, data_dir, "shop_log"))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users per event type from stored daily sketches."""
    store = create_scratch_store(spark)
    events = read_table(spark, data_dir, "shop_log")
    incremental.merge_deliveries(
        events, store, incremental.add_user_sketches, batches=1
    )
    return estimates.estimate_rolling_users(store.read(incremental.USER_SKETCHES))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that account for at least 0.05% of all co-purchases."""
    pairs = estimates.find_frequent_pairs(read_table(spark, data_dir, "shop_log"))
    return pairs.withColumnRenamed("count", "approx_count")


HEAVY_PAIRS_SQL = f"""
WITH {BASKETS_CTE}
SELECT product_1, product_2, count AS approx_count FROM pairs
QUALIFY count * 2000 >= sum(count) OVER ()
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each product's affinity scores."""
    return estimates.estimate_score_quantiles(
        compute_product_scores(read_table(spark, data_dir, "shop_log"))
    )


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with high audience overlap. The approximate search may miss a few."""
    return estimates.find_similar_audiences(read_table(spark, data_dir, "shop_log"))
