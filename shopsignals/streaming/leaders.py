"""Streaming top-k rankings: top products per user and trending products per sliding window.

Spark's state store holds all scores and emits the ones that change. Scores never decrease, so the
new top k can be computed from the current top k and the updated scores without rereading the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, window
from pyspark.sql.streaming import StreamingQuery

from shopsignals.jobs.incremental import MergeFunction
from shopsignals.operators.affinity import (
    PROFILE_LENGTH,
    profile_sort_order,
    compute_product_scores,
)
from shopsignals.operators.browsing import get_weighted_product_events
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.ranking import collect_in_rank_order, top_k
from shopsignals.schemas import PROFILE_SCHEMA, TOP_PRODUCTS_TYPE
from shopsignals.sources.store import Draft, Table
from shopsignals.streaming import runner

LIVE_PROFILES = Table("live_profiles", PROFILE_SCHEMA, bucket_by="user_id")
TRENDING = Table(
    "trending",
    f"window_start timestamp_ntz, top_products {TOP_PRODUCTS_TYPE}",
    bucket_by="window_start",
)


def start_profiles(
    log: DataFrame, output: str, every: str | None = None, k: int = PROFILE_LENGTH
) -> StreamingQuery:
    """Maintain each user's top ``k`` products. An evicted product can re-enter the ranking."""
    return runner.start(
        compute_product_scores(log),
        output,
        _make_top_k_merge(LIVE_PROFILES, k),
        every,
        "update",
    )


def start_trending(
    log: DataFrame,
    output: str,
    every: str | None = None,
    k: int = 10,
    length: str = "24 hours",
    step: str = "6 hours",
) -> StreamingQuery:
    """Maintain the top ``k`` products by total event weight in each sliding window."""
    scores = (
        get_weighted_product_events(log)
        .groupBy(window("event_time", length, step), "product_id")
        .agg(F.sum("weight").alias("score"))
        .select(col("window.start").alias("window_start"), "product_id", "score")
    )
    return runner.start(scores, output, _make_top_k_merge(TRENDING, k), every, "update")


def _make_top_k_merge(table: Table, k: int) -> MergeFunction:
    group_keys = [table.bucket_by]

    def merge(updated_scores: DataFrame, txn: Draft) -> None:
        candidates = runner.materialize_batch(
            top_k(updated_scores, group_keys, profile_sort_order(), k), txn
        )

        def rerank(existing: DataFrame) -> DataFrame:
            scores = (
                union_by_name(
                    existing.select(*group_keys, inline("top_products")), candidates
                )
                .groupBy(*group_keys, "product_id")
                .agg(F.max("score").alias("score"))
            )
            top_products = collect_in_rank_order(struct("product_id", "score")).alias(
                "top_products"
            )
            return (
                top_k(scores, group_keys, profile_sort_order(), k)
                .groupBy(*group_keys)
                .agg(top_products)
            )

        txn.update(
            table, candidates.filter(col("rank") == 1).select(*group_keys), rerank
        )

    return merge
