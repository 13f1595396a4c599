"""Queries that train models on the event log. Each logs metrics to the 'shopsignals' logger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.models import (
    embeddings,
    event_weights,
    lapse,
    recommender,
    risk,
    tastes,
    uplift,
)
from shopsignals.operators import trial
from shopsignals.operators.campaign import HIGH_DISCOUNT
from shopsignals.sources.tables import read_table, read_tables


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen products per user using collaborative filtering on affinity scores."""
    return recommender.learn_recommendations(
        read_table(spark, data_dir, "shop_log")
    ).rows


def learned_event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios for views, carts and purchases as predictors of a later purchase."""
    return event_weights.learn_event_weights(read_table(spark, data_dir, "shop_log"))


def abandonment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict abandonment risk for each cart session in the last two weeks."""
    return risk.predict_abandonment(read_table(spark, data_dir, "shop_log")).rows


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's category preference cluster (of eight) and distance to its centroid."""
    return tastes.cluster_users_by_category(
        read_table(spark, data_dir, "shop_log")
    ).rows


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 32-dimensional unit-norm embeddings that place co-occurring products close together."""
    return embeddings.learn_embeddings(read_table(spark, data_dir, "shop_log"))


def discount_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict discount uplift and recommend a campaign flag for each abandoned cart."""
    return uplift.target_discounts(
        *read_tables(spark, data_dir, "shop_log", "campaign_sends")
    ).rows


def discount_advice_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate uplift in the randomised trial, split by whether the model recommends a discount."""
    predictions = discount_uplift_model(spark, data_dir)
    targeted_carts = predictions.filter(predictions["campaign_flag"] == HIGH_DISCOUNT)
    return trial.estimate_trial_uplift(
        read_table(spark, data_dir, "discount_trial"), targeted_carts, "advised"
    )


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's risk of churn, defined as no activity in the next two weeks."""
    return lapse.predict_churn(read_table(spark, data_dir, "shop_log")).rows
