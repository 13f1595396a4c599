"""Predicting which sessions with a cart will end without a purchase."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    hour,
    lit,
    log1p,
    sin,
    when,
)

from shopsignals.functions.events import (
    CART,
    counts_by_type,
    is_event,
    is_shopping_event,
    not_null,
)
from shopsignals.models.logistic import fit_logistic, measure
from shopsignals.operators.audience import SHARED_ACCOUNTS
from shopsignals.operators.periods import is_held_out
from shopsignals.plans.joins import lookup
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import ResultWithReport, report

# Maps each categorical column of a cart event to the name of its target-encoded feature.
TARGET_ENCODING_COLUMNS = {"user_id": "user_habit", "category": "category_habit"}

# Smoothing: encodings shrink towards the global mean as if this many average sessions were added.
PRIOR_SESSIONS = 5


def predict_abandonment(log: DataFrame) -> ResultWithReport:
    """Predict the abandonment ``risk`` of each holdout cart session, training on earlier sessions.

    Features come from a session's view and cart events, and from the historical abandonment rates
    of its users and categories. The report contains the holdout ROC AUC.
    """
    sessions = materialize(_build_cart_sessions(log))
    hour_angle = hour("first_cart_at") * (2 * math.pi / 24)
    features = {
        "log_views": log1p("views"),
        "log_carts": log1p("carts"),
        "on_shared_account": col("shared_account").cast("double"),
        "hour_sine": sin(hour_angle),
        "hour_cosine": cos(hour_angle),
        **{name: col(name) for name in TARGET_ENCODING_COLUMNS.values()},
    }
    examples = materialize(
        sessions.join(
            _compute_target_encodings(log, sessions), "session_id", "left"
        ).select(
            "session_id",
            "abandoned",
            "training",
            *(
                coalesce(value, lit(0.0)).alias(name)
                for name, value in features.items()
            ),
        )
    )
    model = fit_logistic(examples.filter("training"), list(features), col("abandoned"))
    predictions = examples.filter(~col("training")).select(
        "session_id", "abandoned", model.probability().alias("risk")
    )
    return ResultWithReport(
        predictions,
        report("abandonment_risk", **measure(predictions, "abandoned", "risk")),
    )


def _build_cart_sessions(log: DataFrame) -> DataFrame:
    is_cart = is_event(CART)
    sessions = (
        log.filter(is_shopping_event() & not_null("session_id"))
        .groupBy("session_id")
        .agg(
            *counts_by_type(),
            bool_or(is_cart & ~is_held_out(log)).alias("training"),
            bool_or(is_cart & col("user_id").isin(*SHARED_ACCOUNTS)).alias(
                "shared_account"
            ),
            F.min(when(is_cart, col("event_time"))).alias("first_cart_at"),
        )
    )
    return sessions.filter(col("carts") > 0).withColumn(
        "abandoned", col("purchases") == 0
    )


def _compute_target_encodings(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Target-encode each session's users and categories, centred on the training abandonment rate.

    Training sessions use leave-one-out encoding to prevent target leakage.
    """
    abandoned = col("abandoned").cast("double")
    base_rate = sessions.filter("training").agg(avg(abandoned)).first()[0]
    attributes = (
        log.filter(is_event(CART) & not_null("session_id"))
        .unpivot("session_id", list(TARGET_ENCODING_COLUMNS), "trait", "value")
        .filter(not_null("value"))
        .distinct()
    )
    residuals = materialize(
        lookup(attributes, sessions, ["session_id"]).select(
            *attributes.columns,
            col("training").cast("int").alias("seen"),
            when(col("training"), abandoned - lit(base_rate))
            .otherwise(0.0)
            .alias("excess"),
        )
    )
    totals = residuals.groupBy("trait", "value").agg(
        F.sum("seen").alias("all_seen"), F.sum("excess").alias("all_excess")
    )
    encoding = (col("all_excess") - col("excess")) / (
        col("all_seen") - col("seen") + PRIOR_SESSIONS
    )
    return (
        lookup(residuals, totals, ["trait", "value"])
        .groupBy("session_id")
        .agg(
            *(
                avg(when(col("trait") == column, encoding)).alias(name)
                for column, name in TARGET_ENCODING_COLUMNS.items()
            )
        )
    )
