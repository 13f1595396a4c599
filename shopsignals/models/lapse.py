"""Churn prediction, to identify at-risk users early enough to re-engage them.

Features are computed at three snapshot dates, one period apart, using only the data loaded by each
date. A model trained on the earliest snapshot is backtested on the middle one, whose labels are
known. A model trained on the middle snapshot then scores the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from shopsignals.functions.events import counts_by_type, is_shopping_event
from shopsignals.models.logistic import fit_logistic, measure
from shopsignals.operators.audience import is_personal_account
from shopsignals.operators.periods import get_latest_load_date
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import ResultWithReport, report

HISTORY_FEATURES = (
    "idle_days",
    "known_days",
    "active_days",
    "views",
    "carts",
    "purchases",
)


def predict_churn(event_log: DataFrame, period_days: int = 14) -> ResultWithReport:
    """Return each user's ``idle_days`` and ``risk`` of having no activity in the next period."""
    features = {f"log_{name}": log1p(name) for name in HISTORY_FEATURES}
    histories = materialize(_build_user_histories(event_log, period_days)).withColumns(
        features
    )

    def score_snapshot(periods_ago: int) -> DataFrame:
        train_df = histories.filter(col("periods_ago") == periods_ago + 1)
        model = fit_logistic(train_df, list(features), col("lapsed"))
        snapshot_df = histories.filter(col("periods_ago") == periods_ago)
        return snapshot_df.withColumn("risk", model.probability())

    metrics = report(
        "lapse_risk", **measure(score_snapshot(periods_ago=1), "lapsed", "risk")
    )
    return ResultWithReport(
        score_snapshot(periods_ago=0).select("user_id", "idle_days", "risk"), metrics
    )


def _build_user_histories(event_log: DataFrame, period_days: int) -> DataFrame:
    """Build user features as of 0, 1 and 2 ``periods_ago``, with a next-period ``lapsed`` label."""
    daily_counts = (
        event_log.filter(is_shopping_event() & is_personal_account())
        .groupBy("user_id", "load_date")
        .agg(*counts_by_type())
        .withColumn("periods_ago", explode(lit([0, 1, 2])))
    )
    age_days = (
        datediff(get_latest_load_date(event_log), "load_date")
        - col("periods_ago") * period_days
    )
    in_snapshot = age_days >= 0
    histories = daily_counts.groupBy("user_id", "periods_ago").agg(
        F.min(when(in_snapshot, age_days)).alias("idle_days"),
        F.max(age_days).alias("known_days"),
        count_if(in_snapshot).alias("active_days"),
        *(
            F.sum(when(in_snapshot, col(c))).alias(c)
            for c in ("views", "carts", "purchases")
        ),
        (~bool_or(age_days.between(-period_days, -1))).alias("lapsed"),
    )
    return histories.filter(col("active_days") > 0)
