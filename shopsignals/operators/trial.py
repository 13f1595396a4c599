"""Analysis of an A/B test that randomly assigned each message to a discount or a reminder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from shopsignals.functions.events import not_null
from shopsignals.functions.numbers import total
from shopsignals.operators.affinity import USER_PRODUCT
from shopsignals.operators.campaign import CAMPAIGN_FLAGS, RESPONSE_WINDOW
from shopsignals.plans.joins import lookup
from shopsignals.plans.scratch import materialize


def estimate_trial_uplift(
    trial: DataFrame,
    discount_targets: DataFrame,
    segment_name: str,
    response_window: dt.timedelta = RESPONSE_WINDOW,
) -> DataFrame:
    """Compute each arm's message count and order rate, ``uplift`` and ``std_error`` per segment.

    ``discount_targets`` holds the unique user-product pairs that a targeting rule would discount.
    Their messages form the segment ``segment_name``; the remaining segments are 'other' and 'all'.

    An order counts if it was placed within ``response_window`` after a sent message. Messages to
    the same user aren't independent, so the standard error is clustered by user. Uplift and
    standard error are null unless both arms have messages.
    """
    sent_messages = trial.filter(not_null("sent_at"))
    segments = {segment_name: [True], "other": [False], "all": [True, False]}
    flagged_targets = discount_targets.select(*USER_PRODUCT, lit(True).alias("listed"))
    messages = lookup(sent_messages, flagged_targets, USER_PRODUCT, "left").fillna(
        {"listed": False}
    )
    order_delay = col("ordered_at") - col("sent_at")
    is_converted = (order_delay > lit(dt.timedelta(0))) & (
        order_delay <= lit(response_window)
    )

    count_exprs = {}
    for segment, listed_values in segments.items():
        for flag in CAMPAIGN_FLAGS:
            in_arm = col("listed").isin(listed_values) & (col("campaign_flag") == flag)
            count_exprs[f"{segment}_{flag}_sent"] = count_if(in_arm)
            count_exprs[f"{segment}_{flag}_ordered"] = count_if(in_arm & is_converted)
    user_counts = materialize(
        messages.groupBy("user_id").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    totals = (
        user_counts.agg(*(total(name).alias(name) for name in count_exprs))
        .first()
        .asDict()
    )
    segment_metrics = [
        _aggregate_segment_metrics(segment, totals) for segment in segments
    ]
    return (
        user_counts.groupBy()
        .agg(array(*segment_metrics).alias("rows"))
        .select(inline("rows"))
    )


def _aggregate_segment_metrics(segment: str, totals: dict[str, int]) -> Column:
    """Aggregate per-user counts into a struct of segment metrics, given the overall ``totals``."""
    arm_sizes = []
    order_rates = []
    scaled_residuals = []
    for flag in CAMPAIGN_FLAGS:
        sent_col, ordered_col = (
            f"{segment}_{flag}_{suffix}" for suffix in ("sent", "ordered")
        )
        arm_sizes.append(lit(totals[sent_col]).cast("bigint"))
        order_rates.append(try_divide(lit(totals[ordered_col]), arm_sizes[-1]))
        scaled_residuals.append(
            try_divide(
                col(ordered_col) - order_rates[-1] * col(sent_col), arm_sizes[-1]
            )
        )
    return struct(
        lit(segment).alias("segment"),
        arm_sizes[0].alias("discounts"),
        arm_sizes[1].alias("reminders"),
        order_rates[0].alias("discount_rate"),
        order_rates[1].alias("reminder_rate"),
        (order_rates[0] - order_rates[1]).alias("uplift"),
        sqrt(F.sum((scaled_residuals[0] - scaled_residuals[1]) ** 2)).alias(
            "std_error"
        ),
    )
