"""Validate the fixed event weights by estimating how strongly each event type predicts a purchase."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, greatest, log1p

from shopsignals.functions.events import PURCHASE, EVENT_WEIGHTS, is_event
from shopsignals.models.logistic import fit_logistic
from shopsignals.operators.affinity import USER_PRODUCT, get_weighted_events
from shopsignals.operators.periods import is_held_out
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import reports_to_dataframe


def learn_event_weights(event_log: DataFrame, penalty: float = 0.0001) -> DataFrame:
    """Estimate the ``odds_ratio`` for the intercept and each event type.

    Each user-product pair seen before the holdout period is a training example, with ln(1 + count)
    per event type as features and a purchase during the holdout period as the label. Identical
    examples are aggregated into one weighted row, so the training set stays small regardless of
    log size. The result is empty unless both classes are present.
    """
    in_holdout = is_held_out(event_log)
    event_types = list(EVENT_WEIGHTS)
    by_user_product = get_weighted_events(event_log).groupBy(*USER_PRODUCT)
    histories = by_user_product.agg(
        *(count_if(is_event(name) & ~in_holdout).alias(name) for name in event_types),
        bool_or(is_event(PURCHASE) & in_holdout).alias("bought"),
    )
    train_df = materialize(
        histories.filter(greatest(*event_types) > 0)
        .groupBy(*event_types, "bought")
        .count()
        .withColumns({name: log1p(name) for name in event_types})
    )
    model = fit_logistic(
        train_df,
        event_types,
        label=col("bought"),
        weight=col("count"),
        penalty=penalty,
        standardize=False,
        # The coefficients are the output here, and they converge more slowly than the predictions.
        tolerance=1e-8,
    )
    terms = (
        {"intercept": model.intercept, **model.coefficients}
        if model.coefficients
        else {}
    )
    odds_ratios = [
        {"term": term, "odds_ratio": math.exp(value)} for term, value in terms.items()
    ]
    return reports_to_dataframe(
        event_log.sparkSession, odds_ratios, "term string, odds_ratio double"
    )
