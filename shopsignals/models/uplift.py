"""Uplift modelling for discount targeting.

Past discounts weren't randomised: they went to more engaged shoppers, who buy more regardless. A
propensity model therefore estimates the probability of a discount, and each message is weighted by
its probability of the opposite treatment. These overlap weights (Li, Morgan and Zaslavsky, 2018)
balance the treatment and control groups and never exceed 1. An outcome model then estimates the
purchase probability under each treatment, and the difference is the uplift. This adjusts only for
confounders observed in the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from shopsignals.functions.events import EVENT_WEIGHTS, counts_by_type, not_null
from shopsignals.functions.times import to_day, to_time_bucket
from shopsignals.models.logistic import LogisticModel, fit_logistic
from shopsignals.operators.abandonment import (
    get_latest_abandonments,
    get_timestamped_purchases,
)
from shopsignals.operators.affinity import USER_PRODUCT, get_weighted_events
from shopsignals.operators.audience import is_personal_account
from shopsignals.operators.campaign import (
    CAMPAIGN_FLAGS,
    HIGH_DISCOUNT,
    RESPONSE_WINDOW,
    campaign_flag,
    attribute_purchases_to_sends,
)
from shopsignals.operators.periods import HOLDOUT_DAYS, get_latest_load_date
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import Report, ResultWithReport, report

# Prior events of each type are counted per user-product pair and per user.
SCOPES = {"product": USER_PRODUCT, "user": ["user_id"]}
FEATURES = [
    *(f"{scope}_{event_type}s" for scope in SCOPES for event_type in EVENT_WEIGHTS),
    "cart_age",
]

# A message's features count events up to the last complete time bucket before it was sent.
# The sentinel bucket for "now" sorts after all events.
STEP_SECONDS = 15 * 60
_NOW_SENTINEL = 2**62


def target_discounts(
    log: DataFrame, sends: DataFrame, budget: float | None = None
) -> ResultWithReport:
    """Return purchase probabilities, ``uplift`` and ``campaign_flag`` per abandoned user-product pair.

    Shared accounts and items purchased since abandonment are not ``eligible``. Discounts go to the
    eligible pairs with the highest positive uplift, up to a ``budget`` fraction of all targets,
    which defaults to the fraction of past messages with a discount. The report evaluates a separate
    model on a holdout of recent messages, giving the uplift and its standard error among those it
    would and wouldn't have discounted.
    """
    age_days = datediff(get_latest_load_date(log), to_day("sent_at"))
    labeled_sends = (
        attribute_purchases_to_sends(sends, log)
        .filter(
            col("campaign_flag").isin(*CAMPAIGN_FLAGS)
            & (age_days >= RESPONSE_WINDOW.days)
        )
        .filter(is_personal_account())
        .select(
            *USER_PRODUCT,
            col("sent_at").alias("at"),
            (col("campaign_flag") == HIGH_DISCOUNT).alias("discounted"),
            (col("purchases") > 0).alias("converted"),
            (age_days < RESPONSE_WINDOW.days + HOLDOUT_DAYS).alias("recent"),
            lit(True).alias("eligible"),
        )
    )
    examples = _add_point_in_time_features(
        materialize(union_by_name(labeled_sends, _targets(log))), log
    )
    messages = _add_sample_weights(examples.filter(not_null("discounted")))
    treated_share, max_cart_age = messages.agg(
        expr("avg(int(discounted))"), F.max("cart_age")
    ).first()
    if budget is None:
        budget = treated_share or 0.0
    # Cap cart age at the maximum in the training data to avoid extrapolating.
    targets = examples.filter(col("discounted").isNull())
    targets = targets.withColumn("cart_age", least("cart_age", lit(max_cart_age)))

    holdout_recs, recommendations = run_concurrently(
        log.sparkSession,
        lambda: _recommend_discounts(
            messages.filter("recent"),
            _fit_uplift_model(messages.filter(~col("recent"))),
            budget,
        ),
        lambda: _recommend_discounts(targets, _fit_uplift_model(messages), budget),
    )
    prediction_cols = ("with_discount", "with_reminder", "uplift")
    return ResultWithReport(
        recommendations.select(
            *USER_PRODUCT, *prediction_cols, "eligible", "campaign_flag"
        ),
        report("discount_uplift", budget=budget, **_evaluate_uplift(holdout_recs)),
    )


def _targets(log: DataFrame) -> DataFrame:
    latest_purchases = (
        get_timestamped_purchases(log)
        .groupBy(*USER_PRODUCT)
        .agg(F.max("purchased_at").alias("last"))
    )
    is_unrecovered = col("last").isNull() | (
        col("last") < col("abandoned_at")
    ).eqNullSafe(True)
    targets = get_latest_abandonments(log).join(latest_purchases, USER_PRODUCT, "left")
    return targets.select(
        *USER_PRODUCT, (is_personal_account() & is_unrecovered).alias("eligible")
    )


def _add_point_in_time_features(examples: DataFrame, log: DataFrame) -> DataFrame:
    """Add features as of each row's ``at`` timestamp; a null timestamp means now.

    Events are pre-aggregated into time buckets, so window partition size is bounded by the time
    range rather than by a user's event count. ``cart_age`` ranges from 0 for a new cart to 1 for an
    old or unknown one.
    """
    events = get_weighted_events(log).filter(not_null("event_time"))
    enriched = examples.withColumn(
        "step", coalesce(to_time_bucket("at", STEP_SECONDS), lit(_NOW_SENTINEL))
    )
    timeline = union_by_name(
        enriched, events.withColumn("step", to_time_bucket("event_time", STEP_SECONDS))
    )
    for scope, keys in SCOPES.items():
        bucket_counts = timeline.groupBy(*keys, "step").agg(
            bool_or(col("event_type").isNull()).alias("asked"), *counts_by_type()
        )
        window = Window.partitionBy(*keys).orderBy("step")
        features = {
            f"{scope}_{name}s": log1p(F.sum(f"{name}s").over(window) - col(f"{name}s"))
            for name in EVENT_WEIGHTS
        }
        if scope == "product":
            features["carted"] = F.max(when(col("carts") > 0, col("step"))).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        history = (
            bucket_counts.withColumns(features)
            .filter("asked")
            .select(*keys, "step", *features)
        )
        enriched = lookup(enriched, history, [*keys, "step"])

    now = date_add(get_latest_load_date(log), 1).cast("timestamp_ntz")
    enriched = enriched.withColumn("at", coalesce("at", now))
    seconds_since_cart = (
        to_time_bucket("at", STEP_SECONDS) - col("carted")
    ) * STEP_SECONDS
    decay = exp(-greatest(seconds_since_cart, lit(0)) / RESPONSE_WINDOW.total_seconds())
    cart_age = when(not_null("carted"), 1 - decay).otherwise(1.0)
    return materialize(enriched.withColumn("cart_age", cart_age).drop("step", "carted"))


def _add_sample_weights(messages: DataFrame) -> DataFrame:
    propensity = fit_logistic(messages, FEATURES, col("discounted")).probability()
    overlap_weight = when(col("discounted"), 1 - propensity).otherwise(propensity)
    return messages.withColumn("weight", overlap_weight)


def _build_treatment_terms(discounted: Column) -> dict[str, Column]:
    """Build the treatment indicator and interaction terms that let its effect vary by shopper."""
    treatment = discounted.cast("double")
    return {
        "discount": treatment,
        **{f"discount_{name}": treatment * col(name) for name in FEATURES},
    }


def _fit_uplift_model(messages: DataFrame) -> LogisticModel:
    terms = _build_treatment_terms(col("discounted"))
    return fit_logistic(
        messages.withColumns(terms),
        [*FEATURES, *terms],
        col("converted"),
        col("weight"),
        0.01,
    )


def _recommend_discounts(
    examples: DataFrame, model: LogisticModel, budget: float
) -> DataFrame:
    for name, discounted in (("with_discount", True), ("with_reminder", False)):
        counterfactual = examples.withColumns(_build_treatment_terms(lit(discounted)))
        examples = counterfactual.withColumn(name, model.probability())
    scored = examples.withColumn("uplift", col("with_discount") - col("with_reminder"))
    threshold = 0.0
    if budget < 1:
        eligible_uplift = when(col("eligible"), col("uplift")).otherwise(0.0)
        threshold = max(
            threshold,
            scored.agg(percentile_approx(eligible_uplift, 1.0 - budget)).first()[0]
            or 0.0,
        )
    should_discount = col("eligible") & (col("uplift") > threshold)
    return scored.withColumn("campaign_flag", campaign_flag(should_discount))


def _evaluate_uplift(recommendations: DataFrame) -> Report:
    converted = col("converted").cast("double")

    def compute_conversion_stats(condition: Column) -> tuple[Column, Column]:
        """Return the weighted conversion rate and its variance for rows matching ``condition``."""
        weight = when(condition, col("weight"))
        rate = try_divide(F.sum(weight * converted), F.sum(weight))
        sum_of_squares = (
            F.sum(weight**2 * converted) * (1 - 2 * rate) + F.sum(weight**2) * rate**2
        )
        return rate, try_divide(sum_of_squares, F.sum(weight) ** 2)

    is_targeted = col("campaign_flag") == HIGH_DISCOUNT
    metrics = []
    for name, in_group in (("where_advised", is_targeted), ("elsewhere", ~is_targeted)):
        (treated_rate, treated_variance), (control_rate, control_variance) = (
            compute_conversion_stats(in_group & (col("discounted") == treated))
            for treated in (True, False)
        )
        metrics.append((treated_rate - control_rate).alias(f"uplift_{name}"))
        metrics.append(
            sqrt(F.abs(treated_variance + control_variance)).alias(f"std_error_{name}")
        )
    return (
        recommendations.agg(count("*").alias("held_out_messages"), *metrics)
        .first()
        .asDict()
    )
