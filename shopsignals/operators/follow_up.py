"""Cart campaign follow-up: additional targets, message timing, and audits of sent messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    greatest,
    lit,
    product,
    when,
)

from shopsignals.functions.events import CART, PURCHASE, is_event, not_empty, not_null
from shopsignals.functions.times import to_day
from shopsignals.operators.abandonment import (
    get_abandoned_cart_events,
    cart_recovery,
    filter_cart_events,
    get_purchased_products,
    purchase_sessions,
)
from shopsignals.operators.affinity import (
    PROFILE_LENGTH,
    USER_PRODUCT,
    compute_product_scores,
    top_products,
)
from shopsignals.operators.audience import assign_households, is_personal_account
from shopsignals.operators.campaign import (
    RESPONSE_WINDOW,
    campaign_flag,
    get_campaign_targets,
    flag_targets,
    select_best_target_per_recipient,
    get_open_targets,
)
from shopsignals.operators.periods import is_held_out, get_latest_load_date
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ordered import as_of_join, aggregate_preceding_rows
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize


def select_household_messages(
    events: DataFrame, profiles: DataFrame, sends: DataFrame
) -> DataFrame:
    """Select one next message per household, so that no shopper gets duplicate discounts.

    Shared and anonymous accounts have no household and are excluded.
    """
    user_targets = select_best_target_per_recipient(
        "user_id", get_open_targets(events, profiles, sends)
    )
    messages = select_best_target_per_recipient(
        "household_id", user_targets.join(assign_households(events), "user_id")
    )
    return messages.select("household_id", "household_size", *user_targets.columns)


def find_partial_checkout_items(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find and flag items left in the cart by sessions that purchased something else.

    The campaign misses these because it excludes any session with a purchase. Items that the user
    purchased in another session are excluded.
    """
    line_keys = ["session_id", "product_id"]
    purchased_lines = events.filter(is_event(PURCHASE)).select(*line_keys).distinct()
    checkout_carts = lookup(
        filter_cart_events(events),
        purchase_sessions(events),
        ["session_id"],
        "left_semi",
    )
    unpurchased_items = (
        lookup(checkout_carts, purchased_lines, line_keys, "left_anti")
        .groupBy(*USER_PRODUCT)
        .agg(F.max("event_time").alias("carted_at"))
        .join(get_purchased_products(events), USER_PRODUCT, "left_anti")
    )
    return flag_targets(unpurchased_items, profiles, unique=True)


def predict_repurchase_dates(
    events: DataFrame, min_repeat_buyers: int = 3
) -> DataFrame:
    """Predict each buyer's next purchase date for products with enough repeat buyers.

    A product's ``cycle_days`` is the mean gap between a buyer's purchase dates, rounded up. Each
    buyer's gaps sum to the span from their first to last purchase, so no sort is needed.
    """
    is_valid = is_personal_account() & not_empty("product_id") & not_null("event_time")
    purchase_date = to_day("event_time")
    buyers = materialize(
        events.filter(is_event(PURCHASE) & is_valid)
        .groupBy(*USER_PRODUCT)
        .agg(
            F.max(purchase_date).alias("last_bought"),
            datediff(F.max(purchase_date), F.min(purchase_date)).alias("span"),
            (count_distinct(purchase_date) - 1).alias("gaps"),
        )
    )
    cycles = (
        buyers.filter(col("gaps") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("repeat_buyers"),
            ceil(F.sum("span") / F.sum("gaps")).cast("int").alias("cycle_days"),
        )
        .filter(col("repeat_buyers") >= min_repeat_buyers)
    )
    due_date = date_add("last_bought", col("cycle_days"))
    return lookup(buyers, cycles, ["product_id"]).select(
        *USER_PRODUCT, "last_bought", "cycle_days", due_date.alias("due_date")
    )


def compute_recovery_curve(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the cumulative cart item recovery rate by flag and ``days`` since abandonment.

    Recent carts are right-censored, so a naive rate would be too low. This uses the Kaplan-Meier
    estimator: a cart is in the risk set (``waiting``) only for the days that the event log covers.
    Shared accounts are excluded, since one shopper's purchase doesn't recover another's cart.
    """
    observed_carts = cart_recovery(events).filter(
        is_personal_account() & not_null("abandoned_at")
    )
    flagged_carts = flag_targets(observed_carts, profiles)
    observation_end = coalesce(to_day("recovered_at"), get_latest_load_date(events))
    duration_days = greatest(datediff(observation_end, to_day("abandoned_at")), lit(0))
    duration_counts = flagged_carts.groupBy(
        "campaign_flag", duration_days.alias("days")
    ).agg(count("*").alias("ended"), count("recovered_at").alias("recovered"))
    flag_window = Window.partitionBy("campaign_flag")
    at_risk = F.sum("ended").over(flag_window.orderBy(desc("days")))
    survival = product(1 - col("recovered") / col("waiting")).over(
        flag_window.orderBy("days")
    )
    curve = duration_counts.select(
        "campaign_flag", "days", at_risk.alias("waiting"), "recovered"
    )
    return curve.withColumn("recovered_share", 1 - survival)


def find_substitutes(
    events: DataFrame, k: int = 3, window: dt.timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return the top ``k`` substitutes for each abandoned product, ranked by distinct ``users``.

    A substitute is the user's next purchase in the same category, if it falls within ``window``.
    Ties on purchase time are broken by the smallest product id.
    """
    user_category_keys = ["user_id", "category"]
    is_valid = (
        is_personal_account()
        & not_empty("product_id", "category")
        & not_null("event_time")
    )
    carts = (
        get_abandoned_cart_events(events)
        .filter(is_valid)
        .groupBy(*user_category_keys, "product_id")
        .agg(F.max("event_time").alias("abandoned_at"))
    )
    unrecovered_carts = lookup(
        carts, get_purchased_products(events), USER_PRODUCT, "left_anti"
    )
    purchases = (
        events.filter(is_event(PURCHASE) & is_valid)
        .groupBy(*user_category_keys, col("event_time").alias("bought_at"))
        .agg(F.min("product_id").alias("substitute"))
    )
    substitute_counts = (
        as_of_join(
            unrecovered_carts,
            purchases,
            user_category_keys,
            ("abandoned_at", "bought_at"),
            forward=True,
        )
        .filter(col("match.bought_at") <= col("abandoned_at") + lit(window))
        .groupBy("product_id", "match.substitute")
        .agg(count_distinct("user_id").alias("users"))
    )
    top_substitutes = top_k(
        substitute_counts, ["product_id"], [desc("users"), "substitute"], k
    )
    return top_substitutes.select("product_id", "rank", "substitute", "users")


def backtest_discount_rule(events: DataFrame, k: int = PROFILE_LENGTH) -> DataFrame:
    """Compute the holdout purchase rate of campaign targets by the product's profile ``rank``.

    Targets and profiles use only pre-holdout data. ``rank`` is null for a product not in the
    profile. If the rule identifies high-intent shoppers, the rate drops with each successive rank.
    Shared accounts are excluded because they eventually purchase nearly everything.
    """
    in_holdout = is_held_out(events)
    train_events = events.filter(~in_holdout)
    holdout_purchases = get_purchased_products(events.filter(in_holdout)).withColumn(
        "bought", lit(True)
    )
    rank_counts = (
        get_campaign_targets(train_events)
        .filter(is_personal_account())
        .join(
            top_products(compute_product_scores(train_events), k), USER_PRODUCT, "left"
        )
        .join(holdout_purchases, USER_PRODUCT, "left")
        .groupBy(campaign_flag(not_null("rank")).alias("campaign_flag"), "rank")
        .agg(count("*").alias("targets"), count("bought").alias("bought"))
    )
    return rank_counts.withColumn("purchase_rate", col("bought") / col("targets"))


def audit_sends(sends: DataFrame, events: DataFrame) -> DataFrame:
    """Annotate each message with its preceding cart time and a ``verdict`` on its necessity.

    The first matching verdict applies: 'not_sent'; 'no_cart' as of the send time; 'already_bought'
    or 'repeated' if a purchase or another message had followed that cart; otherwise 'needed'.
    """
    event_time = col("event_time")
    activity = events.filter(
        is_event(CART, PURCHASE) & not_null(*USER_PRODUCT, "event_time")
    ).select(
        *USER_PRODUCT,
        event_time.alias("at"),
        when(is_event(CART), event_time).alias("carted_at"),
        when(is_event(PURCHASE), event_time).alias("bought_at"),
    )
    messages = sends.withColumns({"at": col("sent_at"), "messaged_at": col("sent_at")})
    as_of_state = aggregate_preceding_rows(
        materialize(union_by_name(messages, activity.distinct())),
        USER_PRODUCT,
        ["at", asc_nulls_first("send_id")],
        carted_at=F.max,
        bought_at=F.max,
        messaged_at=F.max,
    )
    verdict = (
        when(col("sent_at").isNull(), "not_sent")
        .when(col("carted_at").isNull(), "no_cart")
        .when(col("bought_at") >= col("carted_at"), "already_bought")
        .when(col("messaged_at") >= col("carted_at"), "repeated")
        .otherwise("needed")
    )
    return as_of_state.filter(not_null("send_id")).select(
        *sends.columns, "carted_at", verdict.alias("verdict")
    )
