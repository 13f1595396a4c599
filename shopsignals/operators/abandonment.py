"""Cart abandonment and recovery.

Abandonment is defined per session: if a session has any purchase, of any product by any user, none
of its cart events count as abandoned. Purchases in other sessions have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shopsignals.functions.events import CART, PURCHASE, is_event, not_null
from shopsignals.functions.numbers import total
from shopsignals.functions.times import seconds_between
from shopsignals.operators.affinity import USER_PRODUCT
from shopsignals.plans.joins import lookup, cross_join_single_rows
from shopsignals.plans.ordered import as_of_join


def filter_cart_events(log: DataFrame) -> DataFrame:
    """Return cart events with a non-null session, user and product."""
    return log.filter(is_event(CART) & not_null("session_id", *USER_PRODUCT))


def purchase_sessions(log: DataFrame) -> DataFrame:
    """Return the distinct sessions with a purchase, even if its user or product is null."""
    return (
        log.filter(is_event(PURCHASE) & not_null("session_id"))
        .select("session_id")
        .distinct()
    )


def get_purchased_products(log: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``product_id`` pairs with a purchase."""
    return (
        log.filter(is_event(PURCHASE) & not_null(*USER_PRODUCT))
        .select(*USER_PRODUCT)
        .distinct()
    )


def get_timestamped_purchases(log: DataFrame) -> DataFrame:
    """Return distinct purchases with non-null ``user_id``, ``product_id`` and ``purchased_at``."""
    purchases = log.filter(is_event(PURCHASE) & not_null(*USER_PRODUCT, "event_time"))
    return purchases.select(
        *USER_PRODUCT, col("event_time").alias("purchased_at")
    ).distinct()


def get_abandoned_cart_events(log: DataFrame) -> DataFrame:
    """Return cart events from sessions without a purchase."""
    return lookup(
        filter_cart_events(log), purchase_sessions(log), ["session_id"], "left_anti"
    )


def get_latest_abandonments(log: DataFrame) -> DataFrame:
    """Return one row per user and abandoned product, with the latest ``abandoned_at``."""
    return (
        get_abandoned_cart_events(log)
        .groupBy(*USER_PRODUCT)
        .agg(F.max("event_time").alias("abandoned_at"))
    )


def count_cart_events(log: DataFrame, converted_sessions: DataFrame) -> DataFrame:
    """Count ``carts`` and ``abandoned`` carts (not in ``converted_sessions``) per user and product."""
    flagged_sessions = converted_sessions.withColumn("paid", lit(True))
    return (
        lookup(filter_cart_events(log), flagged_sessions, ["session_id"], "left")
        .groupBy(*USER_PRODUCT)
        .agg(
            count("*").alias("carts"), count_if(col("paid").isNull()).alias("abandoned")
        )
    )


def count_abandonment_stages(
    converted_sessions: DataFrame, cart_counts: DataFrame
) -> DataFrame:
    """Return one row with the count at each stage, from cart events to abandoned pairs."""
    return cross_join_single_rows(
        converted_sessions.agg(count("*").alias("purchase_sessions")),
        cart_counts.agg(
            total("carts").alias("cart_events"),
            total("abandoned").alias("abandonment_events"),
            count_if(col("abandoned") > 0).alias("abandonment_pairs"),
        ),
    ).select(
        "cart_events", "purchase_sessions", "abandonment_events", "abandonment_pairs"
    )


def cart_recovery(log: DataFrame) -> DataFrame:
    """Return the user's next purchase and time to recovery for each session's abandoned items."""
    carts = (
        get_abandoned_cart_events(log)
        .groupBy("session_id", *USER_PRODUCT)
        .agg(F.max("event_time").alias("abandoned_at"))
    )
    matched = as_of_join(
        carts,
        get_timestamped_purchases(log),
        USER_PRODUCT,
        ("abandoned_at", "purchased_at"),
        forward=True,
    )
    return matched.select(
        *carts.columns,
        col("match.purchased_at").alias("recovered_at"),
        seconds_between("abandoned_at", "match.purchased_at").alias(
            "seconds_to_recover"
        ),
    )
