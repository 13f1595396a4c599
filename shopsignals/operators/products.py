"""Product attributes and metrics derived from events, as there is no product master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    lower,
    sqrt,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from shopsignals.functions.events import (
    PURCHASE,
    VIEW,
    counts_by_type,
    is_event,
    is_shopping_event,
    not_empty,
    not_null,
)
from shopsignals.functions.numbers import sums
from shopsignals.functions.times import activity_date
from shopsignals.operators.abandonment import filter_cart_events, purchase_sessions
from shopsignals.operators.audience import is_personal_account
from shopsignals.operators.browsing import filter_timestamped_events
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize


def describe_products(events: DataFrame) -> DataFrame:
    """Return each product's most frequent category, first and last seen dates, and event counts.

    ``category_share`` is the fraction of the product's categorised rows that have that category.
    """
    category = when(not_empty("category"), col("category"))
    category_stats = (
        events.filter(not_empty("product_id"))
        .groupBy("product_id", category.alias("category"))
        .agg(
            count_if(not_empty("category")).alias("votes"),
            F.min(activity_date()).alias("first_seen"),
            F.max(activity_date()).alias("last_seen"),
            *counts_by_type(),
        )
    )
    top_category = F.min(struct((-col("votes")).alias("descending"), "category"))
    return category_stats.groupBy("product_id").agg(
        top_category["category"].alias("category"),
        try_divide(F.max("votes"), F.sum("votes")).alias("category_share"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sums("views", "carts", "purchases"),
    )


def find_id_variants(events: DataFrame) -> DataFrame:
    """Find product ids that look like variants of a more frequent, canonical id (``usual_id``).

    Variants differ only in case, surrounding spaces or a tracking query string. Every job matches
    ids exactly, so a variant's events are not attributed to the canonical product.
    """
    id_groups = events.filter(not_empty("product_id")).groupBy("product_id")
    normalized_id = lower(trim(substring_index("product_id", "?", 1)))
    id_counts = materialize(
        id_groups.agg(count("*").alias("events")).withColumn("stem", normalized_id)
    )
    canonical_ids = top_k(
        id_counts, ["stem"], [desc("events"), "product_id"], 1
    ).select(
        "stem", col("product_id").alias("usual_id"), col("events").alias("usual_events")
    )
    return (
        lookup(id_counts, canonical_ids, ["stem"])
        .filter(col("product_id") != col("usual_id"))
        .select("product_id", "events", "usual_id", "usual_events")
    )


def compute_abandonment_rates(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Count the sessions that carted each product, and the share (``rate``) with no purchase.

    Sort by ``rate_at_least``, the Wilson lower bound at ``z`` standard errors, to keep products
    with small samples from ranking highest by chance.
    """
    cart_lines = (
        filter_cart_events(events).select("session_id", "product_id").distinct()
    )
    converted_sessions = purchase_sessions(events).withColumn("paid", lit(True))
    product_counts = (
        lookup(cart_lines, converted_sessions, ["session_id"], "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("carted"),
            count_if(col("paid").isNull()).alias("abandoned"),
        )
    )
    return product_counts.withColumns(
        {
            "rate": col("abandoned") / col("carted"),
            "rate_at_least": _wilson_lower_bound(col("abandoned"), col("carted"), z),
        }
    )


def compute_exit_rates(events: DataFrame) -> DataFrame:
    """Compute viewing ``sessions``, ``entries``, ``exits`` and the exit rate per product page.

    A session's last viewed page counts as an exit only if it has no add-to-cart or purchase event.
    """
    is_page_view = is_event(VIEW) & not_null("event_time") & not_empty("product_id")
    page_view = when(is_page_view, struct("event_time", "product_id"))
    sessions = (
        events.filter(is_shopping_event() & not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.min(page_view)["product_id"].alias("entries"),
            when(bool_and(is_event(VIEW)), F.max(page_view)["product_id"]).alias(
                "exits"
            ),
        )
    )
    viewed_pages = (
        filter_timestamped_events(events, VIEW)
        .select("session_id", "product_id")
        .distinct()
    )
    page_roles = union_by_name(
        viewed_pages.withColumn("role", lit("sessions")),
        sessions.unpivot("session_id", ["entries", "exits"], "role", "product_id"),
    )
    count_exprs = [
        count_if(col("role") == role).alias(role)
        for role in ("sessions", "entries", "exits")
    ]
    page_counts = (
        page_roles.filter(not_null("product_id"))
        .groupBy("product_id")
        .agg(*count_exprs)
    )
    return page_counts.withColumn("exit_rate", col("exits") / col("sessions"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Count each product's ``buyers``, in total and within an hour, day and week of first view.

    This separates impulse purchases from products for which a reminder can be delayed.
    """
    is_valid = is_personal_account() & not_empty("product_id") & not_null("event_time")
    first_view_at, first_purchase_at = (
        F.min(when(is_event(t), col("event_time"))) for t in (VIEW, PURCHASE)
    )
    buyers = (
        events.filter(is_event(VIEW, PURCHASE) & is_valid)
        .groupBy("user_id", "product_id")
        .agg(
            first_purchase_at.alias("bought_at"),
            when(
                first_view_at <= first_purchase_at, first_purchase_at - first_view_at
            ).alias("wait"),
        )
        .filter(not_null("bought_at"))
    )
    return buyers.groupBy("product_id").agg(
        count("*").alias("buyers"),
        count("wait").alias("viewed_first"),
        *(
            count_if(col("wait") <= expr(f"INTERVAL 1 {unit}")).alias(f"within_{unit}")
            for unit in ("hour", "day", "week")
        ),
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return greatest((successes + z * z / 2 - margin) / (trials + z * z), lit(0.0))
