"""Clickstream analysis within sessions: page transitions and the view-cart-purchase funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from shopsignals.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    counts_by_type,
    event_weight,
    is_event,
    is_shopping_event,
    not_empty,
    not_null,
)
from shopsignals.functions.times import to_epoch_micros, to_week_start
from shopsignals.plans.joins import symmetrize_pairs, lookup, union_by_name
from shopsignals.plans.ordered import with_previous_row
from shopsignals.plans.pairs import (
    Pairing,
    PairingSide,
    count_pairs,
    union_count,
    with_totals,
)
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize
from shopsignals.plans.sizing import materialize_in_small_tasks

SESSION_PRODUCT = ["session_id", "product_id"]

# Bits needed to encode any timestamp from year 1 to 9999 as a positive number of microseconds.
_TIME_BITS = 59


def filter_timestamped_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types that have a session, a timestamp and a product."""
    has_required_fields = not_null("session_id", "event_time") & not_empty("product_id")
    return events.filter(is_event(*event_types) & has_required_fields)


def get_weighted_product_events(events: DataFrame) -> DataFrame:
    """Keep shopping events with a timestamp and a product, even if anonymous; add ``weight``."""
    product_events = events.filter(
        is_shopping_event() & not_null("event_time") & not_empty("product_id")
    )
    return product_events.withColumn("weight", event_weight())


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, activity and outcome (purchased, abandoned, browsed)."""
    sessions = (
        events.filter(not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *counts_by_type(),
            count_distinct("user_id").alias("users"),
            count_distinct("product_id").alias("products"),
        )
    )
    outcome = (
        when(col("purchases") > 0, "purchased")
        .when(col("carts") > 0, "abandoned")
        .otherwise("browsed")
    )
    return sessions.withColumn("outcome", outcome)


def viewed_together(events: DataFrame, k: int = 5, min_sessions: int = 2) -> DataFrame:
    """Return each product's top ``k`` alternatives by Jaccard similarity of viewing sessions."""
    views = events.filter(
        is_event(VIEW) & not_null("session_id") & not_empty("product_id")
    )
    views = materialize(views.select(*SESSION_PRODUCT).distinct())
    pairs = with_totals(
        count_pairs(views, "session_id", "product_id", min_sessions),
        views.groupBy("product_id").count(),
    ).select(
        col("first").alias("product_id"),
        col("second").alias("other_product"),
        col("count").alias("shared_sessions"),
        (col("count") / union_count()).alias("similarity"),
    )
    most_similar = top_k(
        symmetrize_pairs(pairs, "product_id", "other_product"),
        ["product_id"],
        [desc("similarity"), "other_product"],
        k,
    )
    return most_similar.select(
        "product_id", "rank", "other_product", "shared_sessions", "similarity"
    )


def viewed_then_bought(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products bought at or after each product's view in the same session."""
    return materialize_in_small_tasks(
        lambda df: _rank_purchases_after_view(df, k), events
    )


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities for consecutive views of different products."""
    views = with_previous_row(
        filter_timestamped_events(events, VIEW),
        ["session_id"],
        ["event_time", "product_id"],
    )
    view_pairs = views.select(
        col("previous.product_id").alias("from_product"),
        col("product_id").alias("to_product"),
    )
    transitions = (
        view_pairs.filter(col("from_product") != col("to_product"))
        .groupBy("from_product", "to_product")
        .agg(count("*").alias("transitions"))
    )
    outgoing_totals = transitions.groupBy("from_product").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup(transitions, outgoing_totals, ["from_product"]).select(
        *transitions.columns, (col("transitions") / col("leaving")).alias("probability")
    )


def product_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per product at each stage of the ordered view-cart-purchase funnel."""
    viewed = materialize(
        _get_first_view_last_purchase(events).filter(not_null("viewed_at"))
    )
    carted = (
        lookup(filter_timestamped_events(events, CART), viewed, SESSION_PRODUCT)
        .filter(col("event_time") >= col("viewed_at"))
        .groupBy(*SESSION_PRODUCT)
        .agg(bool_or(col("bought_at") >= col("event_time")).alias("bought"))
    )
    steps = union_by_name(
        viewed.select("product_id", lit(VIEW).alias("step")),
        carted.select("product_id", lit(CART).alias("step"), "bought"),
    )
    funnel = steps.groupBy("product_id").agg(
        count_if(col("step") == VIEW).alias("viewed"),
        count_if(col("step") == CART).alias("carted"),
        count_if("bought").alias("purchased"),
    )
    return funnel.withColumns(
        {
            "cart_rate": col("carted") / col("viewed"),
            "purchase_rate": try_divide("purchased", "carted"),
        }
    )


def trending_products(events: DataFrame, n: int = 20) -> DataFrame:
    """Return each week's top ``n`` products by week-over-week gain in weighted event score."""
    weekly_scores = (
        get_weighted_product_events(events)
        .groupBy(to_week_start("event_time").alias("week_start"), "product_id")
        .agg(F.sum("weight").alias("score"))
    )
    previous_week_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_scores.withColumn(
            "previous_score",
            coalesce(F.sum("score").over(previous_week_window), lit(0)),
        )
        .withColumn("gain", col("score") - col("previous_score"))
        .filter(col("gain") > 0)
    )
    return top_k(trending, ["week_start"], [desc("gain"), "product_id"], n).select(
        "week_start", "rank", "product_id", "score", "previous_score", "gain"
    )


def _rank_purchases_after_view(events: DataFrame, k: int) -> DataFrame:
    event_times = materialize(_get_first_view_last_purchase(events))
    views = event_times.filter(not_null("viewed_at")).select(
        "session_id", col("product_id").alias("viewed_product"), "viewed_at"
    )
    purchases = event_times.filter(not_null("bought_at")).select(
        "session_id", col("product_id").alias("bought_product"), "bought_at"
    )
    pair_counts, skipped_views = Pairing(
        PairingSide(views, ["viewed_product"]),
        PairingSide(purchases, ["bought_product"]),
        ["session_id"],
        col("viewed_at") <= col("bought_at"),
    ).count_shared()
    skipped_pairs = _find_later_purchase_candidates(
        skipped_views, purchases, k
    ).withColumn("count", lit(1))
    candidates = (
        union_by_name(pair_counts, skipped_pairs)
        .groupBy("viewed_product", "bought_product")
        .agg(F.max("count").alias("sessions"))
    )
    top_purchases = top_k(
        candidates, ["viewed_product"], [desc("sessions"), "bought_product"], k
    )
    return lookup(
        top_purchases, views.groupBy("viewed_product").count(), ["viewed_product"]
    ).select(
        "viewed_product",
        "rank",
        "bought_product",
        "sessions",
        (col("sessions") / col("count")).alias("share"),
    )


def _get_first_view_last_purchase(events: DataFrame) -> DataFrame:
    event_time = col("event_time")
    return (
        filter_timestamped_events(events, VIEW, PURCHASE)
        .groupBy(*SESSION_PRODUCT)
        .agg(
            F.min(when(is_event(VIEW), event_time)).alias("viewed_at"),
            F.max(when(is_event(PURCHASE), event_time)).alias("bought_at"),
        )
    )


def _find_later_purchase_candidates(
    views: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return a bounded set of products bought at or after each view in the same session.

    The set always includes the ``k`` lowest product ids. For two distinct numbers, the bit after
    their common binary prefix is 1 in the larger and 0 in the smaller. Each purchase is therefore
    indexed by the prefix before every 1 bit of its timestamp, keeping the ``k`` lowest ids per
    prefix, and each view probes the prefix before every 0 bit of its own. This turns the range
    join into an equi-join that is linear in the session size.
    """

    def explode_prefixes(micros: Column, bit_value: int) -> Column:
        unsigned_micros = micros + 2 ** (_TIME_BITS - 1)
        bit_positions = sequence(lit(0), lit(_TIME_BITS - 1))
        prefixes = transform(
            F.filter(
                bit_positions, lambda bit: bit_get(unsigned_micros, bit) == bit_value
            ),
            lambda bit: struct(
                bit.alias("bit"),
                call_function("shiftright", unsigned_micros, bit + 1).alias("prefix"),
            ),
        )
        return inline(prefixes)

    join_keys = ["session_id", "bit", "prefix"]
    view_prefixes = views.select(
        "*", explode_prefixes(to_epoch_micros("viewed_at") - 1, 0)
    )
    session_purchases = lookup(
        purchases, views.select("session_id").distinct(), ["session_id"]
    )
    purchase_prefixes = top_k(
        session_purchases.select(
            "*", explode_prefixes(to_epoch_micros("bought_at"), 1)
        ),
        join_keys,
        ["bought_product"],
        k,
    )
    # Force a sort-merge join to avoid a broadcast: Spark underestimates both sides by about 30x.
    return lookup(view_prefixes, purchase_prefixes.hint("merge"), join_keys).select(
        "viewed_product", "bought_product"
    )
