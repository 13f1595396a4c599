"""Abandoned cart campaign: discount and reminder targeting, and conversion attribution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shopsignals.functions.events import EVENT_WEIGHTS, counts_by_type, not_null
from shopsignals.functions.numbers import percent, total
from shopsignals.functions.times import to_week_start
from shopsignals.operators.abandonment import (
    get_latest_abandonments,
    get_purchased_products,
    get_timestamped_purchases,
)
from shopsignals.operators.affinity import (
    PROFILE_LENGTH,
    USER_PRODUCT,
    profile_sort_order,
    get_profile_products,
    get_weighted_events,
)
from shopsignals.operators.lookups import get_top_partners
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ordered import as_of_join
from shopsignals.plans.ranking import top_k

# The two campaign flags, spelled as marketing expects them.
HIGH_DISCOUNT = "High_Discount"
STANDARD_REMINDER = "Standard_Reminder"
CAMPAIGN_FLAGS = (HIGH_DISCOUNT, STANDARD_REMINDER)

# Attribution window: how long after a send a purchase can be attributed to it.
RESPONSE_WINDOW = dt.timedelta(days=7)


def get_campaign_targets(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``product_id`` of abandoned carts."""
    return get_latest_abandonments(events).select(*USER_PRODUCT)


def campaign_flag(is_discount_eligible: Column) -> Column:
    """Map discount eligibility to a campaign flag, treating null as ineligible."""
    return when(is_discount_eligible, HIGH_DISCOUNT).otherwise(STANDARD_REMINDER)


def flag_targets(
    targets: DataFrame, profiles: DataFrame, unique: bool = False
) -> DataFrame:
    """Add ``campaign_flag``: a discount if the product is in the user's profile, at any score.

    Users without a profile or product list get a reminder. Set ``unique`` if targets have one row
    per user and product: the join key can't be skewed, so a plain join reuses their partitioning.
    """
    profile_products = get_profile_products(profiles).withColumn("listed", lit(True))
    join_targets = targets.join if unique else partial(lookup, targets)
    return join_targets(profile_products, USER_PRODUCT, "left").select(
        *targets.columns, campaign_flag(col("listed")).alias("campaign_flag")
    )


def build_campaign(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each user and abandoned product with its ``campaign_flag``."""
    return flag_targets(get_campaign_targets(events), profiles, unique=True)


def compute_segment_sizes(campaign: DataFrame) -> DataFrame:
    """Return the count and percentage of targets per flag, including flags with no targets."""
    segments = [
        struct(
            lit(flag).alias("campaign_flag"),
            count_if(col("campaign_flag") == flag).alias("abandoners"),
            count("*").alias("total"),
        )
        for flag in CAMPAIGN_FLAGS
    ]
    sizes = campaign.agg(array(*segments).alias("segments")).select(inline("segments"))
    return sizes.withColumn("pct", percent("abandoners", "total"))


def get_open_targets(
    events: DataFrame, profiles: DataFrame, sends: DataFrame
) -> DataFrame:
    """Return flagged, timestamped abandonments with no purchase or send at or after that time."""
    follow_ups = union_by_name(
        get_timestamped_purchases(events).withColumnRenamed("purchased_at", "at"),
        sends.select(*USER_PRODUCT, col("sent_at").alias("at")),
    )
    latest_follow_ups = follow_ups.groupBy(*USER_PRODUCT).agg(
        F.max("at").alias("followed_up_at")
    )
    open_targets = (
        get_latest_abandonments(events)
        .filter(not_null("abandoned_at"))
        .join(latest_follow_ups, USER_PRODUCT, "left")
        .filter(coalesce(col("followed_up_at") < col("abandoned_at"), lit(True)))
    )
    flagged = flag_targets(open_targets, profiles, unique=True)
    return flagged.select(*USER_PRODUCT, "campaign_flag", "abandoned_at")


def select_best_target_per_recipient(
    recipient_col: str, targets: DataFrame
) -> DataFrame:
    """Select one target per recipient, preferring discounts and then the latest abandonment."""
    is_discount = col("campaign_flag") == HIGH_DISCOUNT
    priority = [is_discount.desc(), desc("abandoned_at"), "product_id", "user_id"]
    return top_k(targets, [recipient_col], priority, 1).drop("rank")


def attribute_purchases_to_sends(
    sends: DataFrame, events: DataFrame, window: dt.timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return each sent message with the number of ``purchases`` attributed to it.

    Uses last-touch attribution: a purchase is attributed to the latest send for the same user and
    product in the preceding ``window``. Ties are broken by the highest ``send_id``.
    """
    sent_messages = sends.filter(not_null("sent_at"))
    touchpoints = sent_messages.groupBy(*USER_PRODUCT, "sent_at").agg(
        F.max("send_id").alias("send_id")
    )
    purchases_per_send = (
        as_of_join(
            get_timestamped_purchases(events),
            touchpoints,
            USER_PRODUCT,
            ("purchased_at", "sent_at"),
        )
        .filter(col("purchased_at") <= col("match.sent_at") + lit(window))
        .groupBy(col("match.send_id").alias("send_id"))
        .agg(count("*").alias("purchases"))
    )
    return sent_messages.join(purchases_per_send, "send_id", "left").fillna(
        {"purchases": 0}
    )


def compute_weekly_conversion(attributed_sends: DataFrame) -> DataFrame:
    """Aggregate sends, conversions and attributed purchases by week and campaign flag."""
    weekly_totals = attributed_sends.groupBy(
        to_week_start("sent_at").alias("week_start"), "campaign_flag"
    ).agg(
        count("*").alias("sends"),
        count_if(col("purchases") > 0).alias("converted_sends"),
        total("purchases").alias("purchases"),
    )
    return weekly_totals.withColumn(
        "conversion_rate", col("converted_sends") / col("sends")
    )


def build_addon_offers(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Select each target's top co-purchased product in ``pairs`` that the user hasn't bought."""
    partners = get_top_partners(pairs).select(
        col("item_id").alias("product_id"),
        col("other_item").alias("addon_item"),
        "pair_count",
        "rank",
    )
    purchased = (
        get_purchased_products(events)
        .toDF("user_id", "addon_item")
        .withColumn("owned", lit(True))
    )
    offers = lookup(get_campaign_targets(events), partners, ["product_id"], "left")
    offers = lookup(offers, purchased, ["user_id", "addon_item"], "left")
    is_eligible = (col("addon_item") != col("product_id")) & col("owned").isNull()
    best_offer = F.min(when(is_eligible, struct("rank", "addon_item", "pair_count")))
    return (
        offers.groupBy(*USER_PRODUCT)
        .agg(best_offer.alias("best"))
        .select(*USER_PRODUCT, "best.addon_item", "best.pair_count")
    )


def compute_weight_sensitivity(
    events: DataFrame,
    weightings: Sequence[tuple[int, int, int]] = ((1, 3, 5), (1, 1, 1), (1, 5, 10)),
    profile_lengths: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count discounts for each combination of (view, cart, purchase) weights and profile length.

    ``changed`` counts the targets whose flag differs from the baseline under the default settings.
    Events are aggregated once, regardless of how many settings are compared.
    """

    def format_label(weighting: Sequence[int]) -> str:
        return "-".join(map(str, weighting))

    default_weights = tuple(EVENT_WEIGHTS.values())
    weights_by_label = {
        format_label(weighting): weighting
        for weighting in (default_weights, *weightings)
    }
    variants = [
        struct(
            lit(label).alias("weights"),
            (
                col("views") * view + col("carts") * cart + col("purchases") * purchase
            ).alias("score"),
        )
        for label, (view, cart, purchase) in weights_by_label.items()
    ]
    event_counts = (
        get_weighted_events(events).groupBy(*USER_PRODUCT).agg(*counts_by_type())
    )
    scores = event_counts.select(*USER_PRODUCT, inline(array(*variants)))
    ranks = (
        top_k(
            scores,
            ["weights", "user_id"],
            profile_sort_order(),
            max(PROFILE_LENGTH, *profile_lengths),
        )
        .groupBy(*USER_PRODUCT)
        .agg(
            *(
                F.min(when(col("weights") == w, col("rank"))).alias(w)
                for w in weights_by_label
            )
        )
    )

    def is_discounted(weighting: Sequence[int], length: int) -> Column:
        return coalesce(col(format_label(weighting)) <= length, lit(False))

    baseline_discounted = is_discounted(default_weights, PROFILE_LENGTH)
    outcomes = [
        struct(
            lit(format_label(weighting)).alias("weights"),
            lit(length).alias("top_k"),
            count("*").alias("abandoners"),
            count_if(is_discounted(weighting, length)).alias("high_discount"),
            count_if(is_discounted(weighting, length) != baseline_discounted).alias(
                "changed"
            ),
        )
        for weighting in weightings
        for length in profile_lengths
    ]
    targets = get_campaign_targets(events).join(ranks, USER_PRODUCT, "left")
    return targets.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def assign_arms(
    targets: DataFrame, control_share: float = 0.1, trial: str = "cart"
) -> DataFrame:
    """Add the experiment ``arm``, either 'control' or 'treated'.

    Assignment hashes only the user id and the ``trial`` name, so it is stable across runs as users
    are added or removed. A new trial name samples a new control group.
    """
    normalized_hash = xxhash64(lit(trial), "user_id") / 2.0**64 + 0.5
    return targets.withColumn(
        "arm", when(normalized_hash < control_share, "control").otherwise("treated")
    )
