"""Point-in-time profiles and campaigns as of the end of each load week.

Multiple weeks are computed in one pass instead of one run per week. Every window partition holds
at most one row per week, so its size is bounded by the number of weeks rather than data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from shopsignals.functions.events import PURCHASE, is_event, not_null
from shopsignals.functions.numbers import sums
from shopsignals.functions.times import to_week_start
from shopsignals.operators.abandonment import filter_cart_events
from shopsignals.operators.affinity import (
    PROFILE_LENGTH,
    USER_PRODUCT,
    profile_sort_order,
    get_weighted_events,
)
from shopsignals.operators.campaign import campaign_flag
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import top_k


def compute_weekly_score_deltas(events: DataFrame) -> DataFrame:
    """Compute the ``score`` increment per user, product and load ``week``."""
    weekly_groups = get_weighted_events(events).groupBy(
        *USER_PRODUCT, to_week_start("load_date").alias("week")
    )
    return weekly_groups.agg(F.sum("weight").alias("score"))


def compute_weekly_top_products(
    score_deltas: DataFrame, k: int = PROFILE_LENGTH
) -> DataFrame:
    """Compute each user's top ``products`` for every week (``valid_from``) with a score delta.

    Scores never decrease, so a product outranked by ``k`` others in the week of its last change
    stays outranked. Each week's list can therefore be built from the weekly top ``k`` to date.
    """
    user_product_window = Window.partitionBy(*USER_PRODUCT).orderBy("week")
    window_columns = {
        "score": F.sum("score").over(user_product_window),
        "next": lead("week").over(user_product_window),
    }
    cumulative_scores = score_deltas.withColumns(window_columns).filter(
        ~col("next").eqNullSafe(col("week"))
    )
    sort_key = struct((-col("score")).alias("descending"), "product_id")
    weekly_top_k = (
        top_k(cumulative_scores, ["user_id", "week"], profile_sort_order(), k)
        .groupBy("user_id", "week")
        .agg(collect_list(sort_key).alias("leaders"))
    )

    user_window = Window.partitionBy("user_id").orderBy("week")
    ranking = sort_array(flatten(collect_list("leaders").over(user_window)))
    products = F.slice(array_distinct(ranking["product_id"]), 1, k)
    return weekly_top_k.select(
        "user_id", col("week").alias("valid_from"), products.alias("products")
    )


def build_profile_versions(weekly_profiles: DataFrame) -> DataFrame:
    """Build SCD Type 2 profile versions: one row per change, valid until the next change."""
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    changed_profiles = weekly_profiles.withColumn(
        "before", lag("products").over(user_window)
    ).filter(~col("products").eqNullSafe(col("before")))
    valid_to = lead("valid_from").over(user_window).alias("valid_to")
    return changed_profiles.select("user_id", "valid_from", valid_to, "products")


def get_cart_weeks(events: DataFrame) -> DataFrame:
    """Return add-to-cart events with their load week as ``opened``."""
    return filter_cart_events(events).select(
        "session_id", *USER_PRODUCT, to_week_start("load_date").alias("opened")
    )


def get_first_purchase_weeks(events: DataFrame) -> DataFrame:
    """Return each purchasing session with its earliest purchase load week as ``closed``."""
    sessions = events.filter(is_event(PURCHASE) & not_null("session_id")).groupBy(
        "session_id"
    )
    return sessions.agg(F.min(to_week_start("load_date")).alias("closed"))


def cart_periods(carts: DataFrame, purchase_weeks: DataFrame) -> DataFrame:
    """Return carts open at the end of any week, with ``opened`` and nullable ``closed`` weeks."""
    carts = carts.groupBy("session_id", *USER_PRODUCT).agg(
        F.min("opened").alias("opened")
    )
    checkouts = purchase_weeks.groupBy("session_id").agg(
        F.min("closed").alias("closed")
    )
    return lookup(carts, checkouts, ["session_id"], "left").filter(
        col("closed").isNull() | (col("opened") < col("closed"))
    )


def campaign_changes(carts: DataFrame, profile_versions: DataFrame) -> DataFrame:
    """Compute each week's inserts, updates and deletes relative to the previous week's campaign.

    A cart is open from its load week until that of its session's purchase, and a product is listed
    while a valid profile version contains it. A target's flag can only change at the start or end
    of one of these intervals.
    """
    profile_products = profile_versions.select(
        "*", explode("products").alias("product_id")
    )
    deltas = union_by_name(
        carts.select(*USER_PRODUCT, _interval_to_deltas("opened", "closed", "carts")),
        profile_products.select(
            *USER_PRODUCT, _interval_to_deltas("valid_from", "valid_to", "listings")
        ),
    )
    weekly_deltas = (
        deltas.filter(not_null("week_start"))
        .groupBy(*USER_PRODUCT, "week_start")
        .agg(*sums("carts", "listings"))
    )
    user_product_window = Window.partitionBy(*USER_PRODUCT).orderBy("week_start")
    flag = when(
        F.sum("carts").over(user_product_window) > 0,
        campaign_flag(F.sum("listings").over(user_product_window) > 0),
    )
    states = weekly_deltas.withColumn("new_flag", flag).withColumn(
        "old_flag", lag("new_flag").over(user_product_window)
    )
    change_type = (
        when(col("old_flag").isNull(), "insert")
        .when(col("new_flag").isNull(), "delete")
        .otherwise("update")
    )
    return states.filter(~col("new_flag").eqNullSafe(col("old_flag"))).select(
        "week_start", *USER_PRODUCT, change_type.alias("change"), "old_flag", "new_flag"
    )


def replay_changes(changes: DataFrame) -> DataFrame:
    """Return the campaign state after applying all changes in order."""
    latest_changes = top_k(changes, USER_PRODUCT, [desc("week_start")], 1)
    return latest_changes.filter(not_null("new_flag")).select(
        *USER_PRODUCT, col("new_flag").alias("campaign_flag")
    )


def _interval_to_deltas(start_col: str, end_col: str, delta_col: str) -> Column:
    """Explode an interval into two rows: a delta of +1 at its start and -1 at its exclusive end."""
    return inline(
        array(
            struct(col(start_col).alias("week_start"), lit(1).alias(delta_col)),
            struct(col(end_col).alias("week_start"), lit(-1).alias(delta_col)),
        )
    )
