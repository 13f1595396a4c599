"""User-product affinity scores and the user profiles built from them.

A score is the sum of event weights over all sessions, including duplicate rows. A profile lists a
user's top-scoring products; ties are broken by ascending product id, so profiles are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from shopsignals.functions.events import (
    EVENT_WEIGHTS,
    event_weight,
    is_event,
    not_empty,
    not_null,
)
from shopsignals.functions.numbers import percent, total
from shopsignals.functions.times import activity_date
from shopsignals.operators.periods import get_latest_load_date
from shopsignals.plans.joins import lookup, cross_join_single_rows
from shopsignals.plans.ordered import rank_within_groups
from shopsignals.plans.ranking import SortOrder, collect_in_rank_order, top_k, top_n
from shopsignals.plans.scratch import materialize

PROFILE_LENGTH = 5
USER_PRODUCT = ["user_id", "product_id"]


def is_scored(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return whether an event is scored: it has a user, a product and a positive weight."""
    scored_types = [event_type for event_type, weight in weights.items() if weight > 0]
    return is_event(*scored_types) & not_null(*USER_PRODUCT)


def get_weighted_events(
    log: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the events that contribute to a score, with their ``weight``."""
    return log.filter(is_scored(weights)).withColumn("weight", event_weight(weights))


def aggregate_scores(
    log: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Compute the ``score`` and the number of ``events`` for each user-product pair."""
    pairs = get_weighted_events(log, weights).groupBy(*USER_PRODUCT)
    return pairs.agg(F.sum("weight").alias("score"), count("*").alias("events"))


def compute_product_scores(
    log: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Compute the ``score`` for each user-product pair."""
    return aggregate_scores(log, weights).drop("events")


def profile_sort_order() -> SortOrder:
    """Return the sort order of products within a profile."""
    return [desc("score"), "product_id"]


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add each score's ``rank`` among the user's products."""
    return rank_within_groups(materialize(scores), ["user_id"], profile_sort_order())


def top_products(scores: DataFrame, k: int = PROFILE_LENGTH) -> DataFrame:
    """Return each user's top ``k`` scores as flat rows with their ``rank``."""
    return top_k(scores, ["user_id"], profile_sort_order(), k)


def build_profiles(scores: DataFrame, k: int = PROFILE_LENGTH) -> DataFrame:
    """Build one row per user with a ``top_products`` array in rank order."""
    entries = collect_in_rank_order(struct("product_id", "score"))
    return top_products(scores, k).groupBy("user_id").agg(entries.alias("top_products"))


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into flat rows. ``rank`` is the 1-based position in the stored array."""
    other_cols = [name for name in profiles.columns if name != "top_products"]
    entries = profiles.select(
        *other_cols, posexplode("top_products").alias("position", "entry")
    )
    return entries.select(*other_cols, "entry.*", (col("position") + 1).alias("rank"))


def profile_product_ids() -> Column:
    """Return a profile's distinct product ids in array order; empty if the array is null."""
    products = array_distinct(array_compact(col("top_products.product_id")))
    return coalesce(products, array().cast("array<string>"))


def get_profile_products(profiles: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``product_id`` pairs in each profile."""
    return profiles.select(
        "user_id", explode(profile_product_ids()).alias("product_id")
    )


def get_popular_products(profiles: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` products that appear in the most profiles, ranked by ``user_count``."""
    product_counts = (
        get_profile_products(profiles)
        .groupBy("product_id")
        .agg(count("*").alias("user_count"))
    )
    return top_n(product_counts, "user_count", ["product_id"], n)


def summarize_affinity_run(
    log: DataFrame, aggregated_scores: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row of metrics for an affinity run, including its ten most popular products.

    The log is only counted, so none of its columns are read.
    """
    most_popular = collect_in_rank_order(struct("product_id", "user_count"))
    metrics = cross_join_single_rows(
        log.agg(count("*").alias("rows")),
        aggregated_scores.agg(
            total("events").alias("valid"), count("*").alias("pairs")
        ),
        profiles.agg(
            count("*").alias("users"), avg(size("top_products")).alias("length")
        ),
        get_popular_products(profiles, 10).agg(most_popular.alias("top_10_products")),
    )
    return metrics.select(
        col("rows").alias("total_rows_processed"),
        col("valid").alias("valid_events"),
        percent("valid", "rows").alias("valid_pct"),
        col("users").alias("unique_users"),
        col("pairs").alias("total_user_product_pairs"),
        col("length").alias("avg_top_products_per_user"),
        "top_10_products",
    )


def compute_recency_scores(log: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Compute the raw ``score`` and an exponentially decayed ``recent_score`` per user and product.

    Age is measured in whole days up to the latest load date; future-dated events from clock skew
    get age 0.
    """
    age_days = greatest(datediff(get_latest_load_date(log), activity_date()), lit(0))
    decayed_weight = col("weight") * F.pow(lit(0.5), age_days / half_life_days)
    return (
        get_weighted_events(log)
        .groupBy(*USER_PRODUCT)
        .agg(
            F.sum("weight").alias("score"), F.sum(decayed_weight).alias("recent_score")
        )
    )


def compute_category_scores(log: DataFrame) -> DataFrame:
    """Compute the ``score`` per user and category, using the category logged with each event."""
    events = get_weighted_events(log).filter(not_empty("category"))
    return events.groupBy("user_id", "category").agg(F.sum("weight").alias("score"))


def category_affinity(log: DataFrame) -> DataFrame:
    """Rank each user's categories and compute their ``share`` of the user's total score."""
    scores = materialize(compute_category_scores(log))
    totals = scores.groupBy("user_id").agg(F.sum("score").alias("total"))
    ranked = rank_within_groups(scores, ["user_id"], [desc("score"), "category"])
    return lookup(ranked, totals, ["user_id"]).select(
        "user_id",
        "category",
        "score",
        (col("score") / col("total")).alias("share"),
        "rank",
    )


def profile_drift(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each user's ``status`` and the number of products a refresh would keep, add and drop."""
    return compute_list_drift(
        fresh.select("user_id", profile_product_ids().alias("fresh")),
        stored.select("user_id", profile_product_ids().alias("stored")),
        "user_id",
    )


def compute_list_drift(fresh: DataFrame, stored: DataFrame, join_key: str) -> DataFrame:
    """Compare each key's ``fresh`` and ``stored`` arrays, which must not contain duplicates.

    The status is 'new' if the stored array is missing, 'inactive' if the fresh one is missing, and
    otherwise 'same' or 'changed'.
    """

    def size_or_zero(products: Column) -> Column:
        return coalesce(array_size(products), lit(0))

    num_kept = size_or_zero(array_intersect("fresh", "stored"))
    num_added = size_or_zero(col("fresh")) - num_kept
    num_dropped = size_or_zero(col("stored")) - num_kept
    status = (
        when(col("stored").isNull(), "new")
        .when(col("fresh").isNull(), "inactive")
        .when(num_added + num_dropped == 0, "same")
        .otherwise("changed")
    )
    return fresh.join(stored, join_key, "full").select(
        join_key,
        status.alias("status"),
        num_kept.alias("kept"),
        num_added.alias("added"),
        num_dropped.alias("dropped"),
    )
