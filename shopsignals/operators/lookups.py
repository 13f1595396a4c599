"""Batch lookups against the profile and pair stores.

Each result is computed once per user or item and then joined to the requests, so a hot item is
ranked only once no matter how often it is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from shopsignals.operators.affinity import (
    profile_product_ids,
    get_popular_products,
    explode_profiles,
)
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import collect_in_rank_order, top_k

MAX_RESULTS = 5

# Discount check outcomes. Callers depend on these exact strings.
GRANT_DISCOUNT = "HIGH_DISCOUNT"
SEND_REMINDER = "STANDARD_REMINDER"

REQUEST_KINDS = ("recommend", "discount", "together", "interested")
FOUND = "found"
NOT_FOUND = "not_found"
UNKNOWN_KIND = "unknown_kind"


def filter_requests_by_kind(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` for requests of one kind, deduplicating retries."""
    return (
        requests.filter(col("request_kind") == kind)
        .select("request_id", *columns)
        .distinct()
    )


def create_single_request(
    spark: SparkSession,
    kind: str,
    user_id: str | None = None,
    item_id: str | None = None,
) -> DataFrame:
    """Create a one-row request DataFrame for looking up a single user or item."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(kind).alias("request_kind"),
        lit(user_id).cast("string").alias("user_id"),
        lit(item_id).cast("string").alias("item_id"),
    )


def get_top_partners(pairs: DataFrame, k: int = MAX_RESULTS) -> DataFrame:
    """Rank each item's top ``k`` partners by pair count, treating stored pairs as symmetric."""
    directed_pairs = array_distinct(
        array(
            struct(col("item_a").alias("item_id"), col("item_b").alias("other_item")),
            struct(col("item_b").alias("item_id"), col("item_a").alias("other_item")),
        )
    )
    partners = pairs.select(inline(directed_pairs), "pair_count")
    return top_k(partners, ["item_id"], [desc("pair_count"), "other_item"], k)


def recommendations(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return profile products in stored order for 'recommend' requests, omitting unknown users."""
    matched_requests = lookup(
        filter_requests_by_kind(requests, "recommend", "user_id"), profiles, ["user_id"]
    )
    return explode_profiles(matched_requests).select(
        "request_id", "user_id", "rank", "product_id", "score"
    )


def recommend_with_fallback(
    requests: DataFrame, profiles: DataFrame, k: int = MAX_RESULTS
) -> DataFrame:
    """Return ``k`` products per 'recommend' request, padding the profile with popular products."""
    popular_ids = (
        get_popular_products(profiles, k)
        .agg(collect_in_rank_order(col("product_id")))
        .scalar()
    )
    enriched_requests = lookup(
        filter_requests_by_kind(requests, "recommend", "user_id"),
        profiles,
        ["user_id"],
        "left",
    )
    recommended = enriched_requests.select(
        "request_id", profile_product_ids().alias("own")
    ).withColumn("offer", F.slice(array_distinct(concat("own", popular_ids)), 1, k))
    return recommended.select(
        "*", posexplode("offer").alias("position", "product_id")
    ).select(
        "request_id",
        (col("position") + 1).alias("rank"),
        "product_id",
        when(col("position") < size("own"), "profile")
        .otherwise("popular")
        .alias("source"),
    )


def decide_discounts(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a discount ``decision`` for each ``user_id`` and ``item_id``.

    Users without a profile get a null decision, whereas the campaign defaults to a reminder.
    """
    profile_products = profiles.select("user_id", profile_product_ids().alias("listed"))
    decision = when(array_contains("listed", col("item_id")), GRANT_DISCOUNT).when(
        col("listed").isNotNull(), SEND_REMINDER
    )
    return lookup(requests, profile_products, ["user_id"], "left").select(
        *requests.columns, decision.alias("decision")
    )


def discount_decisions(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decide 'discount' requests by whether the item is among the user's top products."""
    return decide_discounts(
        filter_requests_by_kind(requests, "discount", "user_id", "item_id"), profiles
    )


def bought_together(
    requests: DataFrame, pairs: DataFrame, k: int = MAX_RESULTS
) -> DataFrame:
    """Return the top ``k`` co-purchased items for each 'together' request."""
    item_requests = filter_requests_by_kind(requests, "together", "item_id")
    return lookup(item_requests, get_top_partners(pairs, k), ["item_id"]).select(
        "request_id", "item_id", "rank", "other_item", col("pair_count").alias("count")
    )


def get_top_users_per_item(profiles: DataFrame, k: int = MAX_RESULTS) -> DataFrame:
    """Rank each item's top ``k`` users by score, using its first occurrence in each profile."""
    entries = explode_profiles(
        profiles.withColumn("listed", col("top_products.product_id"))
    )
    first_entries = entries.filter(
        array_position("listed", col("product_id")) == col("rank")
    )
    return top_k(
        first_entries.select(col("product_id").alias("item_id"), "user_id", "score"),
        ["item_id"],
        [desc_nulls_last("score"), "user_id"],
        k,
    )


def interested_users(
    requests: DataFrame, profiles: DataFrame, k: int = MAX_RESULTS
) -> DataFrame:
    """Return the item's top ``k`` users by score for each 'interested' request."""
    item_requests = filter_requests_by_kind(requests, "interested", "item_id")
    return lookup(
        item_requests, get_top_users_per_item(profiles, k), ["item_id"]
    ).select("request_id", "item_id", "rank", "user_id", "score")


def replies(requests: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return exactly one ``status`` and ``answer`` for each request of any kind.

    The answer is an array of ids or of a single decision. It is null for an unknown kind or a user
    or item missing from the stores. A known user with no top products gets an empty array.
    """
    kind = col("request_kind")

    def collect_ids_by_item(topic: str, ranked: DataFrame, id_col: str) -> DataFrame:
        item_groups = ranked.groupBy(
            lit(topic).alias("topic"), col("item_id").alias("subject")
        )
        return item_groups.agg(collect_in_rank_order(col(id_col)).alias("ids"))

    product_ids = coalesce("top_products.product_id", array()).alias("ids")
    lookup_table = union_by_name(
        profiles.select(
            lit("user").alias("topic"), col("user_id").alias("subject"), product_ids
        ),
        collect_ids_by_item("together", get_top_partners(pairs), "other_item"),
        collect_ids_by_item("interested", get_top_users_per_item(profiles), "user_id"),
    )
    is_user_request = kind.isin("recommend", "discount")
    unique_requests = requests.select(
        "request_id", "request_kind", "user_id", "item_id"
    ).distinct()
    unique_requests = unique_requests.withColumns(
        {
            "topic": when(is_user_request, "user").when(
                kind.isin(*REQUEST_KINDS), kind
            ),
            "subject": when(is_user_request, col("user_id")).otherwise(col("item_id")),
        }
    )
    is_found = col("ids").isNotNull()
    failure_status = when(col("topic").isNull(), UNKNOWN_KIND).otherwise(NOT_FOUND)
    status = when(is_found, FOUND).otherwise(failure_status)
    is_in_profile = array_contains("ids", col("item_id"))
    decision = array(when(is_in_profile, GRANT_DISCOUNT).otherwise(SEND_REMINDER))
    answer = when(is_found & (kind == "discount"), decision).otherwise(col("ids"))
    return lookup(unique_requests, lookup_table, ["topic", "subject"], "left").select(
        "request_id", "request_kind", status.alias("status"), answer.alias("answer")
    )
