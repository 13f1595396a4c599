"""Recommendations built from user profiles and product pairs, with backtests for both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shopsignals.functions.events import not_null
from shopsignals.functions.numbers import total
from shopsignals.operators.abandonment import get_purchased_products
from shopsignals.operators.affinity import (
    PROFILE_LENGTH,
    USER_PRODUCT,
    get_profile_products,
    profile_product_ids,
    compute_product_scores,
    explode_profiles,
    top_products,
)
from shopsignals.operators.baskets import (
    basket_lines,
    compute_basket_sizes,
    product_partners,
)
from shopsignals.operators.lookups import get_top_partners
from shopsignals.operators.periods import is_held_out
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize
from shopsignals.plans.sizing import materialize_in_small_tasks

# Approximate fan-out per profile in one iteration of the similar-user search.
_SUBSETS_PER_LIST = 20


def recommend_cross_sell(
    profiles: DataFrame, pairs: DataFrame, events: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend each user the top ``k`` products co-purchased with those in their profile.

    Each profile product contributes its score times the pair count to each of its top partners.
    Products the user has already purchased or has in their profile are excluded.
    """
    profile_entries = explode_profiles(profiles).filter(not_null("product_id", "score"))
    candidates = lookup(
        profile_entries.select("user_id", col("product_id").alias("item_id"), "score"),
        get_top_partners(pairs),
        ["item_id"],
    )
    candidate_scores = candidates.groupBy(
        "user_id", col("other_item").alias("product_id")
    ).agg(F.sum(col("score") * col("pair_count")).alias("points"))
    eligible = candidate_scores.join(
        union_by_name(get_profile_products(profiles), get_purchased_products(events)),
        USER_PRODUCT,
        "left_anti",
    )
    recommendations = top_k(eligible, ["user_id"], [desc("points"), "product_id"], k)
    return recommendations.select("user_id", "rank", "product_id", "points")


def find_similar_users(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` most similar users, by most ``shared`` products, then smallest id.

    A self-join on product would be quadratic for a best seller. However, a top match who shares
    the product set S must be among the first ``k + 1`` users whose profiles contain S, since those
    would otherwise rank higher. Each distinct product list is therefore compared with only that
    many users per subset. Subsets are extended one product at a time, until no more than
    ``k + 1`` users match.
    """
    users = profiles.select(
        "user_id", sort_array(profile_product_ids()).alias("products")
    )
    return materialize_in_small_tasks(
        lambda df: _rank_similar_users(df, k), users, _SUBSETS_PER_LIST
    )


def find_related_by_hops(pairs: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return the items reachable from each product via top partners, with the minimum ``hops``.

    Each product has at most five outgoing edges, so the result is linear in the number of products.
    """
    edges = materialize(
        get_top_partners(pairs).select(
            col("item_id").alias("related_item"), "other_item"
        )
    )
    frontier = edges.toDF("product_id", "related_item")
    reached = [frontier.withColumn("hops", lit(1))]
    for hops in range(2, max_hops + 1):
        next_hop = lookup(frontier, edges, ["related_item"])
        frontier = next_hop.select(
            "product_id", col("other_item").alias("related_item")
        ).distinct()
        reached.append(frontier.withColumn("hops", lit(hops)))
    return (
        union_by_name(*reached)
        .filter(col("product_id") != col("related_item"))
        .groupBy("product_id", "related_item")
        .agg(F.min("hops").alias("hops"))
    )


def backtest_profiles(events: DataFrame, max_k: int = PROFILE_LENGTH) -> DataFrame:
    """Evaluate how well users' top k products predict holdout purchases, for k = 1 to ``max_k``.

    Products are ranked on events before the holdout period. ``hit_rate`` is the fraction of users
    with a predicted purchase, and ``recall`` is the fraction of purchases that were predicted.
    """
    is_holdout = is_held_out(events)
    ranked = materialize(
        top_products(compute_product_scores(events.filter(~is_holdout)), max_k)
    )
    k_values = range(1, max_k + 1)
    user_hits = (
        get_purchased_products(events.filter(is_holdout))
        .join(ranked, USER_PRODUCT, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("targets"),
            *(count_if(col("rank") <= k).alias(f"hits_{k}") for k in k_values),
        )
        .join(ranked.filter(col("rank") == 1), "user_id", "left_semi")
    )
    metrics = [
        struct(
            lit(k).alias("k"),
            count("*").alias("users"),
            total(f"hits_{k}").alias("hits"),
            try_divide(count_if(col(f"hits_{k}") > 0), count("*")).alias("hit_rate"),
            try_divide(F.sum(f"hits_{k}"), F.sum("targets")).alias("recall"),
        )
        for k in k_values
    ]
    return user_hits.agg(array(*metrics).alias("results")).select(inline("results"))


def backtest_partners(events: DataFrame, max_k: int = 5) -> DataFrame:
    """Evaluate how well products' top k partners predict holdout baskets, for k = 1 to ``max_k``.

    Partners are ranked on events before the holdout period. Each product in a holdout basket of
    two or more is one trial, and a hit if the basket also contains one of its top k partners.
    """
    is_holdout = is_held_out(events)
    partners = product_partners(events.filter(~is_holdout), max_k).select(
        "product_id", posexplode("partners.product_id").alias("position", "partner")
    )
    holdout_lines = materialize(basket_lines(events.filter(is_holdout)))
    trials = lookup(
        holdout_lines, compute_basket_sizes(holdout_lines), ["session_id"], "left_semi"
    )
    actuals = holdout_lines.withColumnRenamed("product_id", "partner").withColumn(
        "hit", lit(True)
    )
    predictions = lookup(trials, partners, ["product_id"], "left")
    first_hits = (
        lookup(predictions, actuals, ["session_id", "partner"], "left")
        .groupBy("session_id", "product_id")
        .agg(F.min(when(col("hit"), col("position") + 1)).alias("rank"))
    )
    metrics = [
        struct(
            lit(k).alias("k"),
            count("*").alias("trials"),
            count_if(col("rank") <= k).alias("hits"),
        )
        for k in range(1, max_k + 1)
    ]
    counts = first_hits.agg(array(*metrics).alias("results")).select(inline("results"))
    return counts.withColumn("hit_rate", try_divide("hits", "trials"))


def _rank_similar_users(users: DataFrame, k: int) -> DataFrame:
    users_by_products = top_k(users, ["products"], ["user_id"], k + 1).groupBy(
        "products"
    )
    frontier = users_by_products.agg(collect_list("user_id").alias("owners"))
    frontier = frontier.withColumns(
        {"subset": array().cast("array<string>"), "last": lit(-1)}
    )

    # Count each pair once: under its full intersection, or the prefix where extension stops.
    common_products = array_intersect("products", "other_products")
    is_terminal_prefix = ~col("crowded") & (
        F.slice("common", 1, size("subset")) == col("subset")
    )
    is_canonical_subset = (size("common") == size("subset")) | is_terminal_prefix

    candidates = []
    while not candidates or not frontier.isEmpty():
        subsets = materialize(_extend_subsets(frontier))
        subset_matches = materialize(
            lookup(subsets, _get_first_users_per_subset(subsets, k + 1), ["subset"])
        )
        candidate_pairs = subset_matches.select(
            "products", "subset", "crowded", inline("leaders")
        )
        unique_pairs = candidate_pairs.withColumn("common", common_products).filter(
            is_canonical_subset
        )
        candidates.append(
            unique_pairs.selectExpr("products", "other_user", "size(common) AS shared")
        )
        frontier = subset_matches.filter("crowded").drop("leaders", "crowded")

    similarity_order = [desc("shared"), "other_user"]
    top_candidates = top_k(
        union_by_name(*candidates), ["products"], similarity_order, k + 1
    ).drop("rank")
    user_pairs = lookup(users, top_candidates, ["products"]).filter(
        col("user_id") != col("other_user")
    )
    similar_users = top_k(user_pairs, ["user_id"], similarity_order, k)
    return similar_users.select("user_id", "rank", "other_user", "shared")


def _get_first_users_per_subset(subsets: DataFrame, n: int) -> DataFrame:
    """Return one row per subset: its first ``n`` users, their products, and whether more exist."""
    subset_users = subsets.select("subset", "products", explode("owners"))
    subset_users = subset_users.toDF("subset", "other_products", "other_user")
    user_entry = when(col("rank") <= n, struct("other_user", "other_products"))
    users_by_subset = top_k(subset_users, ["subset"], ["other_user"], n + 1).groupBy(
        "subset"
    )
    return users_by_subset.agg(
        collect_list(user_entry).alias("leaders"), (count("*") > n).alias("crowded")
    )


def _extend_subsets(subsets: DataFrame) -> DataFrame:
    """Extend each ``subset`` by one product, with a row per product after position ``last``."""
    exploded = subsets.select(
        "*", posexplode("products").alias("position", "product_id")
    )
    return exploded.filter(col("position") > col("last")).select(
        "products",
        "owners",
        array_append("subset", col("product_id")).alias("subset"),
        col("position").alias("last"),
    )
