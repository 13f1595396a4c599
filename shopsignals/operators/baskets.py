"""Market basket analysis: products purchased in the same session.

A basket is a set, so repeat purchases of a product count once. Baskets are stored as lines, one row
per session and product, so a bulk order can be distributed across tasks. Purchases with a null
session form one basket that counts towards product support but generates no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    struct,
)

from shopsignals.functions.events import PURCHASE, is_event, not_empty, not_null
from shopsignals.functions.numbers import total
from shopsignals.plans.joins import symmetrize_pairs, lookup, union_by_name
from shopsignals.plans.pairs import Pairing, PairingSide, count_pairs, with_totals
from shopsignals.plans.ranking import collect_in_rank_order, top_k, top_n
from shopsignals.plans.scratch import materialize

PAIR_NAMES = {"first": "product_1", "second": "product_2"}


def get_purchased_items(events: DataFrame) -> DataFrame:
    """Count purchase events as ``rows`` per session and product, including the null session."""
    purchases = events.filter(is_event(PURCHASE) & not_empty("product_id"))
    return purchases.groupBy("session_id", "product_id").agg(count("*").alias("rows"))


def filter_basket_lines(items: DataFrame) -> DataFrame:
    """Keep purchased items with a non-null session, since only those can form pairs."""
    return items.filter(not_null("session_id")).select("session_id", "product_id")


def basket_lines(events: DataFrame) -> DataFrame:
    """Return the distinct ``session_id`` and ``product_id`` of purchases that have both."""
    return filter_basket_lines(get_purchased_items(events))


def build_session_baskets(events: DataFrame, min_size: int = 2) -> DataFrame:
    """Return one row with a sorted product array per basket of at least ``min_size`` products.

    This format is for downstream consumers; no analysis in the library needs baskets as arrays.
    """
    products = sort_array(collect_list("product_id")).alias("products")
    baskets = get_purchased_items(events).groupBy("session_id").agg(products)
    return baskets.withColumn("basket_size", size("products")).filter(
        col("basket_size") >= min_size
    )


def compute_basket_sizes(lines: DataFrame) -> DataFrame:
    """Return the ``size`` of each basket that has at least two products."""
    return (
        lines.groupBy("session_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= 2)
    )


def summarize_baskets(items: DataFrame) -> DataFrame:
    """Return one row with the number of purchase events and multi-product baskets in ``items``."""
    baskets = items.groupBy("session_id").agg(
        F.sum("rows").alias("rows"), count("*").alias("size")
    )
    return baskets.agg(
        total("rows").alias("purchase_events"),
        count_if(col("size") >= 2).alias("multi_product_sessions"),
    )


def compute_product_support(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of multi-product baskets that contain each product.

    Subtracts single-product baskets from each product's total to avoid a join on the session.
    """
    single_product_baskets = (
        lines.groupBy("session_id")
        .agg(count("*").alias("size"), F.min("product_id").alias("product_id"))
        .filter(col("size") == 1)
    )
    count_deltas = union_by_name(
        lines.select("product_id", lit(1).alias("count")),
        single_product_baskets.select("product_id", lit(-1).alias("count")),
    )
    return (
        count_deltas.groupBy("product_id")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def count_product_pairs(lines: DataFrame, min_count: int = 1) -> DataFrame:
    """Return each pair ``product_1 < product_2`` with the ``count`` of baskets containing both."""
    return count_pairs(lines, "session_id", "product_id", min_count).withColumnsRenamed(
        PAIR_NAMES
    )


def filter_lines_by_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the basket lines whose product is in ``products``."""
    return lookup(lines, products.select("product_id"), ["product_id"], "left_semi")


def top_pairs(lines: DataFrame, support: DataFrame, n: int = 100) -> DataFrame:
    """Rank the top ``n`` pairs by basket count, without counting the long tail of pairs.

    Pairs among the best sellers give a lower bound on the n-th highest count. A pair's count cannot
    exceed either product's support, so products below that bound are pruned before pairing.
    """

    def rank_top_pairs(pairs: DataFrame) -> DataFrame:
        return top_n(pairs, "count", ["product_1", "product_2"], n)

    best_sellers = support.orderBy(desc("count"), "product_id").limit(n + 1)
    best_seller_pairs = rank_top_pairs(
        _count_bounded_basket_pairs(filter_lines_by_products(lines, best_sellers))
    )
    nth_pair = best_seller_pairs.filter(col("rank") == n).first()
    min_support = max(2, nth_pair["count"] if nth_pair else 0)

    candidate_lines = filter_lines_by_products(
        lines, support.filter(col("count") >= min_support)
    )
    frequent_pairs = materialize(
        rank_top_pairs(count_product_pairs(candidate_lines, min_count=min_support))
    )
    if min_support > 2 or frequent_pairs.count() == n:
        return frequent_pairs

    # Fill the remaining ranks with pairs that occur once, in id order. A basket's first n pairs in
    # that order only involve its first n + 1 products.
    truncated_lines = top_k(lines, ["session_id"], ["product_id"], n + 1)
    single_basket_pairs = _count_bounded_basket_pairs(truncated_lines).join(
        frequent_pairs, ["product_1", "product_2"], "left_anti"
    )
    return materialize(
        rank_top_pairs(union_by_name(frequent_pairs.drop("rank"), single_basket_pairs))
    )


def association_rules(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute support, confidence and lift for each rule ``antecedent`` -> ``consequent``.

    Only baskets with at least two products count. Lift above 1 distinguishes a real association
    from two products that are independently popular.
    """
    lines = materialize(basket_lines(events))
    basket_count = compute_basket_sizes(lines).count()
    pairs = count_pairs(lines, "session_id", "product_id", min_baskets)
    rules = with_totals(
        symmetrize_pairs(pairs, "first", "second"), compute_product_support(lines)
    )
    confidence = col("count") / col("first_total")
    return rules.select(
        col("first").alias("antecedent"),
        col("second").alias("consequent"),
        col("count").alias("pair_count"),
        (col("count") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence * basket_count / col("second_total")).alias("lift"),
    )


def product_partners(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's number of distinct co-purchased products and the ``k`` most frequent.

    Pair expansion skips each product's largest basket. Its other products are all partners, so its
    size gives their number, and only its lowest ids can reach the top ``k`` on that basket alone.
    """
    lines = materialize(basket_lines(events))
    partner_lines = lines.withColumnRenamed("product_id", "partner")
    is_other_product = col("product_id") != col("partner")
    pair_counts, skipped_baskets = Pairing(
        PairingSide(lines, ["product_id"]),
        PairingSide(partner_lines, ["partner"]),
        ["session_id"],
        is_other_product,
    ).count_shared()
    pair_counts = materialize(pair_counts)

    skipped_lines = lookup(
        partner_lines, skipped_baskets.select("session_id").distinct(), ["session_id"]
    )
    lowest_ids = top_k(skipped_lines, ["session_id"], ["partner"], k + 1).drop("rank")
    skipped_pairs = lookup(skipped_baskets, lowest_ids, ["session_id"]).filter(
        is_other_product
    )
    candidates = union_by_name(
        pair_counts,
        skipped_pairs.join(
            pair_counts, ["product_id", "partner"], "left_anti"
        ).withColumn("count", lit(1)),
    )
    partner_struct = struct(col("partner").alias("product_id"), "count")
    top_partners = (
        top_k(candidates, ["product_id"], [desc("count"), "partner"], k)
        .groupBy("product_id")
        .agg(collect_in_rank_order(partner_struct).alias("partners"))
    )

    partial_counts = union_by_name(
        pair_counts.filter(~col("met_in_sat_out")).select(
            "product_id", lit(1).alias("partners")
        ),
        skipped_baskets.select("product_id", (col("group_size") - 1).alias("partners")),
    )
    partner_counts = partial_counts.groupBy("product_id").agg(
        F.sum("partners").alias("partner_count")
    )
    return partner_counts.join(top_partners, "product_id")


def category_pairs(events: DataFrame) -> DataFrame:
    """Return category pairs purchased in the same session, with their session count and lift."""
    purchases = events.filter(
        is_event(PURCHASE) & not_null("session_id") & not_empty("category")
    )
    lines = materialize(purchases.select("session_id", "category").distinct())
    session_count = lines.select("session_id").distinct().count()
    pairs = with_totals(
        count_pairs(lines, "session_id", "category"), lines.groupBy("category").count()
    )
    product_of_totals = col("first_total").cast("double") * col("second_total")
    return pairs.select(
        col("first").alias("category_1"),
        col("second").alias("category_2"),
        col("count").alias("sessions"),
        (col("count") * float(session_count) / product_of_totals).alias("lift"),
    )


def _count_bounded_basket_pairs(lines: DataFrame) -> DataFrame:
    """Like ``count_product_pairs``, but with no size check; the caller must cap basket sizes."""
    left, right = (
        lines.select("session_id", col("product_id").alias(name))
        for name in PAIR_NAMES.values()
    )
    pairs = left.join(right, "session_id").filter(col("product_1") < col("product_2"))
    return pairs.groupBy("product_1", "product_2").count()
