"""Frequent itemset and sequential pattern mining over purchases.

Both are mined level by level over flat occurrence rows, following Eclat and SPADE (Zaki, 2000 and
2001): two frequent patterns that differ only in their last product and share a session or user
are joined into a longer candidate. Spark's FP-growth and PrefixSpan need each basket or user as
one array, and FP-growth has no length limit, so it would never finish on identical bulk orders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, element_at, size

from shopsignals.functions.events import not_empty
from shopsignals.operators.abandonment import get_timestamped_purchases
from shopsignals.operators.affinity import USER_PRODUCT
from shopsignals.operators.baskets import (
    basket_lines,
    compute_basket_sizes,
    filter_lines_by_products,
)
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.ordered import as_of_join
from shopsignals.plans.pairs import Pairing, PairingSide
from shopsignals.plans.scratch import materialize


def frequent_itemsets(
    events: DataFrame,
    max_size: int = 4,
    min_count: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products purchased in the same session.

    An itemset needs ``min_count`` baskets and ``min_support`` among multi-product baskets.
    """
    lines = materialize(basket_lines(events))
    num_baskets = compute_basket_sizes(lines).count()
    itemsets = _mine_frequent_patterns(
        lines,
        owner="session_id",
        may_follow=element_at("pattern", -1) < col("product_id"),
        threshold=max(min_count, math.ceil(num_baskets * min_support)),
        max_length=max_size,
    )
    return itemsets.select(
        "products",
        size("products").alias("set_size"),
        "count",
        (col("count") / num_baskets).alias("support"),
    )


def purchase_sequences(
    events: DataFrame,
    max_length: int = 3,
    min_users: int = 2,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find frequent purchase sequences of two to ``max_length`` products.

    Timestamps must be strictly increasing; gaps and repeated products are allowed. A sequence needs
    ``min_users`` users and ``min_support`` among all buyers.
    """
    purchases = materialize(
        get_timestamped_purchases(events).filter(not_empty("product_id"))
    )
    num_buyers = purchases.select("user_id").distinct().count()

    def advance_completion_time(occurrences: DataFrame) -> DataFrame:
        time_columns = ("completed_at", "purchased_at")
        matched = as_of_join(
            occurrences, purchases, USER_PRODUCT, time_columns, forward=True
        )
        return matched.withColumn("completed_at", col("match.purchased_at")).drop(
            "match"
        )

    purchase_spans = purchases.groupBy(*USER_PRODUCT).agg(
        F.min("purchased_at").alias("completed_at"),
        F.max("purchased_at").alias("last_bought_at"),
    )
    sequences = _mine_frequent_patterns(
        purchase_spans,
        owner="user_id",
        may_follow=col("completed_at") < col("last_bought_at"),
        threshold=max(min_users, math.ceil(num_buyers * min_support)),
        max_length=max_length,
        complete=advance_completion_time,
    )
    return sequences.withColumnRenamed("count", "users")


def _mine_frequent_patterns(
    item_occurrences: DataFrame,
    owner: str,
    may_follow: Column,
    threshold: int,
    max_length: int,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the ``products`` and support ``count`` of each frequent multi-product pattern.

    ``item_occurrences`` has one row per ``owner`` and ``product_id``. For sequences it also holds
    the pattern's earliest completion time (``completed_at``) and its final product's last purchase
    time (``last_bought_at``); ``complete`` advances ``completed_at`` after a pattern is extended.
    """
    if threshold < 2 or max_length < 2:
        raise ValueError("a pattern needs at least two products and two occurrences")
    frequent_items = (
        item_occurrences.groupBy("product_id").count().filter(col("count") >= threshold)
    )
    empty_prefix = array().cast("array<string>")
    occurrences = materialize(
        filter_lines_by_products(item_occurrences, frequent_items).withColumn(
            "prefix", empty_prefix
        )
    )

    join_keys = [owner, "prefix"]
    levels = []
    for length in range(2, max_length + 1):
        patterns = occurrences.withColumn(
            "pattern", array_append("prefix", col("product_id"))
        )
        left = PairingSide(patterns.drop("product_id", "last_bought_at"), ["pattern"])
        right = PairingSide(occurrences.drop("completed_at"), ["product_id"])
        pairing = Pairing(left, right, join_keys, may_follow)
        support_counts = pairing.count_shared().counts
        levels.append(materialize(support_counts.filter(col("count") >= threshold)))
        if length == max_length or levels[-1].isEmpty():
            break
        extended_occurrences = pairing.meetings(levels[-1])
        occurrences = materialize(
            complete(
                extended_occurrences.drop("prefix").withColumnRenamed(
                    "pattern", "prefix"
                )
            )
        )
    products = array_append("pattern", col("product_id"))
    return union_by_name(*levels).select(products.alias("products"), "count")
