"""Approximate analytics with stated error bounds, using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from shopsignals.functions.events import is_shopping_event, not_empty, not_null
from shopsignals.functions.numbers import total
from shopsignals.functions.times import to_day
from shopsignals.operators.baskets import (
    basket_lines,
    compute_basket_sizes,
    count_product_pairs,
    compute_product_support,
)
from shopsignals.plans.joins import lookup
from shopsignals.plans.ordered import rank_within_groups
from shopsignals.plans.pairs import join_in_tiles
from shopsignals.plans.scratch import materialize

# Sketches hold 2 ** 12 entries, for a standard error of about 1.6%. Small sets are stored exactly.
SKETCH_BITS = 12


def estimate_product_reach(events: DataFrame) -> DataFrame:
    """Count events exactly and estimate distinct users and sessions per product and event type."""
    product_events = events.filter(is_shopping_event() & not_empty("product_id"))
    return product_events.groupBy("product_id", "event_type").agg(
        count("*").alias("events"),
        hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
        hll_sketch_estimate(_distinct_sketch("session_id")).alias("approx_sessions"),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per event type and day, each a few KB at most."""
    user_events = events.filter(is_shopping_event() & not_null("user_id", "event_time"))
    daily_groups = user_events.groupBy(
        "event_type", to_day("event_time").alias("event_date")
    )
    return daily_groups.agg(_distinct_sketch("user_id").alias("sketch"))


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active users over rolling windows of ``window_days`` ending on each day."""
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        exploded_sketches.groupBy(
            "event_type", date_add("event_date", col("age")).alias("event_date")
        )
        .agg(F.min("age").alias("youngest"), *estimates)
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_score_quantiles(scores: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each product's p50, p90 and p99 score, with rank error within ``1 / accuracy``."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return scores.groupBy("product_id").agg(
        count("*").alias("users"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def find_frequent_pairs(
    events: DataFrame, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return the pairs whose ``count`` is at least ``min_share`` of all co-purchases.

    The total is derived from basket sizes alone. Both products of a frequent pair must meet the
    support threshold, and since a basket has at most twice as many lines as pairs, at most
    ``2 / min_share`` products do. This bounds the number of candidate pairs regardless of input
    size, so they can be counted exactly.
    """
    lines = materialize(basket_lines(events))
    ordered_pair_count = (
        compute_basket_sizes(lines)
        .agg(total(col("size") * (col("size") - 1)))
        .first()[0]
    )
    threshold = math.ceil(ordered_pair_count // 2 * min_share)
    frequent_products = compute_product_support(lines).filter(col("count") >= threshold)
    candidate_lines = materialize(
        lines.join(broadcast(frequent_products), "product_id", "left_semi")
    )
    return count_product_pairs(candidate_lines, min_count=threshold)


def find_similar_audiences(
    events: DataFrame, min_users: int = 5, min_percent: int = 30
) -> DataFrame:
    """Find product pairs whose audiences have a Jaccard similarity of at least ``min_percent``.

    Candidate generation has no false negatives. Candidates are scored with theta sketches of their
    full audiences, which are exact up to 4,096 users. For larger audiences, the threshold is
    relaxed by an error margin.
    """
    product_users = events.filter(
        is_shopping_event() & not_null("user_id") & not_empty("product_id")
    )
    product_users = materialize(
        product_users.select("product_id", xxhash64("user_id").alias("user")).distinct()
    )
    audiences = materialize(
        product_users.groupBy("product_id")
        .agg(
            count("*").alias("users"),
            theta_sketch_agg("user", SKETCH_BITS).alias("sketch"),
        )
        .filter(col("users") >= min_users)
    )
    pairs = generate_audience_candidates(
        lookup(product_users, audiences.drop("sketch"), ["product_id"]), min_percent
    )
    for side in (1, 2):
        sketches = audiences.drop("users").toDF(f"product_{side}", f"sketch_{side}")
        pairs = lookup(pairs, sketches, [f"product_{side}"])

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_1", "sketch_2")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_1", "sketch_2", SKETCH_BITS + 1)
    )
    error_margin = when(
        greatest("users_1", "users_2") > 2**SKETCH_BITS, 0.03
    ).otherwise(0.0)
    scored_pairs = pairs.withColumn(
        "similarity", least(intersection_size / union_size, lit(1.0))
    )
    pair_cols = ("product_1", "product_2")
    return scored_pairs.filter(
        col("similarity") + error_margin >= min_percent / 100
    ).select(
        least(*pair_cols).alias("product_1"),
        greatest(*pair_cols).alias("product_2"),
        "similarity",
    )


def generate_audience_candidates(
    product_users: DataFrame, min_percent: int
) -> DataFrame:
    """Return product pairs that may reach ``min_percent`` similarity, smaller audience first.

    Uses prefix filtering with length and positional bounds (Xiao et al., WWW 2008), which has no
    false negatives. Each audience is sorted by ascending user frequency. A pair must match early
    enough in both lists for the remaining users to reach the required overlap, so very active
    accounts, which sort last, generate no candidates. Any shared user not matched by the join lies
    beyond the prefix that ends first, so the match count plus the longer suffix must also reach
    the required overlap.
    """
    with_frequency = materialize(
        lookup(product_users, product_users.groupBy("user").count(), ["user"])
    )
    ranked = rank_within_groups(with_frequency, ["product_id"], ["count", "user"])
    remaining_users = (col("users") - col("rank") + 1).alias("rest")
    ranked = materialize(ranked.select("user", "product_id", "users", remaining_users))
    smaller, larger = (
        ranked.toDF("user", f"product_{side}", f"users_{side}", f"rest_{side}")
        for side in (1, 2)
    )

    def meets_threshold(overlap: str, size_1: str, size_2: str) -> Column:
        return expr(
            f"({overlap}) * {100 + min_percent} >= {min_percent} * ({size_1} + {size_2})"
        )

    prefix_matches = join_in_tiles(
        smaller.filter(meets_threshold("rest_1", "users_1", "users_1")),
        larger.filter(meets_threshold("rest_2", "rest_2", "users_2")),
        ["user"],
    )
    is_ordered = "users_1 < users_2 OR users_1 = users_2 AND product_1 < product_2"
    pairs = prefix_matches.filter(is_ordered).filter(
        meets_threshold("users_1", "users_1", "users_2")
    )
    max_suffix_length = greatest(
        expr(f"({2 * min_percent} * users_1 - 1) DIV {100 + min_percent}"),
        expr(f"({min_percent} * users_2 - 1) DIV 100"),
    )
    users_after_last_match = F.min(least("rest_1", "rest_2")) - 1
    overlap_bounds = pairs.groupBy("product_1", "product_2", "users_1", "users_2").agg(
        (count("*") + least(users_after_last_match, max_suffix_length)).alias("at_most")
    )
    return overlap_bounds.filter(meets_threshold("at_most", "users_1", "users_2")).drop(
        "at_most"
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings, which are valid ids.
    return hll_sketch_agg(when(not_null(column), xxhash64(column)), SKETCH_BITS)
