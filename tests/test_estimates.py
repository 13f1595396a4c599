"""Approximate results stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, format_string, length, lit

from shopsignals.jobs import incremental
from shopsignals.operators import estimates as operators
from shopsignals.queries import campaign, estimates
from shopsignals.queries.shared_sql import (
    ABANDONED_CARTS_CTE,
    SCORES_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.tables import read_table
from tests.helpers import assert_rows, collect_sorted_rows, run_sql

EXACT_ROLLING_USERS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
active AS (
    SELECT DISTINCT event_type, event_time::DATE AS date, user_id FROM weighted
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_type, d.date, count(DISTINCT user_id) FILTER (a.date = d.date) AS users_1d,
    count(DISTINCT user_id) FILTER (a.date > d.date - 7) AS users_7d,
    count(DISTINCT user_id) FILTER (a.date > d.date - 28) AS users_28d
FROM (SELECT DISTINCT event_type, date FROM active) d JOIN active a USING (event_type)
WHERE a.date <= d.date GROUP BY ALL
"""


def assert_close_counts(estimated, exact, num_exact_columns: int) -> None:
    """Assert that the leading columns match exactly and the remaining counts are within tolerance.

    At least 95% of counts must be within 5% or 2, and all within 20% or 5, whichever is larger.
    """
    actual, expected = (
        {
            row[:num_exact_columns]: row[num_exact_columns:]
            for row in collect_sorted_rows(table)
        }
        for table in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    errors = [
        (abs(a - b), b) for key in expected for a, b in zip(actual[key], expected[key])
    ]
    assert all(error <= max(0.2 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(error == 0 for error, count in errors if count <= 1)


def create_audience_df(spark, product_id: str, start_user_id: int, end_user_id: int):
    return spark.range(start_user_id, end_user_id).select(
        col("id").cast("string").alias("user_id"),
        lit("one session").alias("session_id"),
        lit(product_id).alias("product_id"),
        lit("view").alias("event_type"),
    )


def test_product_reach(spark, any_shop):
    exact_sql = f"""
        WITH {WEIGHTED_EVENTS_CTE}
        SELECT product_id, event_type, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM weighted WHERE product_id <> '' GROUP BY ALL
    """

    reach_df = estimates.approx_product_reach(spark, any_shop)

    assert_close_counts(reach_df, run_sql(any_shop, exact_sql), 3)


def test_product_reach_with_cardinality_far_above_sketch_size(spark):
    reach_df = operators.estimate_product_reach(
        create_audience_df(spark, "A", 0, 300_000)
    )

    assert_close_counts(reach_df, [("A", "view", 300_000, 300_000, 1)], 3)


def test_rolling_users(spark, any_shop):
    estimated_df = estimates.approx_rolling_users(spark, any_shop)

    assert_close_counts(estimated_df, run_sql(any_shop, EXACT_ROLLING_USERS_SQL), 2)


def test_late_rows_merge_into_stored_sketch_for_their_event_date(
    spark, medium_shop, store
):
    log = read_table(spark, medium_shop, "shop_log")

    incremental.merge_deliveries(log, store, incremental.add_user_sketches, batches=4)

    sketches_df = store.read(incremental.USER_SKETCHES)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 5000
    exact_counts = run_sql(medium_shop, EXACT_ROLLING_USERS_SQL)
    assert_close_counts(operators.estimate_rolling_users(sketches_df), exact_counts, 2)


def test_score_quantiles(spark, any_shop):
    exact_sql = (
        f"WITH {SCORES_CTE} SELECT product_id, list(score) FROM scores GROUP BY ALL"
    )
    scores_by_product = dict(collect_sorted_rows(run_sql(any_shop, exact_sql)))

    estimated_rows = collect_sorted_rows(
        estimates.approx_score_quantiles(spark, any_shop)
    )

    assert len(estimated_rows) == len(scores_by_product)
    for product_id, num_users, *quantiles in estimated_rows:
        scores = scores_by_product[product_id]
        assert num_users == len(scores)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in scores
            assert (
                sum(score < value for score in scores) / num_users
                <= probability + 0.005
            )
            assert (
                sum(score <= value for score in scores) / num_users
                >= probability - 0.005
            )


def test_similar_audiences(spark, any_shop):
    exact_sql = f"""
        WITH {WEIGHTED_EVENTS_CTE},
        fans AS (
            SELECT product_id, user_id, count(*) OVER (PARTITION BY product_id) AS size
            FROM counted WHERE product_id <> '' GROUP BY product_id, user_id QUALIFY size >= 5
        )
        SELECT [a.product_id, b.product_id], count(*) / (a.size + b.size - count(*))
        FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.product_id < b.product_id
        GROUP BY a.product_id, b.product_id, a.size, b.size
    """
    exact_jaccard = dict(collect_sorted_rows(run_sql(any_shop, exact_sql)))

    rows = collect_sorted_rows(estimates.approx_similar_audiences(spark, any_shop))

    approx_jaccard = {
        (product_a, product_b): similarity for product_a, product_b, similarity in rows
    }
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.3
    }
    assert len(approx_jaccard) == len(rows)
    assert len(similar_pairs - approx_jaccard.keys()) <= math.ceil(
        len(similar_pairs) / 10
    )
    assert all(
        exact_jaccard[pair] >= 0.2
        and abs(exact_jaccard[pair] - approx_jaccard[pair]) <= 0.1
        for pair in approx_jaccard
    )


def test_similar_audiences_with_cardinality_far_above_sketch_size(spark):
    log = create_audience_df(spark, "A", 0, 60_000).union(
        create_audience_df(spark, "B", 25_000, 100_000)
    )
    log = log.union(create_audience_df(spark, "C", 85_000, 150_000))

    ((product_a, product_b, similarity),) = collect_sorted_rows(
        operators.find_similar_audiences(log)
    )

    assert (product_a, product_b, similarity) == (
        "A",
        "B",
        pytest.approx(0.35, abs=0.03),
    )


def test_high_degree_users_count_toward_similarity_but_generate_no_candidates(spark):
    """Generating candidates from these users would require scoring all 50 million product pairs."""
    regular_users = [
        format_string("user%d-%d", lit(n), col("id") % 9_999) for n in range(4)
    ]
    high_degree_users = map(lit, ("guest", "crawler", "monitor"))
    log = spark.range(10_000).select(
        format_string("p%d", "id").alias("product_id"),
        explode(array(*high_degree_users, *regular_users)).alias("user_id"),
        lit("view").alias("event_type"),
    )
    audiences_df = log.selectExpr("product_id", "user_id AS user", "7 AS users")

    assert operators.generate_audience_candidates(audiences_df, 30).count() == 1
    assert_rows(operators.find_similar_audiences(log), [("p0", "p9999", 1.0)])
    high_degree_overlap_df = log.filter(
        "product_id IN ('p1', 'p2') AND user_id NOT LIKE 'user0%'"
    )
    assert_rows(
        operators.find_similar_audiences(high_degree_overlap_df), [("p1", "p2", 1 / 3)]
    )


def test_holdout_labels_all_targets_and_assigns_ten_percent_of_users_to_control(
    spark, medium_shop
):
    assignments_df = campaign.campaign_holdout_sample(spark, medium_shop)

    assert_rows(
        assignments_df.drop("arm"),
        run_sql(medium_shop, f"WITH {ABANDONED_CARTS_CTE} FROM targets"),
    )
    user_arms = collect_sorted_rows(assignments_df.select("user_id", "arm").distinct())
    assert len(user_arms) == len(dict(user_arms))
    control_count = sum(arm == "control" for _, arm in user_arms)
    assert abs(control_count - len(user_arms) / 10) <= 1 + 1.2 * math.sqrt(
        len(user_arms)
    )
