"""Tests for models against holdout data and reference solutions, and on sparse input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignals.models import lapse, recommender, risk, tastes, uplift
from shopsignals.operators.periods import is_held_out
from shopsignals.queries import models
from shopsignals.queries.shared_sql import ABANDONED_CARTS_CTE, WEIGHTED_EVENTS_CTE
from shopsignals.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    at,
    day,
    make_event,
    create_df,
    create_log_df,
    collect_sorted_rows,
    run_sql,
)

TRAIN_TEST_SPLIT_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
split AS (SELECT *, load_date > (SELECT max(load_date) - 14 FROM shop_log) AS later FROM counted)
"""

SESSION_PRODUCTS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
members AS (
    SELECT session_id, product_id FROM weighted WHERE session_id IS NOT NULL AND product_id <> ''
    GROUP BY session_id, product_id QUALIFY count(*) OVER (PARTITION BY product_id) >= 5
)
"""


def get_products_by_user(data_dir: str, later: bool) -> dict[str, set[str]]:
    sql = f"{TRAIN_TEST_SPLIT_SQL} SELECT user_id, list(product_id) FROM split WHERE later = {later} GROUP BY ALL"
    return {
        user: set(products)
        for user, products in collect_sorted_rows(run_sql(data_dir, sql))
    }


def get_preference_vectors(data_dir: str) -> dict[str, np.ndarray]:
    sql = f"""
        WITH {WEIGHTED_EVENTS_CTE},
        main AS (
            SELECT category, row_number() OVER (ORDER BY sum(weight) DESC, category) - 1 AS axis
            FROM counted WHERE category <> '' GROUP BY category QUALIFY axis < 8
        )
        SELECT user_id, axis, sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id)
        FROM counted JOIN main USING (category) GROUP BY user_id, axis
    """
    vectors = defaultdict(lambda: np.zeros(8))
    for user, axis, share in collect_sorted_rows(run_sql(data_dir, sql)):
        vectors[user][axis] = share
    return dict(vectors)


def test_recommends_five_unseen_products_per_user_when_available(spark, any_shop):
    seen_by_user = get_products_by_user(any_shop, later=False)
    catalogue = set().union(*seen_by_user.values())
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(
        models.learned_recommendations(spark, any_shop)
    ):
        recs_by_user[user].append(rec)

    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        ranks, products, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(5, len(catalogue - seen)) + 1))
        assert len(set(products) & (catalogue - seen)) == len(ranks)
        assert all(map(math.isfinite, scores))
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_shop):
    train, holdout = (
        get_products_by_user(medium_shop, later) for later in (False, True)
    )
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout.get(user, ())
        for user, seen in train.items()
        for product in [product for product in popular_products if product not in seen][
            :5
        ]
    )

    recs_df, metrics = recommender.learn_recommendations(
        read_table(spark, medium_shop, "shop_log")
    )

    hits = sum(
        product in holdout.get(user, ())
        for user, _, product, _ in collect_sorted_rows(recs_df)
    )
    assert metrics == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits >= 1.5 * baseline_hits


def test_event_weights_match_newton_method_solution(spark, any_shop):
    sql = f"""{TRAIN_TEST_SPLIT_SQL}
        SELECT 1.0::DOUBLE AS intercept,
            ln(1 + count(*) FILTER (NOT later AND event_type = 'view')) AS view,
            ln(1 + count(*) FILTER (NOT later AND event_type = 'cart')) AS cart,
            ln(1 + count(*) FILTER (NOT later AND event_type = 'purchase')) AS purchase,
            bool_or(later AND event_type = 'purchase') AS label
        FROM split GROUP BY user_id, product_id HAVING bool_or(NOT later)
    """
    train_pdf = run_sql(any_shop, sql).to_pandas()
    labels = train_pdf.pop("label").to_numpy(float)
    expected = {}
    if len(set(labels)) == 2:
        x = train_pdf.to_numpy()
        beta = np.zeros(4)
        ridge = np.diag([0, 1e-4, 1e-4, 1e-4])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge
            beta -= np.linalg.solve(hessian, x.T @ (p - labels) / len(x) + ridge @ beta)
        expected = dict(zip(train_pdf.columns, np.exp(beta)))

    actual = dict(collect_sorted_rows(models.learned_event_weights(spark, any_shop)))

    assert actual == pytest.approx(expected, rel=0.005)


def test_abandonment_model_scores_every_recent_cart_session(spark, any_shop):
    sql = """
        SELECT session_id, count(*) FILTER (event_type = 'purchase') = 0 FROM shop_log
        WHERE session_id IS NOT NULL GROUP BY session_id
        HAVING min(load_date) FILTER (event_type = 'cart')
            > (SELECT max(load_date) - 14 FROM shop_log)
    """

    scores_df = models.abandonment_risk_model(spark, any_shop)

    assert_rows(
        scores_df.where("risk BETWEEN 0 AND 1").drop("risk"), run_sql(any_shop, sql)
    )


def test_abandonment_model_predicts_holdout_without_label_leakage(spark, medium_shop):
    log_df = read_table(spark, medium_shop, "shop_log")

    scores_df, metrics = risk.predict_abandonment(log_df)

    pdf = scores_df.toArrow().to_pandas()
    abandoned_scores = pdf.risk[pdf.abandoned].to_numpy()
    converted_scores = pdf.risk[~pdf.abandoned].to_numpy()
    auc = (np.sign(abandoned_scores[:, None] - converted_scores).mean() + 1) / 2
    assert auc >= 0.65 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert pdf.risk.mean() == pytest.approx(pdf.abandoned.mean(), abs=0.05)

    purchases_df = log_df.join(scores_df, "session_id", "left_semi").where(
        "event_type = 'purchase'"
    )
    rescored_df = risk.predict_abandonment(log_df.exceptAll(purchases_df)).rows
    expected = dict(zip(pdf.session_id, pdf.risk))
    assert dict(collect_sorted_rows(rescored_df.drop("abandoned"))) == pytest.approx(
        expected, abs=1e-4
    )


def test_churn_model_scores_every_non_guest_user(spark, any_shop):
    sql = f"""
        WITH {WEIGHTED_EVENTS_CTE}
        SELECT user_id, (SELECT max(load_date) FROM shop_log) - max(load_date) FROM weighted
        WHERE user_id NOT IN ('', 'guest') GROUP BY user_id
    """

    scores_df = models.lapse_risk_model(spark, any_shop)

    assert_rows(
        scores_df.where("risk BETWEEN 0 AND 1").drop("risk"), run_sql(any_shop, sql)
    )


def test_churn_model_generalizes_to_holdout_weeks(spark, medium_shop):
    log_df = read_table(spark, medium_shop, "shop_log")
    retained_users = get_products_by_user(medium_shop, later=True)

    scores_df, metrics = lapse.predict_churn(log_df.where(~is_held_out(log_df)))

    pdf = scores_df.toArrow().to_pandas()
    is_retained = pdf.user_id.isin(retained_users)
    score_diffs = (
        pdf.risk[~is_retained].to_numpy()[:, None] - pdf.risk[is_retained].to_numpy()
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2
    assert auc >= 0.6 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.07)
    assert pdf.risk.mean() == pytest.approx(1 - is_retained.mean(), abs=0.1)


def test_cluster_distances_are_measured_from_centroid(spark, any_shop):
    vectors = get_preference_vectors(any_shop)

    rows = collect_sorted_rows(models.user_taste_clusters(spark, any_shop))

    assert sorted(user for user, _, _ in rows) == sorted(vectors)
    for user, cluster, distance in rows:
        centroid = np.mean(
            [vectors[member] for member, label, _ in rows if label == cluster], axis=0
        )
        assert 0 <= cluster < 8
        assert distance == pytest.approx(
            np.linalg.norm(vectors[user] - centroid), abs=1e-9
        )


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    rows = [
        make_event("s", f"u{n}", "A", "view", category=f"c{n % 3}") for n in range(30)
    ]

    clusters_df, metrics = tastes.cluster_users_by_category(create_log_df(spark, rows))

    assert [cluster["size"] for cluster in metrics["segments"]] == [10, 10, 10]
    assert_rows(clusters_df.select("distance"), [(0.0,)] * 30)


def test_preference_clusters_are_compact_and_converged(spark, medium_shop):
    vectors = get_preference_vectors(medium_shop)

    clusters_df, metrics = tastes.cluster_users_by_category(
        read_table(spark, medium_shop, "shop_log")
    )

    users, labels, distances = map(np.array, zip(*collect_sorted_rows(clusters_df)))
    points = np.array([vectors[user] for user in users])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    assert [cluster["size"] for cluster in metrics["segments"]] == list(
        np.bincount(labels)
    )
    assert np.allclose(
        [list(cluster["mean"].values()) for cluster in metrics["segments"]], centroids
    )


def test_products_in_at_least_five_sessions_get_unit_embeddings(spark, any_shop):
    embeddings_df = models.product_embeddings(spark, any_shop)

    expected = run_sql(
        any_shop, f"{SESSION_PRODUCTS_SQL} SELECT DISTINCT product_id FROM members"
    )
    assert_rows(embeddings_df.select("product_id"), expected)
    for _, vector in collect_sorted_rows(embeddings_df):
        assert len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(
            1, abs=1e-5
        )


def test_co_occurring_products_have_similar_embeddings(spark, medium_shop):
    sql = f"""{SESSION_PRODUCTS_SQL}
        SELECT a.product_id AS one, b.product_id AS other
        FROM members a JOIN members b ON a.session_id = b.session_id AND a.product_id < b.product_id
        GROUP BY ALL HAVING count(*) >= 5
    """

    vectors = dict(collect_sorted_rows(models.product_embeddings(spark, medium_shop)))

    pair_similarity = np.mean(
        [
            np.dot(vectors[a], vectors[b])
            for a, b in collect_sorted_rows(run_sql(medium_shop, sql))
        ]
    )
    matrix = np.array(list(vectors.values()))
    baseline_similarity = (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].mean()
    assert pair_similarity - baseline_similarity >= 0.5


def test_uplift_model_scores_every_campaign_target(spark, any_shop):
    scores_df = models.discount_uplift_model(spark, any_shop)

    valid_df = scores_df.where(
        "with_discount BETWEEN 0 AND 1 AND with_reminder BETWEEN 0 AND 1"
    )
    targets = run_sql(any_shop, f"WITH {ABANDONED_CARTS_CTE} FROM targets")
    assert_rows(valid_df.select("user_id", "product_id"), targets)
    assert scores_df.where("campaign_flag = 'High_Discount' AND uplift <= 0").isEmpty()


def test_trial_results_are_segmented_by_recommended_treatment(spark, small_shop):
    predictions = models.discount_uplift_model(spark, small_shop).collect()
    discount_targets = {
        (p.user_id, p.product_id)
        for p in predictions
        if p.campaign_flag == "High_Discount"
    }
    outcomes = defaultdict(list)
    for send in (
        read_table(spark, small_shop, "discount_trial")
        .dropna(subset="sent_at")
        .collect()
    ):
        delay_seconds = (
            (send.ordered_at - send.sent_at).total_seconds() if send.ordered_at else 0
        )
        for segment in (
            "all",
            (
                "advised"
                if (send.user_id, send.product_id) in discount_targets
                else "other"
            ),
        ):
            outcomes[segment, send.campaign_flag].append(
                0 < delay_seconds <= 7 * 24 * 3600
            )

    results = models.discount_advice_trial(spark, small_shop).collect()

    assert [row.segment for row in results] == ["advised", "other", "all"]
    for row in results:
        discounts = outcomes[row.segment, "High_Discount"]
        reminders = outcomes[row.segment, "Standard_Reminder"]
        assert (row.discounts, row.reminders) == (len(discounts), len(reminders))
        assert row.uplift == pytest.approx(np.mean(discounts) - np.mean(reminders))


def test_uplift_model_targets_low_intent_users_despite_selection_bias(spark):
    """High-intent users convert at 60% either way; a discount lifts the others from 10% to 40%."""
    rng = random.Random(3)
    rows, sends = [make_event("end", "u", "A", "view", loaded=day(60))], []
    for i in range(4000):
        is_high_intent = i % 2 == 0
        user, minute = f"{'keen' if is_high_intent else 'hesitant'}-{i}", i * 18
        is_treated = rng.random() < (0.8 if is_high_intent else 0.2)
        rows += [make_event(user, user, "A", "view", at(minute))] * (
            6 if is_high_intent else 1
        )
        rows.append(make_event(user, user, "A", "cart", at(minute)))
        flag = "High_Discount" if is_treated else "Standard_Reminder"
        sends.append((i, user, "A", flag, at(minute + 60)))
        if rng.random() < (0.6 if is_high_intent else 0.4 if is_treated else 0.1):
            rows.append(
                make_event(f"back-{user}", user, "A", "purchase", at(minute + 120))
            )
    recent_time = at(60 * 24 * 60 + 11 * 60)
    for user, views in (("new keen", 6), ("new hesitant", 1), ("guest", 1)):
        rows += [
            make_event(user, user, "A", event_type, recent_time)
            for event_type in ["view"] * views + ["cart"]
        ]

    scores_df, metrics = uplift.target_discounts(
        create_log_df(spark, rows),
        create_df(spark, "campaign_sends", sends),
        budget=0.6,
    )

    new_users = {
        row["user_id"]: row for row in scores_df.where("user_id LIKE 'new %'").collect()
    }
    assert new_users["new hesitant"]["uplift"] == pytest.approx(0.3, abs=0.07)
    assert new_users["new keen"]["uplift"] == pytest.approx(0.0, abs=0.07)
    assert new_users["new hesitant"]["campaign_flag"] == "High_Discount"
    assert new_users["new keen"]["campaign_flag"] == "Standard_Reminder"
    assert metrics["uplift_where_advised"] > metrics["uplift_elsewhere"] + 0.15
    assert 0.02 < metrics["std_error_where_advised"] < 0.08
    converted_users = {
        user for _, user, _, event_type, *_ in rows if event_type == "purchase"
    }
    assert_rows(
        scores_df.where("NOT eligible").select("user_id", "campaign_flag"),
        [(user, "Standard_Reminder") for user in {"guest", *converted_users}],
    )
