"""The recommender shuffles each user's top recommendations, not the full candidate list."""

from __future__ import annotations

from shopsignals.models import recommender
from shopsignals.plans.scratch import materialize
from tests.event_log import capture_spark_events, sum_shuffle_writes
from tests.helpers import assert_rows, create_df, settings


def test_candidates_are_pruned_before_shuffle(spark, tmp_path):
    num_users = 3000
    interactions_df = spark.range(3 * num_users).selectExpr(
        "string(id DIV 3) AS user_id",
        "string(pmod(xxhash64(id), 120)) AS product_id",
        "1 AS score",
    )
    scores_df = materialize(interactions_df.distinct())
    fallback_df = create_df(spark, "user_id string, product_id string, rank int", [])

    def assert_recommendation_count() -> None:
        assert (
            len(recommender.recommend(scores_df, fallback_df).collect())
            == 5 * num_users
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events = capture_spark_events(
            spark, tmp_path / "events", assert_recommendation_count
        )

    assert sum_shuffle_writes(events, "Records") < 60 * num_users


def test_recommends_less_popular_products_when_user_has_seen_all_best_sellers(spark):
    seen_by_user = {
        "all": range(90),
        "most": range(87),
        "many": range(67),
        "few": [0, 2],
    }
    rows = [
        (user, f"p{n:02}") for user, products in seen_by_user.items() for n in products
    ]
    expected = {
        "most": [87, 88, 89],
        "many": [67, 68, 69, 70, 71],
        "few": [1, 3, 4, 5, 6],
    }

    scores_df = create_df(spark, "user_id string, product_id string", rows)

    assert_rows(
        recommender.recommend_popular_unseen(scores_df),
        [
            (user, f"p{n:02}", rank)
            for user, products in expected.items()
            for rank, n in enumerate(products, 1)
        ],
    )
