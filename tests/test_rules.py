"""Unit tests for the business rules, using small inputs and manually computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, lit

from shopsignals.operators import affinity, baskets, campaign, lookups
from tests.helpers import assert_rows, make_basket, make_event, create_df, create_log_df


def profile(user, *entries):
    return (
        user,
        [{"product_id": product, "score": score} for product, score in entries],
    )


def test_basket_requires_two_distinct_products(spark):
    log_df = create_log_df(
        spark,
        make_basket("s1", "AAB")
        + make_basket("s2", "AA")
        + make_basket("s3", ["C", "", None]),
    )
    items_df = baskets.get_purchased_items(log_df)

    assert_rows(baskets.build_session_baskets(log_df), [("s1", ["A", "B"], 2)])
    assert_rows(baskets.compute_product_support(items_df), [("A", 1), ("B", 1)])
    assert_rows(baskets.summarize_baskets(items_df), [(6, 1)])


def test_null_session_purchases_count_toward_support_but_not_pairs(spark):
    log_df = create_log_df(
        spark, make_basket(None, "A", user="ann") + make_basket(None, "C", user="bo")
    )

    assert_rows(
        baskets.compute_product_support(baskets.get_purchased_items(log_df)),
        [("A", 1), ("C", 1)],
    )
    assert_rows(baskets.count_product_pairs(baskets.basket_lines(log_df)), [])


def test_pairs_use_binary_string_ordering(spark):
    log_df = create_log_df(
        spark, make_basket("s1", ["item9", "item10"]) + make_basket("", ["🎁", "Ｌ"])
    )

    assert_rows(
        baskets.count_product_pairs(baskets.basket_lines(log_df)),
        [("item10", "item9", 1), ("Ｌ", "🎁", 1)],
    )


@pytest.mark.parametrize(
    "n, expected",
    [
        (1, [(1, "X", "Y", 3)]),
        (2, [(1, "X", "Y", 3), (2, "A", "B", 2)]),
        (4, [(1, "X", "Y", 3), (2, "A", "B", 2), (3, "A", "A0", 1), (4, "A", "A1", 1)]),
    ],
)
def test_top_pairs_are_not_limited_to_best_sellers(spark, n, expected):
    orders = [
        [best_seller, f"{best_seller}{i}"] for best_seller in "ABC" for i in range(5)
    ]
    orders += ["AB"] * 2 + ["XY"] * 3
    log_df = create_log_df(
        spark,
        [row for i, order in enumerate(orders) for row in make_basket(f"s{i}", order)],
    )
    lines_df = baskets.basket_lines(log_df)

    assert_rows(
        baskets.top_pairs(lines_df, baskets.compute_product_support(lines_df), n),
        expected,
    )


def test_scores_sum_weights_for_exact_event_type_matches_including_duplicates(spark):
    event_types = ["view", "view", "cart", "purchase", "Cart", "purchase ", "", None]
    rows = [make_event(None, "ann", "A", event_type) for event_type in event_types]
    rows += [make_event("s", None, "A", "view"), make_event("s", "ann", None, "view")]
    log_df = create_log_df(spark, [*rows, make_event("s", "", "", "cart")])

    assert_rows(
        affinity.compute_product_scores(log_df), [("ann", "A", 10), ("", "", 3)]
    )
    assert_rows(
        affinity.compute_product_scores(log_df, {"Cart": 7, "cart": 0}),
        [("ann", "A", 7)],
    )


def test_profile_keeps_top_five_products_and_breaks_ties_by_id(spark):
    rows = [make_event("s", "ann", product, "view") for product in "GFEDCBA"]
    log_df = create_log_df(spark, [*rows, make_event("s", "ann", "G", "view")])

    assert_rows(
        affinity.build_profiles(affinity.compute_product_scores(log_df)),
        [profile("ann", ("G", 2), ("A", 1), ("B", 1), ("C", 1), ("D", 1))],
    )


def test_only_same_session_purchases_exclude_carts_from_campaign(spark):
    rows = [
        make_event("paid by another", "ann", "A", "cart"),
        make_event("paid by another", None, None, "purchase"),
        make_event("left", "ann", "B", "cart"),
        make_event("left again", "ann", "B", "cart"),
        make_event("came back", "ann", "B", "purchase"),
        make_event(None, "ann", "C", "cart"),
    ]

    assert_rows(
        campaign.get_campaign_targets(create_log_df(spark, rows)), [("ann", "B")]
    )


def test_campaign_discounts_profile_products_and_defaults_to_reminder(spark):
    users = ("fan", "other", "null", "new")
    log_df = create_log_df(
        spark, [make_event(user, user, "A", "cart") for user in users]
    )
    profiles = [
        profile("fan", ("B", 9), ("A", 1), ("A", 0)),
        profile("other", ("B", 9)),
    ]
    profiles_df = create_df(spark, "stored_profiles", [*profiles, ("null", None)])
    campaign_df = campaign.build_campaign(log_df, profiles_df)

    expected_reminders = [
        (user, "A", "Standard_Reminder") for user in ("other", "null", "new")
    ]
    assert_rows(campaign_df, [("fan", "A", "High_Discount"), *expected_reminders])
    assert_rows(
        campaign.compute_segment_sizes(campaign_df),
        [("High_Discount", 1, 4, 25.0), ("Standard_Reminder", 3, 4, 75.0)],
    )


@pytest.mark.parametrize(
    "user, item, decision",
    [
        ("ann", "A", "HIGH_DISCOUNT"),
        ("ann", "B", "STANDARD_REMINDER"),
        ("ann", None, "STANDARD_REMINDER"),
        ("no list", "A", "STANDARD_REMINDER"),
        ("unknown", "A", None),
    ],
)
def test_discount_decision_is_null_only_for_unknown_user(spark, user, item, decision):
    profiles = [profile("ann", ("A", 1), (None, 1)), ("no list", None)]
    profiles_df = create_df(spark, "stored_profiles", profiles)
    request_df = lookups.create_single_request(spark, "discount", user, item)

    assert_rows(
        lookups.discount_decisions(request_df, profiles_df), [(0, user, item, decision)]
    )


def test_bought_together_matches_either_side_of_pair(spark):
    rows = [("A", "M", 2), ("M", "Z", 3), ("M", "M", 1), ("A", "Z", 9)]
    pairs_df = create_df(spark, "stored_pairs", rows)
    request_df = lookups.create_single_request(spark, "together", item_id="M")

    assert_rows(
        lookups.bought_together(request_df, pairs_df).drop("request_id", "item_id"),
        [(1, "Z", 3), (2, "A", 2), (3, "M", 1)],
    )


def test_interested_users_uses_score_of_first_matching_entry(spark):
    profiles = [profile("ann", ("B", 9), ("A", 1), ("A", 8)), profile("bo", ("A", 2))]
    profiles_df = create_df(
        spark, "stored_profiles", [*profiles, profile("al", ("A", None))]
    )
    request_df = lookups.create_single_request(spark, "interested", item_id="A")

    assert_rows(
        lookups.interested_users(request_df, profiles_df).drop("request_id", "item_id"),
        [(1, "bo", 2), (2, "ann", 1), (3, "al", None)],
    )


def test_control_group_is_ten_percent_with_stable_assignment(spark):
    def get_control_users(num_users: int, trial: str = "cart") -> set[str]:
        targets_df = spark.range(num_users).select(
            concat(lit("u"), "id").alias("user_id")
        )
        control_df = campaign.assign_arms(targets_df, trial=trial).filter(
            "arm = 'control'"
        )
        return {row["user_id"] for row in control_df.collect()}

    control_users = get_control_users(10_000)

    assert len(control_users) == pytest.approx(1000, abs=120)
    assert get_control_users(500) == {
        user for user in control_users if int(user[1:]) < 500
    }
    assert len(control_users & get_control_users(10_000, "spring")) == pytest.approx(
        100, abs=40
    )
