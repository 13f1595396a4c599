"""Test report and recommendation queries on small inputs with manually computed expected results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopsignals.queries.catalog import all_queries
from tests.helpers import (
    NOON,
    assert_rows,
    at,
    make_basket,
    day,
    make_event,
    write_shop,
)
from tests.test_rules import profile

HIGH = "High_Discount"
STANDARD = "Standard_Reminder"

# Maps each query name to its input tables and expected rows.
EXAMPLES: dict[str, tuple[dict[str, list], list[tuple]]] = {}


def example(query_name: str, gives: list[tuple], **tables: list) -> None:
    EXAMPLES[query_name] = tables, gives


def on(days: float):
    return at(days * 24 * 60)


def make_user_event(
    user, event_type, product, days=0, session=None, **overrides
) -> tuple:
    """Build an event at noon on the given day, defaulting to a same-day load and its own session."""
    session = session or f"{user} {event_type} {product} {days}"
    overrides = {"loaded": day(int(days)), **overrides}
    return make_event(session, user, product, event_type, on(days), **overrides)


def views(session, products) -> list[tuple]:
    return [
        make_event(session, "u", product, "view", at(n))
        for n, product in enumerate(products)
    ]


def baskets(*orders, **overrides) -> list[tuple]:
    return [
        row
        for n, order in enumerate(orders)
        for row in make_basket(f"{n}{overrides}", order, **overrides)
    ]


example(
    "repurchase_reminders",
    shop_log=[
        make_user_event(user, "purchase", product, days)
        for user, product, purchase_days in [
            ("ann", "tea", (0, 0, 4, 10)),
            ("bo", "tea", (1, 8)),
            ("cy", "tea", (2, 6)),
            ("di", "tea", (3,)),
            ("guest", "tea", (0, 1)),
            ("ann", "pot", (0, 9)),
        ]
        for days in purchase_days
    ],
    # The repurchase intervals of 4, 6, 7 and 4 days average 5.25 days.
    gives=[
        (user, "tea", day(last_day), 6, day(last_day + 6))
        for user, last_day in [("ann", 10), ("bo", 8), ("cy", 6), ("di", 3)]
    ],
)
example(
    "cart_recovery_curve",
    shop_log=[
        *(make_user_event(user, "cart", "A") for user in ("ann", "bo", "cy", "guest")),
        make_user_event("di", "cart", "A", 3),
        *(
            make_user_event(user, "purchase", "A", days)
            for user, days in [("ann", 1), ("guest", 1), ("bo", 5)]
        ),
    ],
    gives=[
        (STANDARD, 1, 4, 1, 0.25),
        (STANDARD, 2, 3, 0, 0.25),
        (STANDARD, 5, 2, 1, 0.625),
    ],
)
example(
    "weekly_user_flow",
    shop_log=[
        make_user_event(user, "view", "A", days)
        for user, days in [("ann", 0), ("bo", 1), ("ann", 8), ("cy", 9), ("bo", 15)]
    ],
    gives=[(day(0), 2, 0, 0, 0), (day(7), 1, 1, 0, 1), (day(14), 0, 0, 1, None)],
)
example(
    "household_send_list",
    shop_log=[
        make_user_event("ann", "cart", "A", 1, "home"),
        make_user_event("bo", "cart", "B", 0, "home"),
        make_user_event("guest", "cart", "C"),
    ],
    stored_profiles=[profile("bo", ("B", 1))],
    gives=[("ann", 2, "bo", "B", HIGH, NOON)],
)
example(
    "left_behind_items",
    shop_log=[
        *(make_user_event("ann", "cart", product, session="s") for product in "ABC"),
        make_user_event("ann", "purchase", "A", session="s"),
        make_user_event("ann", "purchase", "B", 1),
        make_user_event("ann", "cart", "D"),
    ],
    gives=[("ann", "C", NOON, STANDARD)],
)
example(
    "campaign_send_audit",
    shop_log=[
        make_user_event("ann", "cart", "A", 1),
        make_user_event("ann", "purchase", "A", 4),
    ],
    campaign_sends=[
        (n, "ann", "A", HIGH, on(n) if n < 9 else None) for n in (0, 2, 3, 5, 9)
    ],
    gives=[
        (0, "ann", "A", HIGH, on(0), None, "no_cart"),
        (2, "ann", "A", HIGH, on(2), on(1), "needed"),
        (3, "ann", "A", HIGH, on(3), on(1), "repeated"),
        (5, "ann", "A", HIGH, on(5), on(1), "already_bought"),
        (9, "ann", "A", HIGH, None, None, "not_sent"),
    ],
)
example(
    "cart_substitutes",
    shop_log=[
        *(
            make_user_event(user, "cart", "A")
            for user in ("ann", "bo", "cy", "di", "ed")
        ),
        *(
            make_user_event(user, "purchase", "B", days)
            for user, days in [("ann", 1), ("bo", 7), ("cy", 8)]
        ),
        make_user_event("di", "purchase", "B", 1, category="books"),
        make_user_event("ed", "purchase", "C", 1),
        make_user_event("ed", "purchase", "B", 2),
    ],
    gives=[("A", 1, "B", 2), ("A", 2, "C", 1)],
)
example(
    "discount_rule_backtest",
    shop_log=[
        *(make_user_event(user, "cart", "A") for user in ("ann", "bo", "guest")),
        make_user_event("ann", "cart", "B"),
        *(make_user_event(user, "purchase", "A", 20) for user in ("ann", "guest")),
    ],
    gives=[(HIGH, 1, 2, 1, 0.5), (HIGH, 2, 1, 0, 0.0)],
)
example(
    "bought_together_backtest",
    shop_log=baskets("AB", "AB", "AC") + baskets("AC", "D", loaded=day(20)),
    gives=[(1, 2, 1, 0.5), *((k, 2, 2, 1.0) for k in range(2, 6))],
)
example(
    "cleaned_affinity_profiles",
    shop_log=[make_user_event("u", "cart", "A")] * 2
    + [make_event("bot", "u", f"p{n}", "view") for n in range(20)],
    gives=[("u", [("A", 3)])],
)
example(
    "crawler_sessions",
    shop_log=[
        make_event(session, "u", f"p{n}", "view", at(n * interval_seconds / 60))
        for session, interval_seconds in [("fast", 3), ("slow", 4)]
        for n in range(25)
    ],
    gives=[("fast", 25, 20, NOON)],
)
example(
    "delivery_delays",
    shop_log=[
        make_user_event("ann", "view", "A"),
        make_user_event("ann", "view", "A", loaded=day(5)),
        make_user_event("bo", "view", "A", 2, loaded=day(0)),
        *(make_user_event(user, "view", "A", loaded=day(3)) for user in ("cy", "di")),
    ],
    gives=[("view", 0, 2, 0.5), ("view", 3, 2, 1.0)],
)
example(
    "delivery_volume_check",
    shop_log=[
        make_user_event("u", "view", "A", n // 4, category="toys" if n < 56 else "")
        for n in range(57)
    ],
    gives=[("toys", day(14), 0, 4.0, -2.0)],
)
example(
    "log_quality_report",
    shop_log=[make_event("", None, "A", "VIEW", None)] * 2
    + [make_user_event("ann", "view", "", 1, loaded=day(0))],
    gives=[(day(0), 3, 2, 2, 1, 2, 2, 0, 1, 1)],
)
example(
    "session_user_backfill",
    shop_log=[
        make_user_event(user, "view", "A", n, "s")
        for n, user in enumerate([None, "bo", "ann", None])
    ],
    gives=[("s", "A", "view", on(0), "bo"), ("s", "A", "view", on(3), "ann")],
)

_LOOKUP_INPUTS = {
    "lookup_requests": [
        *[(1, "recommend", "ann", None, NOON)] * 2,
        (2, "recommend", "bo", None, NOON),
        (3, "discount", "eve", "A", NOON),
        (4, "together", None, "B", NOON),
        (5, "Together", None, "B", NOON),
    ],
    "stored_profiles": [profile("ann", ("A", 2)), ("bo", None)],
    "stored_pairs": [("A", "B", 3)],
}
example(
    "lookup_coverage",
    **_LOOKUP_INPUTS,
    gives=[
        (day(0), "recommend", 2, 1, 0.5),
        (day(0), "discount", 1, 0, 0.0),
        (day(0), "together", 1, 1, 1.0),
        (day(0), "Together", 1, 0, 0.0),
    ],
)
example(
    "lookup_replies_job",
    **_LOOKUP_INPUTS,
    gives=[
        (1, "recommend", "found", ["A"]),
        (2, "recommend", "found", []),
        (3, "discount", "not_found", None),
        (4, "together", "found", ["A"]),
        (5, "Together", "unknown_kind", None),
    ],
)
example(
    "recommendations_with_fallback",
    **_LOOKUP_INPUTS,
    gives=[(1, 1, "A", "profile"), (2, 1, "A", "popular")],
)
example(
    "partner_drift",
    shop_log=baskets("AB"),
    stored_pairs=[("A", "C", 1)],
    gives=[
        ("A", "changed", 0, 1, 1),
        ("B", "new", 0, 1, 0),
        ("C", "inactive", 0, 0, 1),
    ],
)
example(
    "profile_drift",
    shop_log=[
        make_user_event("ann", "view", "A"),
        make_user_event("bo", "view", "A"),
        make_user_event("bo", "view", "B"),
    ],
    stored_profiles=[profile("ann", ("A", 9)), profile("bo", ("B", 1), ("C", 1))],
    gives=[("ann", "same", 1, 0, 0), ("bo", "changed", 1, 1, 1)],
)
example(
    "product_master",
    shop_log=[
        make_user_event("u", event_type, "A", days, category=category)
        for days, (event_type, category) in enumerate(
            [("view", "toys"), ("view", "books"), ("cart", "toys"), ("share", None)]
        )
    ],
    gives=[("A", "toys", 2 / 3, day(0), day(3), 2, 1, 0)],
)
example(
    "product_id_variants",
    shop_log=views("s", ["mug", "mug", " MUG", "mug?from=mail", "mugs"]),
    gives=[(" MUG", 1, "mug", 2), ("mug?from=mail", 1, "mug", 2)],
)
example(
    "product_abandonment_rates",
    shop_log=[make_user_event("ann", "cart", "A")] * 2
    + [make_user_event("bo", "cart", "A")],
    gives=[("A", 2, 2, 1.0, 2 / (2 + 1.96**2))],
)
example(
    "product_exit_rates",
    shop_log=views("left", "ABAB")
    + views("stayed", "B")
    + [make_event("stayed", "u", "B", "cart")],
    gives=[("A", 1, 1, 0, 0.0), ("B", 2, 1, 1, 0.5)],
)
example(
    "time_to_purchase",
    shop_log=[
        *(make_user_event(user, "view", "A") for user in ("ann", "bo", "cy", "guest")),
        *(
            make_user_event(user, "purchase", "A", days)
            for user, days in [("ann", 0), ("bo", 1), ("cy", 8), ("di", 0)]
        ),
    ],
    gives=[("A", 4, 3, 1, 2, 2)],
)
example(
    "discount_trial_readout",
    discount_trial=[
        (1, "ann", "A", HIGH, NOON, on(7)),
        (2, "bo", "A", HIGH, NOON, NOON),
        (3, "ann", "B", STANDARD, NOON, on(8)),
        (4, "cy", "B", STANDARD, None, on(1)),
    ],
    stored_profiles=[profile("ann", ("A", 1))],
    gives=[
        ("favourite", 1, 0, 1.0, None, None, None),
        ("other", 1, 1, 0.0, 0.0, 0.0, 0.0),
        ("all", 2, 1, 0.5, 0.0, 0.5, math.sqrt(2 * 0.25**2)),
    ],
)
example(
    "association_rules",
    shop_log=baskets("AB", "AB", "AC", "DE", "B"),
    gives=[("A", "B", 2, 0.5, 2 / 3, 4 / 3), ("B", "A", 2, 0.5, 1.0, 4 / 3)],
)
example(
    "product_partners",
    shop_log=baskets("AC", "AC", "AB", "D"),
    gives=[("A", 2, [("C", 2), ("B", 1)]), ("B", 1, [("A", 1)]), ("C", 1, [("A", 2)])],
)
example(
    "category_pairs",
    shop_log=[
        make_user_event("u", "purchase", "A", session=session, category=category)
        for session, category in ["1x", "1y", "2x", "3z"]
    ],
    gives=[("x", "y", 1, 1.5)],
)
example(
    "frequent_itemsets",
    shop_log=baskets("ABC", "ABC", "ABCD", "AB"),
    gives=[
        (list("AB"), 2, 4, 1.0),
        (list("AC"), 2, 3, 0.75),
        (list("BC"), 2, 3, 0.75),
        (list("ABC"), 3, 3, 0.75),
    ],
)
example(
    "purchase_sequences",
    shop_log=[
        make_user_event(user, "purchase", product, days)
        for user, products in [("ann", "ACBA"), ("bo", "ABA")]
        for days, product in enumerate(products)
    ],
    gives=[(list(products), 2) for products in ("AB", "BA", "AA", "ABA")],
)
example(
    "product_groups",
    shop_log=baskets("AB", "AB", "BC", "BC", "CD"),
    gives=[(product, "A", 3) for product in "ABC"],
)
example(
    "linked_users",
    shop_log=[
        make_user_event(user, "view", "A", session=session)
        for session, users in [("1", "bo cy guest"), ("2", "ann cy"), ("3", "di guest")]
        for user in users.split()
    ],
    gives=[("ann", "ann", 3), ("bo", "ann", 3), ("cy", "ann", 3), ("di", "di", 1)],
)
example(
    "recency_affinity",
    shop_log=[
        make_user_event("ann", "purchase", "A"),
        make_user_event("ann", "cart", "A", 7),
        make_user_event("ann", "view", "A", 14),
    ],
    gives=[("ann", "A", 9, 5 / 4 + 3 / 2 + 1)],
)
example(
    "category_affinity",
    shop_log=[
        make_user_event("ann", "cart", "A"),
        make_user_event("ann", "view", "B", category="books"),
    ],
    gives=[("ann", "toys", 3, 0.75, 1), ("ann", "books", 1, 0.25, 2)],
)
example(
    "cart_recovery",
    shop_log=[
        make_user_event("bo", "cart", "A", 1, "s"),
        *(make_user_event("bo", "purchase", "A", n) for n in (1, 2, 3)),
    ],
    gives=[("s", "bo", "A", on(1), on(2), 86_400)],
)
example(
    "campaign_send_list",
    shop_log=[
        make_user_event("ann", "cart", product, days)
        for days, product in enumerate("ABC")
    ],
    campaign_sends=[(1, "ann", "C", HIGH, on(2))],
    gives=[("ann", "B", STANDARD, on(1))],
)
example(
    "campaign_attribution",
    shop_log=[make_user_event("ann", "purchase", "A", days) for days in (2, 8, 9)],
    campaign_sends=[(1, "ann", "A", STANDARD, on(0)), (2, "ann", "A", HIGH, on(1))],
    gives=[(day(0), STANDARD, 1, 0, 0, 0.0), (day(0), HIGH, 1, 1, 2, 1.0)],
)
example(
    "campaign_addon_offers",
    shop_log=[
        make_user_event("ann", "cart", "A"),
        make_user_event("ann", "purchase", "B"),
        make_user_event("bo", "cart", "Z"),
    ],
    stored_pairs=[("A", "B", 5), ("C", "A", 2)],
    gives=[("ann", "A", "C", 2), ("bo", "Z", None, None)],
)
example(
    "campaign_weight_sensitivity",
    # Z ranks below the four products with two views each only when the cart weight is 1.
    shop_log=[make_user_event("u", "cart", "Z"), *views("s", "ABCD" * 2)],
    gives=[
        ("1-1-1", 3, 1, 0, 1),
        *(("1-1-1", k, 1, 1, 0) for k in (5, 10)),
        *((weights, k, 1, 1, 0) for weights in ("1-3-5", "1-5-10") for k in (3, 5, 10)),
    ],
)
example(
    "cross_sell_recommendations",
    shop_log=[make_user_event("ann", "purchase", "D")],
    stored_profiles=[profile("ann", ("A", 2), ("B", 3))],
    stored_pairs=[
        ("A", "B", 9),
        ("A", "C", 1),
        ("B", "C", 2),
        ("A", "D", 9),
        ("A", "E", 5),
    ],
    gives=[("ann", 1, "E", 10), ("ann", 2, "C", 8)],
)
example(
    "related_products_by_hops",
    stored_pairs=[("A", "B", 1), ("B", "C", 1)],
    gives=[(*pair, 1) for pair in ("AB", "BA", "BC", "CB")]
    + [("A", "C", 2), ("C", "A", 2)],
)
example(
    "recommendation_backtest",
    shop_log=[
        make_user_event("ann", "cart", "A"),
        *(make_user_event(user, "view", "B") for user in ("ann", "bo")),
        *(
            make_user_event(user, "purchase", product, 20)
            for user, product in [("ann", "B"), ("bo", "C"), ("cy", "B")]
        ),
    ],
    gives=[(1, 2, 0, 0.0, 0.0), *((k, 2, 1, 0.5, 0.5) for k in range(2, 6))],
)
example(
    "session_summary",
    shop_log=[*views("s", "AAB"), make_event("s", "bo", None, "cart", None)],
    gives=[("s", at(0), at(2), 3, 1, 0, 2, 2, "abandoned")],
)
example(
    "viewed_together",
    shop_log=views("1", "ABA") + views("2", "ABC") + views("3", "A"),
    gives=[("A", 1, "B", 2, 2 / 3), ("B", 1, "A", 2, 2 / 3)],
)
example(
    "viewed_then_bought",
    shop_log=[
        *views("1", "AC"),
        make_event("1", "u", "B", "purchase", at(0)),
        *views("2", "A"),
    ],
    gives=[("A", 1, "B", 1, 0.5)],
)
example(
    "next_product_transitions",
    shop_log=views("1", "AABAC") + views("2", "AB"),
    gives=[("A", "B", 2, 2 / 3), ("A", "C", 1, 1 / 3), ("B", "A", 1, 1.0)],
)
example(
    "product_funnel",
    shop_log=[
        make_user_event("u", event_type, "A", days, session)
        for session, event_types in [
            ("1", "view cart purchase"),
            ("2", "cart view purchase"),
        ]
        for days, event_type in enumerate(event_types.split())
    ],
    gives=[("A", 2, 1, 1, 0.5, 1.0)],
)
example(
    "trending_products",
    shop_log=[
        make_user_event("u", "cart", "A"),
        make_user_event("u", "purchase", "A", 7),
        make_user_event("u", "view", "A", 14),
    ],
    gives=[(day(0), 1, "A", 3, 0, 3), (day(7), 1, "A", 5, 3, 2)],
)
example(
    "engagement_segments",
    shop_log=[
        make_user_event("ann", "purchase", "A"),
        make_user_event("bo", "view", "A"),
        make_user_event("bo", "view", "A", 1),
    ],
    gives=[("ann", day(0), 1, 5, 1, 1, 3), ("bo", day(1), 2, 2, 3, 3, 1)],
)
example(
    "cohort_retention",
    shop_log=[
        make_user_event("ann", "view", "A"),
        make_user_event("bo", "view", "A", 6),
        make_user_event("bo", "purchase", "A", 14),
    ],
    gives=[(day(0), 0, 2, 2, 0, 1.0), (day(0), 2, 2, 1, 1, 0.5)],
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently to save time and return futures keyed by query name."""
    module_tests = [test for test in request.session.items if test.path == request.path]
    example_tests = [test for test in module_tests if "outcomes" in test.fixturenames]
    queries = all_queries()
    input_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in (test.callspec.params["name"] for test in example_tests)
    }

    def run_query(name: str):
        return queries[name](spark, input_dirs[name]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in input_dirs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert_rows(outcomes[name].result(), EXAMPLES[name][1])
