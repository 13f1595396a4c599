"""Tests that each query with an exact result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignals.queries import (
    affinity,
    baskets,
    behaviour,
    campaign,
    estimates,
    follow_up,
    loading,
    lookups,
    monitoring,
    networks,
    products,
    streams,
    upkeep,
)
from tests.helpers import LARGE_SCALE_CONF, assert_rows, run_sql, settings

REFERENCE_SQL = {
    baskets.market_basket_job: baskets.TOP_PRODUCTS_AND_PAIRS_SQL,
    baskets.session_baskets: baskets.SESSION_BASKETS_SQL,
    baskets.product_support: baskets.PRODUCT_SUPPORT_SQL,
    baskets.pair_counts: baskets.PAIR_COUNTS_SQL,
    baskets.association_rules: baskets.ASSOCIATION_RULES_SQL,
    baskets.product_partners: baskets.PRODUCT_PARTNERS_SQL,
    baskets.category_pairs: baskets.CATEGORY_PAIRS_SQL,
    baskets.frequent_itemsets: baskets.FREQUENT_ITEMSETS_SQL,
    baskets.purchase_sequences: baskets.PURCHASE_SEQUENCES_SQL,
    affinity.affinity_profiles_job: affinity.USER_PROFILES_SQL,
    affinity.affinity_scores: affinity.AFFINITY_SCORES_SQL,
    affinity.user_top_products: affinity.USER_TOP_PRODUCTS_SQL,
    affinity.affinity_summary: affinity.AFFINITY_SUMMARY_SQL,
    affinity.recency_affinity: affinity.RECENCY_AFFINITY_SQL,
    affinity.category_affinity: affinity.CATEGORY_AFFINITY_SQL,
    affinity.profile_drift: affinity.PROFILE_DRIFT_SQL,
    affinity.cleaned_affinity_profiles: affinity.CLEANED_PROFILES_SQL,
    campaign.abandonment_campaign_job: campaign.STORED_PROFILE_CAMPAIGN_SQL,
    campaign.all_phases_run: campaign.FRESH_PROFILE_CAMPAIGN_SQL,
    campaign.stage_counts: campaign.STAGE_COUNTS_SQL,
    campaign.campaign_summary: campaign.CAMPAIGN_SUMMARY_SQL,
    campaign.cart_recovery: campaign.CART_RECOVERY_SQL,
    campaign.campaign_send_list: campaign.CAMPAIGN_SEND_LIST_SQL,
    campaign.campaign_attribution: campaign.CAMPAIGN_ATTRIBUTION_SQL,
    campaign.campaign_addon_offers: campaign.CAMPAIGN_ADDON_OFFERS_SQL,
    campaign.campaign_weight_sensitivity: campaign.CAMPAIGN_WEIGHT_SENSITIVITY_SQL,
    follow_up.household_send_list: follow_up.HOUSEHOLD_MESSAGES_SQL,
    follow_up.left_behind_items: follow_up.LEFT_BEHIND_SQL,
    follow_up.repurchase_reminders: follow_up.REPURCHASE_DATES_SQL,
    follow_up.cart_recovery_curve: follow_up.RECOVERY_CURVE_SQL,
    follow_up.campaign_send_audit: follow_up.SEND_VERDICTS_SQL,
    follow_up.cart_substitutes: follow_up.SUBSTITUTES_SQL,
    follow_up.discount_rule_backtest: follow_up.PURCHASES_BY_RANK_SQL,
    lookups.user_recommendations: lookups.USER_RECOMMENDATIONS_SQL,
    lookups.discount_check: lookups.DISCOUNT_DECISIONS_SQL,
    lookups.bought_together: lookups.BOUGHT_TOGETHER_SQL,
    lookups.interested_users: lookups.INTERESTED_USERS_SQL,
    lookups.recommendations_with_fallback: lookups.RECOMMENDATIONS_WITH_FALLBACK_SQL,
    lookups.cross_sell_recommendations: lookups.CROSS_SELL_RECOMMENDATIONS_SQL,
    lookups.similar_users: lookups.SIMILAR_USERS_SQL,
    lookups.related_products_by_hops: lookups.RELATED_PRODUCTS_BY_HOPS_SQL,
    lookups.recommendation_backtest: lookups.RECOMMENDATION_BACKTEST_SQL,
    lookups.bought_together_backtest: lookups.PARTNER_BACKTEST_SQL,
    loading.log_csv_ingest: loading.LOADED_EVENTS_SQL,
    loading.log_csv_rejects: loading.REJECTED_LINES_SQL,
    loading.profile_json_read: loading.EXPORTED_PROFILES_SQL,
    loading.unreadable_profile_files: loading.UNREADABLE_FILES_SQL,
    loading.pair_csv_read: loading.EXPORTED_PAIRS_SQL,
    loading.store_key_violations: loading.KEY_VIOLATIONS_SQL,
    loading.store_refresh_job: loading.EXPORT_OUTCOMES_SQL,
    loading.profile_export_formats: loading.PROFILES_PER_FORMAT_SQL,
    loading.log_quality_report: loading.LOG_QUALITY_REPORT_SQL,
    loading.session_user_backfill: loading.SESSION_USER_BACKFILL_SQL,
    loading.crawler_sessions: loading.CRAWLER_SESSIONS_SQL,
    monitoring.delivery_delays: monitoring.DELIVERY_DELAYS_SQL,
    monitoring.delivery_volume_check: monitoring.VOLUME_DEVIATIONS_SQL,
    monitoring.lookup_coverage: monitoring.LOOKUP_COVERAGE_SQL,
    monitoring.partner_drift: monitoring.PARTNER_DRIFT_SQL,
    upkeep.affinity_incremental_merge: upkeep.DATED_SCORES_SQL,
    upkeep.profile_store_upsert: upkeep.UPSERTED_PROFILES_SQL,
    upkeep.pair_store_merge: upkeep.MERGED_PAIRS_SQL,
    upkeep.daily_funnel_backfill: upkeep.DAILY_FUNNEL_SQL,
    upkeep.profile_history: upkeep.PROFILE_HISTORY_SQL,
    upkeep.campaign_change_feed: upkeep.CAMPAIGN_CHANGES_SQL,
    behaviour.session_summary: behaviour.SESSION_SUMMARY_SQL,
    behaviour.viewed_together: behaviour.VIEWED_TOGETHER_SQL,
    behaviour.viewed_then_bought: behaviour.VIEWED_THEN_BOUGHT_SQL,
    behaviour.next_product_transitions: behaviour.PAGE_TRANSITIONS_SQL,
    behaviour.product_funnel: behaviour.PRODUCT_FUNNEL_SQL,
    behaviour.trending_products: behaviour.WEEKLY_RISERS_SQL,
    behaviour.engagement_segments: behaviour.ENGAGEMENT_BANDS_SQL,
    behaviour.cohort_retention: behaviour.COHORT_RETENTION_SQL,
    behaviour.weekly_user_flow: behaviour.WEEKLY_USER_FLOW_SQL,
    products.product_master: products.PRODUCT_MASTER_SQL,
    products.product_id_variants: products.ID_VARIANTS_SQL,
    products.product_abandonment_rates: products.ABANDONMENT_RATES_SQL,
    products.product_exit_rates: products.EXIT_RATES_SQL,
    products.time_to_purchase: products.TIME_TO_PURCHASE_SQL,
    networks.product_groups: networks.PRODUCT_GROUPS_SQL,
    networks.linked_users: networks.HOUSEHOLDS_SQL,
    estimates.approx_frequent_pairs: estimates.HEAVY_PAIRS_SQL,
    loading.delivery_handover_job: loading.DELIVERED_CAMPAIGN_SQL,
    lookups.lookup_replies_job: lookups.REPLIES_SQL,
    upkeep.inactive_user_erasure: upkeep.ERASURE_RECEIPT_SQL,
    campaign.discount_trial_readout: campaign.TRIAL_UPLIFT_SQL,
    streams.stream_log_dedup: streams.CLEAN_EVENTS_SQL,
    streams.stream_affinity_profiles: affinity.USER_PROFILES_SQL,
    streams.stream_pair_counts: baskets.PAIR_COUNTS_SQL,
    streams.stream_abandonment_alerts: streams.STANDING_ALERTS_SQL,
    streams.stream_recovered_carts: streams.RECOVERED_CARTS_SQL,
    streams.stream_trending_products: streams.WINDOW_LEADERS_SQL,
    streams.stream_user_visits: streams.USER_VISITS_SQL,
    streams.stream_discount_decisions: lookups.TIMED_DISCOUNT_DECISIONS_SQL,
}


@pytest.fixture(scope="module", params=["small_shop", "odd_shop", "empty_shop"])
def answered_shop(request, spark):
    """Return the dataset path and a future per selected query, run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    tests = [
        test for test in request.session.items if "answered_shop" in test.fixturenames
    ]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.toArrow()

    with settings(spark, LARGE_SCALE_CONF if request.param == "odd_shop" else {}):
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                query: pool.submit(run_query, query) for query in selected_queries
            }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(answered_shop, query):
    data_dir, futures = answered_shop
    result_df, actual = futures[query].result()

    expected = run_sql(data_dir, REFERENCE_SQL[query])
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows(actual, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


def test_reference_sql_returns_rows_for_at_least_one_dataset(small_shop, odd_shop):
    def is_empty(sql: str) -> bool:
        return not any(
            len(run_sql(data_dir, sql)) for data_dir in (odd_shop, small_shop)
        )

    assert [
        query.__name__ for query, sql in REFERENCE_SQL.items() if is_empty(sql)
    ] == []
