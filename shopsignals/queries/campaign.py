"""Cart abandonment and recovery campaign queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs import all_phases, cart_campaign
from shopsignals.operators import abandonment, affinity, baskets, campaign, trial
from shopsignals.plans.joins import cross_join_single_rows
from shopsignals.plans.scratch import new_scratch_path
from shopsignals.queries.shared_sql import (
    ABANDONED_CARTS_CTE,
    BASKETS_CTE,
    CAMPAIGN_FLAG_EXPR,
    SCORES_CTE,
    STORED_ENTRIES_CTE,
    STORED_PARTNERS_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.store import Store, create_scratch_store
from shopsignals.sources.tables import read_table, read_tables


def abandonment_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign job and read back each abandoned user-product pair with its campaign flag."""
    output = create_scratch_store(spark)
    cart_campaign.run(
        *read_tables(spark, data_dir, "shop_log", "stored_profiles"), output
    )
    return output.read(cart_campaign.CAMPAIGN)


STORED_PROFILE_CAMPAIGN_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {STORED_ENTRIES_CTE}
SELECT user_id, product_id, {CAMPAIGN_FLAG_EXPR} AS campaign_flag
FROM targets LEFT JOIN listed USING (user_id, product_id)
"""


def all_phases_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four phases and return the campaign, flagged using profiles built from the same log."""
    output_path = new_scratch_path(spark, "phases")
    all_phases.run(read_table(spark, data_dir, "shop_log"), output_path, run_id="first")
    return Store(spark, f"{output_path}/campaign").read(cart_campaign.CAMPAIGN)


FRESH_PROFILE_CAMPAIGN_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {SCORES_CTE}
SELECT user_id, product_id, {CAMPAIGN_FLAG_EXPR} AS campaign_flag
FROM targets JOIN (SELECT *, rank <= 5 AS is_listed FROM scores) USING (user_id, product_id)
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts for each stage of the basket and campaign jobs as a single row."""
    events = read_table(spark, data_dir, "shop_log")
    purchase_sessions = abandonment.purchase_sessions(events)
    return cross_join_single_rows(
        events.groupBy().count().toDF("rows_loaded"),
        baskets.summarize_baskets(baskets.get_purchased_items(events)),
        abandonment.count_abandonment_stages(
            purchase_sessions, abandonment.count_cart_events(events, purchase_sessions)
        ),
    )


STAGE_COUNTS_SQL = f"""
WITH {BASKETS_CTE}, {ABANDONED_CARTS_CTE}
SELECT (SELECT count(*) FROM shop_log) AS rows_loaded,
    (SELECT count(*) FROM purchases WHERE product_id <> '') AS purchase_events,
    (SELECT count(*) FROM (SELECT DISTINCT session_id FROM multi_items)) AS multi_product_sessions,
    (SELECT count(*) FROM carts) AS cart_events,
    (SELECT count(DISTINCT session_id) FROM purchases) AS purchase_sessions,
    (SELECT count(*) FROM abandoned) AS abandonment_events,
    (SELECT count(*) FROM targets) AS abandonment_pairs
"""


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and share of the discount and reminder segments."""
    events, profiles = read_tables(spark, data_dir, "shop_log", "stored_profiles")
    return campaign.compute_segment_sizes(campaign.build_campaign(events, profiles))


CAMPAIGN_SUMMARY_SQL = f"""
SELECT campaign_flag, count(user_id) AS abandoners, (sum(count(user_id)) OVER ())::BIGINT AS total,
    100 * count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS pct
FROM (VALUES ('High_Discount'), ('Standard_Reminder')) flags (campaign_flag)
LEFT JOIN ({STORED_PROFILE_CAMPAIGN_SQL}) USING (campaign_flag)
GROUP BY campaign_flag
"""


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abandoned cart item with its time to recovery, if it was later purchased."""
    return abandonment.cart_recovery(read_table(spark, data_dir, "shop_log"))


CART_RECOVERY_SQL = f"""
WITH {ABANDONED_CARTS_CTE},
left_carts AS (
    SELECT session_id, user_id, product_id, max(event_time) AS abandoned_at
    FROM abandoned GROUP BY ALL
)
SELECT c.*, min(event_time) AS recovered_at,
    (epoch_us(min(event_time)) - epoch_us(abandoned_at)) // 1000000 AS seconds_to_recover
FROM left_carts c LEFT JOIN purchases p
    ON p.user_id = c.user_id AND p.product_id = c.product_id AND event_time > abandoned_at
GROUP BY c.session_id, c.user_id, c.product_id, abandoned_at
"""


def campaign_send_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the send list and read back the next message for each targeted user."""
    output = create_scratch_store(spark)
    tables = read_tables(
        spark, data_dir, "shop_log", "stored_profiles", "campaign_sends"
    )
    cart_campaign.publish_send_list(*tables, output)
    return output.read(cart_campaign.MESSAGES)


OPEN_TARGETS_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {STORED_ENTRIES_CTE},
candidates AS (
    SELECT user_id, product_id, max(event_time) AS abandoned_at
    FROM abandoned WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT user_id, product_id, {CAMPAIGN_FLAG_EXPR} AS campaign_flag, abandoned_at
FROM candidates c LEFT JOIN listed USING (user_id, product_id)
WHERE NOT EXISTS (FROM purchases p WHERE p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time >= abandoned_at)
    AND NOT EXISTS (FROM campaign_sends s WHERE s.user_id = c.user_id
        AND s.product_id = c.product_id AND s.sent_at >= abandoned_at)
"""

CAMPAIGN_SEND_LIST_SQL = f"""
SELECT * FROM ({OPEN_TARGETS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY campaign_flag, abandoned_at DESC, product_id) = 1
"""


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly conversion rates for discounts and reminders using last-touch attribution."""
    sends, events = read_tables(spark, data_dir, "campaign_sends", "shop_log")
    return campaign.compute_weekly_conversion(
        campaign.attribute_purchases_to_sends(sends, events)
    )


CAMPAIGN_ATTRIBUTION_SQL = """
WITH credits AS (
    SELECT send_id, true AS credited
    FROM (SELECT DISTINCT user_id, product_id, event_time FROM shop_log
        WHERE event_type = 'purchase')
    JOIN campaign_sends USING (user_id, product_id)
    WHERE sent_at < event_time AND event_time <= sent_at + INTERVAL 7 DAY
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id, event_time ORDER BY sent_at DESC, send_id DESC) = 1
)
SELECT date_trunc('week', sent_at)::DATE AS week_start, campaign_flag,
    count(DISTINCT send_id) AS sends, count(DISTINCT send_id) FILTER (credited) AS converted_sends,
    count(credited) AS purchases, converted_sends / sends AS conversion_rate
FROM campaign_sends LEFT JOIN credits USING (send_id)
WHERE sent_at IS NOT NULL GROUP BY week_start, campaign_flag
"""


def campaign_addon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best bought-together item to offer with each abandoned product."""
    return campaign.build_addon_offers(
        *read_tables(spark, data_dir, "shop_log", "stored_pairs")
    )


CAMPAIGN_ADDON_OFFERS_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {STORED_PARTNERS_CTE},
offers AS (
    SELECT user_id, product_id, other_item AS addon_item, pair_count
    FROM targets t JOIN partners ON item_id = product_id AND other_item <> product_id
    WHERE NOT EXISTS (FROM purchases p WHERE p.user_id = t.user_id AND p.product_id = other_item)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rank) = 1
)
SELECT * FROM targets LEFT JOIN offers USING (user_id, product_id)
"""


def campaign_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount counts across three sets of event weights and three profile sizes."""
    return campaign.compute_weight_sensitivity(read_table(spark, data_dir, "shop_log"))


CAMPAIGN_WEIGHT_SENSITIVITY_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {WEIGHTED_EVENTS_CTE},
settings AS (
    FROM (VALUES ('1-3-5', 3, 5), ('1-1-1', 1, 1), ('1-5-10', 5, 10)) w (weights, cart, purchase),
        (VALUES (3), (5), (10)) k (top_k)
),
outcomes AS (
    SELECT weights, top_k, user_id, product_id, top_k >= row_number() OVER (
        PARTITION BY weights, top_k, user_id ORDER BY sum(CASE event_type WHEN 'view' THEN 1
            WHEN 'cart' THEN cart ELSE purchase END) DESC, product_id) AS discounted
    FROM counted, settings GROUP BY weights, top_k, user_id, product_id
),
compared AS (
    SELECT *, bool_or(discounted AND weights = '1-3-5' AND top_k = 5)
        OVER (PARTITION BY user_id, product_id) AS standard
    FROM outcomes SEMI JOIN targets USING (user_id, product_id)
)
SELECT weights, top_k, count(user_id) AS abandoners, count(*) FILTER (discounted) AS high_discount,
    count(*) FILTER (discounted <> standard) AS changed
FROM settings LEFT JOIN compared USING (weights, top_k) GROUP BY ALL
"""


def campaign_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaign targets, with a reproducible random 10% of users assigned to control."""
    return campaign.assign_arms(
        campaign.get_campaign_targets(read_table(spark, data_dir, "shop_log"))
    )


def discount_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order rate uplift in the randomised discount trial for favourite and other products."""
    messages, profiles = read_tables(
        spark, data_dir, "discount_trial", "stored_profiles"
    )
    return trial.estimate_trial_uplift(
        messages, affinity.get_profile_products(profiles), "favourite"
    )


TRIAL_UPLIFT_SQL = f"""
WITH {STORED_ENTRIES_CTE},
messages AS (
    SELECT user_id, campaign_flag = 'High_Discount' AS discounted,
        unnest(['all', CASE WHEN is_listed THEN 'favourite' ELSE 'other' END]) AS segment,
        coalesce(sent_at < ordered_at AND ordered_at <= sent_at + INTERVAL 7 DAY, false)::INT AS won
    FROM discount_trial LEFT JOIN listed USING (user_id, product_id)
    WHERE sent_at IS NOT NULL AND campaign_flag IN ('High_Discount', 'Standard_Reminder')
),
terms AS (
    SELECT *, (won - avg(won) OVER arm) / count(*) OVER arm * if(discounted, 1, -1) AS term
    FROM messages WINDOW arm AS (PARTITION BY segment, discounted)
),
errors AS (
    SELECT segment, sqrt(sum(total * total)) AS error
    FROM (SELECT segment, sum(term) AS total FROM terms GROUP BY segment, user_id) GROUP BY segment
)
SELECT segment, count(*) FILTER (discounted) AS discounts,
    count(*) FILTER (NOT discounted) AS reminders, avg(won) FILTER (discounted) AS discount_rate,
    avg(won) FILTER (NOT discounted) AS reminder_rate, discount_rate - reminder_rate AS uplift,
    CASE WHEN uplift IS NOT NULL THEN min(error) END AS std_error
FROM (VALUES ('favourite'), ('other'), ('all')) AS segments (segment)
LEFT JOIN messages USING (segment) LEFT JOIN errors USING (segment) GROUP BY segment
"""
