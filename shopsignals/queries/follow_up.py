"""Queries for targeting, scheduling and auditing follow-up messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import follow_up
from shopsignals.queries.campaign import CART_RECOVERY_SQL, OPEN_TARGETS_SQL
from shopsignals.queries.networks import HOUSEHOLDS_SQL
from shopsignals.queries.shared_sql import (
    ABANDONED_CARTS_CTE,
    CAMPAIGN_FLAG_EXPR,
    SCORES_CTE,
    STORED_ENTRIES_CTE,
)
from shopsignals.sources.tables import read_table, read_tables


def household_send_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next message to send to each household of linked accounts."""
    tables = read_tables(
        spark, data_dir, "shop_log", "stored_profiles", "campaign_sends"
    )
    return follow_up.select_household_messages(*tables)


HOUSEHOLD_MESSAGES_SQL = f"""
SELECT household_id, household_size, user_id, product_id, campaign_flag, abandoned_at
FROM ({OPEN_TARGETS_SQL}) JOIN ({HOUSEHOLDS_SQL}) USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY household_id ORDER BY campaign_flag, abandoned_at DESC, product_id, user_id) = 1
"""


def left_behind_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items left in the cart after a partial checkout, with their campaign flags."""
    return follow_up.find_partial_checkout_items(
        *read_tables(spark, data_dir, "shop_log", "stored_profiles")
    )


LEFT_BEHIND_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {STORED_ENTRIES_CTE},
items AS (
    SELECT user_id, product_id, max(event_time) AS carted_at
    FROM carts SEMI JOIN purchases checkout USING (session_id)
    ANTI JOIN purchases bought USING (session_id, product_id)
    ANTI JOIN purchases owned USING (user_id, product_id)
    GROUP BY ALL
)
SELECT user_id, product_id, carted_at, {CAMPAIGN_FLAG_EXPR} AS campaign_flag
FROM items LEFT JOIN listed USING (user_id, product_id)
"""


def repurchase_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's next purchase date for regularly repurchased products."""
    return follow_up.predict_repurchase_dates(read_table(spark, data_dir, "shop_log"))


REPURCHASE_DATES_SQL = """
WITH days AS (
    SELECT DISTINCT user_id, product_id, event_time::DATE AS day FROM shop_log
    WHERE event_type = 'purchase' AND user_id NOT IN ('', 'guest') AND product_id <> ''
        AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY day) AS gap
    FROM days QUALIFY gap IS NOT NULL
),
cycles AS (
    SELECT product_id, ceil(avg(gap))::INT AS cycle_days
    FROM gaps GROUP BY product_id HAVING count(DISTINCT user_id) >= 3
)
SELECT user_id, product_id, max(day) AS last_bought, cycle_days, max(day) + cycle_days AS due_date
FROM days JOIN cycles USING (product_id) GROUP BY user_id, product_id, cycle_days
"""


def cart_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative cart recovery rate by campaign flag and days since abandonment."""
    return follow_up.compute_recovery_curve(
        *read_tables(spark, data_dir, "shop_log", "stored_profiles")
    )


RECOVERY_CURVE_SQL = f"""
WITH {STORED_ENTRIES_CTE},
watched AS (
    SELECT {CAMPAIGN_FLAG_EXPR} AS campaign_flag, recovered_at, greatest(0,
        coalesce(recovered_at::DATE, (SELECT max(load_date) FROM shop_log)) - abandoned_at::DATE
    )::INT AS days
    FROM ({CART_RECOVERY_SQL}) LEFT JOIN listed USING (user_id, product_id)
    WHERE abandoned_at IS NOT NULL AND user_id NOT IN ('', 'guest')
),
steps AS (
    SELECT campaign_flag, days,
        (SELECT count(*) FROM watched longer
            WHERE longer.campaign_flag = w.campaign_flag AND longer.days >= w.days) AS waiting,
        count(recovered_at) AS recovered
    FROM watched w GROUP BY campaign_flag, days
)
SELECT *, 1 - product(1 - recovered / waiting) OVER (
    PARTITION BY campaign_flag ORDER BY days) AS recovered_share
FROM steps
"""


def campaign_send_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as needed, not sent, no prior cart, already bought or repeated."""
    return follow_up.audit_sends(
        *read_tables(spark, data_dir, "campaign_sends", "shop_log")
    )


SEND_VERDICTS_SQL = """
WITH known AS (
    SELECT s.*, max(event_time) FILTER (event_type = 'cart') AS carted_at,
        max(event_time) FILTER (event_type = 'purchase') AS bought_at
    FROM campaign_sends s LEFT JOIN shop_log e
        ON e.user_id = s.user_id AND e.product_id = s.product_id AND event_time <= sent_at
    GROUP BY ALL
)
SELECT * EXCLUDE (bought_at), CASE
    WHEN sent_at IS NULL THEN 'not_sent'
    WHEN carted_at IS NULL THEN 'no_cart'
    WHEN bought_at >= carted_at THEN 'already_bought'
    WHEN carted_at <= lag(sent_at) OVER (PARTITION BY user_id, product_id ORDER BY sent_at, send_id)
        THEN 'repeated'
    ELSE 'needed' END AS verdict
FROM known
"""


def cart_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently purchased substitutes for each abandoned product."""
    return follow_up.find_substitutes(read_table(spark, data_dir, "shop_log"))


SUBSTITUTES_SQL = f"""
WITH {ABANDONED_CARTS_CTE},
given_up AS (
    SELECT user_id, category, product_id, max(event_time) AS abandoned_at
    FROM abandoned ANTI JOIN purchases USING (user_id, product_id)
    WHERE user_id NOT IN ('', 'guest') AND product_id <> '' AND category <> '' GROUP BY ALL
),
switches AS (
    SELECT c.*, first(p.product_id ORDER BY event_time, p.product_id) AS substitute
    FROM given_up c JOIN purchases p USING (user_id, category)
    WHERE p.product_id <> '' AND event_time > abandoned_at
        AND event_time <= abandoned_at + INTERVAL 7 DAY
    GROUP BY ALL
),
totals AS (SELECT product_id, substitute, count(DISTINCT user_id) AS n FROM switches GROUP BY ALL)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY n DESC, substitute)::INT AS rank,
    substitute, n AS users
FROM totals QUALIFY rank <= 3
"""


def discount_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earlier targets' purchase rates over the log's last two weeks, by profile rank."""
    return follow_up.backtest_discount_rule(read_table(spark, data_dir, "shop_log"))


PURCHASES_BY_RANK_SQL = f"""
WITH split AS (
    SELECT *, load_date > (SELECT max(load_date) - 14 FROM shop_log) AS later FROM shop_log
),
ranked AS (
    WITH shop_log AS (FROM split WHERE NOT later), {SCORES_CTE}, {ABANDONED_CARTS_CTE}
    SELECT user_id, product_id, rank <= 5 AS is_listed, CASE WHEN rank <= 5 THEN rank END AS rank
    FROM targets JOIN scores USING (user_id, product_id) WHERE user_id NOT IN ('', 'guest')
),
buyers AS (
    SELECT DISTINCT user_id, product_id, later FROM split WHERE later AND event_type = 'purchase'
)
SELECT {CAMPAIGN_FLAG_EXPR} AS campaign_flag, rank, count(*) AS targets, count(later) AS bought,
    bought / targets AS purchase_rate
FROM ranked LEFT JOIN buyers USING (user_id, product_id) GROUP BY is_listed, rank
"""
