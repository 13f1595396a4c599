"""Session behaviour, user engagement and retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import audience, browsing
from shopsignals.queries.shared_sql import WEIGHTED_EVENTS_CTE
from shopsignals.sources.tables import read_table

_TIMESTAMPED_EVENTS_CTE = """
timed AS (
    FROM shop_log WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND product_id <> ''
),
views AS (FROM timed WHERE event_type = 'view')"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times, activity counts and outcome of each session."""
    return browsing.session_summary(read_table(spark, data_dir, "shop_log"))


SESSION_SUMMARY_SQL = """
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users,
    count(DISTINCT product_id) AS products,
    CASE WHEN purchases > 0 THEN 'purchased' WHEN carts > 0 THEN 'abandoned' ELSE 'browsed' END
        AS outcome
FROM shop_log WHERE session_id IS NOT NULL GROUP BY session_id
"""


def viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products by Jaccard similarity of their sessions."""
    return browsing.viewed_together(read_table(spark, data_dir, "shop_log"))


VIEWED_TOGETHER_SQL = """
WITH views AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS own
    FROM shop_log WHERE event_type = 'view' AND session_id IS NOT NULL AND product_id <> ''
    GROUP BY session_id, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product, count(*) AS shared_sessions,
        count(*) / (a.own + b.own - count(*)) AS similarity
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.own, b.own HAVING count(*) >= 2
)
SELECT product_id,
    row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, other_product)::INT AS rank,
    other_product, shared_sessions, similarity
FROM pairs QUALIFY rank <= 5
"""


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products purchased after viewing each product in the same session."""
    return browsing.viewed_then_bought(read_table(spark, data_dir, "shop_log"))


VIEWED_THEN_BOUGHT_SQL = f"""
WITH {_TIMESTAMPED_EVENTS_CTE},
leads AS (
    SELECT v.product_id AS viewed_product, b.product_id AS bought_product,
        count(DISTINCT v.session_id) AS sessions
    FROM views v JOIN timed b ON b.session_id = v.session_id AND b.event_time >= v.event_time
    WHERE b.event_type = 'purchase' GROUP BY ALL
),
viewers AS (SELECT product_id, count(DISTINCT session_id) AS viewing FROM views GROUP BY ALL)
SELECT viewed_product, row_number() OVER (
        PARTITION BY viewed_product ORDER BY sessions DESC, bought_product)::INT AS rank,
    bought_product, sessions, sessions / viewing AS share
FROM leads JOIN viewers ON product_id = viewed_product QUALIFY rank <= 5
"""


def next_product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between product pages."""
    return browsing.compute_page_transitions(read_table(spark, data_dir, "shop_log"))


PAGE_TRANSITIONS_SQL = f"""
WITH {_TIMESTAMPED_EVENTS_CTE},
steps AS (
    SELECT product_id AS from_product,
        lead(product_id) OVER (
            PARTITION BY session_id ORDER BY event_time, product_id) AS to_product
    FROM views
)
SELECT from_product, to_product, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM steps WHERE from_product <> to_product GROUP BY from_product, to_product
"""


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per product at each step of the ordered view, cart and purchase funnel."""
    return browsing.product_funnel(read_table(spark, data_dir, "shop_log"))


PRODUCT_FUNNEL_SQL = f"""
WITH {_TIMESTAMPED_EVENTS_CTE},
viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
        OVER (PARTITION BY session_id, product_id) AS viewed_at
    FROM timed
),
carted AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
        OVER (PARTITION BY session_id, product_id) AS carted_at
    FROM viewed WHERE viewed_at IS NOT NULL
),
steps AS (
    SELECT product_id, count(DISTINCT session_id) AS viewed,
        count(DISTINCT session_id) FILTER (carted_at IS NOT NULL) AS carted,
        count(DISTINCT session_id) FILTER (event_type = 'purchase' AND event_time >= carted_at)
            AS purchased
    FROM carted GROUP BY product_id
)
SELECT *, carted / viewed AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate FROM steps
"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 products by week-over-week gain in weighted activity."""
    return browsing.trending_products(read_table(spark, data_dir, "shop_log"))


WEEKLY_RISERS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, product_id,
        sum(weight)::BIGINT AS score
    FROM weighted WHERE event_time IS NOT NULL AND product_id <> '' GROUP BY ALL
),
gains AS (
    SELECT w.*, coalesce(p.score, 0) AS previous_score, w.score - previous_score AS gain
    FROM weekly w LEFT JOIN weekly p
        ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product_id)::INT AS rank,
    product_id, score, previous_score, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 20
"""


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user bands from 1 to 5 for recency, frequency and total affinity."""
    return audience.assign_engagement_bands(read_table(spark, data_dir, "shop_log"))


ENGAGEMENT_BANDS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
users AS (
    SELECT user_id, max(coalesce(event_time::DATE, load_date)) AS last_active,
        count(DISTINCT session_id) AS sessions, sum(weight)::BIGINT AS score
    FROM counted GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_active) - 1) // count(*) OVER ())::INT AS recency_band,
    (1 + 5 * (rank() OVER (ORDER BY sessions) - 1) // count(*) OVER ())::INT AS frequency_band,
    (1 + 5 * (rank() OVER (ORDER BY score) - 1) // count(*) OVER ())::INT AS score_band
FROM users
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, buyers and retention by weekly cohort and week offset."""
    return audience.cohort_retention(read_table(spark, data_dir, "shop_log"))


COHORT_RETENTION_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
events AS (
    SELECT user_id, event_type, date_trunc('week', event_time)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM weighted WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM events GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    active_users / cohort_size AS retention
FROM events JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per week."""
    return audience.weekly_user_flow(read_table(spark, data_dir, "shop_log"))


WEEKLY_USER_FLOW_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week_start,
        week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM shop_log WHERE event_type IN ('view', 'cart', 'purchase')
        AND user_id IS NOT NULL AND event_time IS NOT NULL
),
expected AS (SELECT user_id, week_start + 7 AS week_start, true AS is_expected FROM active)
SELECT week_start, count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (NOT is_first AND is_expected) AS retained_users,
    count(*) FILTER (NOT is_first AND is_expected IS NULL) AS returned_users,
    CASE WHEN week_start + 6 <= (SELECT max(load_date) FROM shop_log)
        THEN count(*) FILTER (is_first IS NULL) END AS lapsed_users
FROM active FULL JOIN expected USING (user_id, week_start)
WHERE week_start <= (SELECT max(load_date) FROM shop_log) GROUP BY week_start
"""
