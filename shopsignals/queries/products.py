"""Queries that derive product attributes and metrics from the event log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import products
from shopsignals.queries.shared_sql import ABANDONED_CARTS_CTE
from shopsignals.sources.tables import read_table


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent category, first and last seen dates, and event counts."""
    return products.describe_products(read_table(spark, data_dir, "shop_log"))


PRODUCT_MASTER_SQL = """
WITH winners AS (
    SELECT product_id, category,
        count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS category_share
    FROM shop_log WHERE category <> '' GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
)
SELECT product_id, winners.category, category_share,
    min(coalesce(event_time::DATE, load_date)) AS first_seen,
    max(coalesce(event_time::DATE, load_date)) AS last_seen,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM shop_log LEFT JOIN winners USING (product_id) WHERE product_id <> '' GROUP BY ALL
"""


def product_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ from a more frequent one only in case, spacing or a tracking suffix."""
    return products.find_id_variants(read_table(spark, data_dir, "shop_log"))


ID_VARIANTS_SQL = """
SELECT product_id, count(*) AS events, first(product_id) OVER spellings AS usual_id,
    first(count(*)) OVER spellings AS usual_events
FROM shop_log WHERE product_id <> '' GROUP BY product_id
WINDOW spellings AS (PARTITION BY lower(trim(split_part(product_id, '?', 1), ' '))
    ORDER BY count(*) DESC, product_id)
QUALIFY product_id <> usual_id
"""


def product_abandonment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cart abandonment rate and its Wilson score lower bound."""
    return products.compute_abandonment_rates(read_table(spark, data_dir, "shop_log"))


ABANDONMENT_RATES_SQL = f"""
WITH {ABANDONED_CARTS_CTE},
rates AS (
    SELECT product_id, count(DISTINCT session_id) AS carted,
        count(DISTINCT session_id) FILTER (session_id IN (SELECT session_id FROM abandoned)) AS lost
    FROM carts GROUP BY product_id
)
SELECT product_id, carted, lost AS abandoned, lost / carted AS rate,
    (rate + 1.96 ^ 2 / (2 * carted)
        - 1.96 * sqrt(rate * (1 - rate) / carted + 1.96 ^ 2 / (4 * carted ^ 2))
    ) / (1 + 1.96 ^ 2 / carted) AS rate_at_least
FROM rates
"""


def product_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product page's entries, exits without a cart or purchase, and exit rate."""
    return products.compute_exit_rates(read_table(spark, data_dir, "shop_log"))


EXIT_RATES_SQL = """
WITH pages AS (
    SELECT session_id, product_id, lag(1) OVER in_time IS NULL AS is_entry,
        lead(1) OVER in_time IS NULL AND NOT EXISTS (FROM shop_log e
            WHERE e.session_id = v.session_id AND e.event_type IN ('cart', 'purchase')) AS is_exit
    FROM shop_log v
    WHERE event_type = 'view' AND product_id <> ''
        AND session_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY session_id ORDER BY event_time, product_id)
)
SELECT product_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_exit) AS exits, exits / sessions AS exit_rate
FROM pages GROUP BY product_id
"""


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's buyers who convert within an hour, day and week of their first view."""
    return products.time_to_purchase(read_table(spark, data_dir, "shop_log"))


TIME_TO_PURCHASE_SQL = """
WITH firsts AS (
    SELECT user_id, product_id, event_type, epoch_us(min(event_time)) AS micros FROM shop_log
    WHERE user_id NOT IN ('', 'guest') AND product_id <> '' AND event_time IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT p.product_id, (p.micros - v.micros) / 3600e6 AS hours
    FROM firsts p LEFT JOIN firsts v ON v.user_id = p.user_id AND v.product_id = p.product_id
        AND v.event_type = 'view' AND v.micros <= p.micros
    WHERE p.event_type = 'purchase'
)
SELECT product_id, count(*) AS buyers, count(hours) AS viewed_first,
    count(*) FILTER (hours <= 1) AS within_hour, count(*) FILTER (hours <= 24) AS within_day,
    count(*) FILTER (hours <= 168) AS within_week
FROM waits GROUP BY product_id
"""
