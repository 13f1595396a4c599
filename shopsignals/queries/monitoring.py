"""Monitoring queries for daily loads and the serving stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import monitoring
from shopsignals.queries.shared_sql import (
    BASKETS_CTE,
    STORED_ENTRIES_CTE,
    STORED_PARTNERS_CTE,
)
from shopsignals.sources.tables import read_table, read_tables


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and first-arrival delay in days, with the cumulative share received."""
    return monitoring.delivery_delays(read_table(spark, data_dir, "shop_log"))


DELIVERY_DELAYS_SQL = """
WITH arrivals AS (
    SELECT * EXCLUDE (load_date), min(greatest(load_date - event_time::DATE, 0))::INT AS days_late
    FROM shop_log WHERE event_type IN ('view', 'cart', 'purchase') AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT event_type, days_late, count(*) OVER (PARTITION BY event_type, days_late) AS events,
    cume_dist() OVER (PARTITION BY event_type ORDER BY days_late) AS arrived_share
FROM arrivals
"""


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily volume deviation from its trailing 14-day baseline."""
    return monitoring.compute_volume_deviations(read_table(spark, data_dir, "shop_log"))


VOLUME_DEVIATIONS_SQL = """
WITH calendar AS (
    SELECT category, unnest(generate_series(
        min(load_date), (SELECT max(load_date) FROM shop_log), INTERVAL 1 DAY))::DATE AS load_date
    FROM shop_log WHERE category <> '' GROUP BY category
),
days AS (
    SELECT c.*, count(e.load_date) AS events
    FROM calendar c LEFT JOIN shop_log e USING (category, load_date) GROUP BY ALL
)
SELECT d.category, d.load_date, d.events, avg(earlier.events) AS usual,
    (d.events - usual) / sqrt(greatest(var_samp(earlier.events), usual, 1)) AS deviation
FROM days d JOIN days earlier
    ON earlier.category = d.category AND d.load_date - earlier.load_date BETWEEN 1 AND 14
GROUP BY d.category, d.load_date, d.events HAVING count(*) = 14
"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving stores' lookup hit rate by date and request kind."""
    tables = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles", "stored_pairs"
    )
    return monitoring.lookup_coverage(*tables)


LOOKUP_COVERAGE_SQL = f"""
WITH {STORED_ENTRIES_CTE}, {STORED_PARTNERS_CTE}
SELECT requested_at::DATE AS request_date, request_kind, count(*) AS requests,
    count(*) FILTER (CASE request_kind
        WHEN 'recommend' THEN user_id IN (SELECT user_id FROM entries)
        WHEN 'discount' THEN user_id IN (SELECT user_id FROM stored_profiles)
        WHEN 'together' THEN item_id IN (SELECT item_id FROM partners)
        WHEN 'interested' THEN item_id IN (SELECT product_id FROM listed) END) AS answered,
    answered / requests AS answer_rate
FROM (SELECT DISTINCT * FROM lookup_requests) GROUP BY request_date, request_kind
"""


def partner_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each product's stored top co-purchases and those in the current log."""
    return monitoring.partner_drift(
        *read_tables(spark, data_dir, "shop_log", "stored_pairs")
    )


PARTNER_DRIFT_SQL = f"""
WITH {BASKETS_CTE}, {STORED_PARTNERS_CTE},
fresh AS (
    SELECT product_1 AS item_id, product_2 AS other_item, true AS is_fresh FROM directed_pairs
    QUALIFY row_number() OVER (PARTITION BY product_1 ORDER BY count DESC, product_2) <= 5
),
compared AS (
    SELECT item_id, count(*) FILTER (is_fresh AND is_stored)::INT AS kept,
        count(*) FILTER (is_stored IS NULL)::INT AS added,
        count(*) FILTER (is_fresh IS NULL)::INT AS dropped
    FROM fresh FULL JOIN (SELECT DISTINCT item_id, other_item, true AS is_stored FROM partners)
        USING (item_id, other_item)
    GROUP BY item_id
)
SELECT item_id AS product_id, CASE
    WHEN kept + dropped = 0 THEN 'new' WHEN kept + added = 0 THEN 'inactive'
    WHEN added + dropped = 0 THEN 'same' ELSE 'changed' END AS status, kept, added, dropped
FROM compared
"""
