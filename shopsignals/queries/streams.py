"""Streaming queries that process all available input, then stop and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs.serving import PAIRS
from shopsignals.operators.affinity import explode_profiles
from shopsignals.plans.scratch import new_scratch_path
from shopsignals.queries.shared_sql import (
    ABANDONED_CARTS_CTE,
    CAMPAIGN_FLAG_EXPR,
    STORED_ENTRIES_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.store import Store
from shopsignals.sources.tables import read_table, stream_table
from shopsignals.streaming import (
    carts,
    clean_log,
    discounts,
    leaders,
    pairs,
    recoveries,
    visits,
)


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid and duplicate events from the stream and return the cleaned log."""
    output_path = new_scratch_path(spark, "stream")
    clean_log.start(
        stream_table(spark, data_dir, "shop_log"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read(clean_log.CLEAN_EVENTS)


CLEAN_EVENTS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE}
SELECT DISTINCT session_id, user_id, product_id, event_type, event_time, category
FROM weighted WHERE event_time IS NOT NULL
"""


def stream_affinity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's top five products; the result matches the batch profiles."""
    output_path = new_scratch_path(spark, "stream")
    leaders.start_profiles(
        stream_table(spark, data_dir, "shop_log"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read(leaders.LIVE_PROFILES)


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update co-purchase counts; the result matches the batch counts."""
    output_path = new_scratch_path(spark, "stream")
    pairs.start(
        stream_table(spark, data_dir, "shop_log"), output_path
    ).awaitTermination()
    counts = Store(spark, output_path).read(PAIRS).drop("added_count")
    return counts.toDF("product_1", "product_2", "count")


def stream_abandonment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with campaign flags for carts whose session has no purchase an hour later."""
    output_path = new_scratch_path(spark, "stream")
    events = stream_table(spark, data_dir, "shop_log")
    profiles = read_table(spark, data_dir, "stored_profiles")
    carts.start_alerts(events, profiles, output_path).awaitTermination()
    store = Store(spark, output_path)
    carts.flush_pending_alerts(store, profiles)
    return store.read(carts.ALERTS_TABLE)


STANDING_ALERTS_SQL = f"""
WITH {ABANDONED_CARTS_CTE}, {STORED_ENTRIES_CTE}
SELECT DISTINCT session_id, user_id, product_id, event_time AS carted_at, {CAMPAIGN_FLAG_EXPR} AS campaign_flag
FROM carts c LEFT JOIN listed USING (user_id, product_id)
WHERE event_time IS NOT NULL AND NOT EXISTS (FROM purchases p
    WHERE p.session_id = c.session_id AND p.event_time <= c.event_time + INTERVAL 60 MINUTE)
"""


def stream_recovered_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join campaign sends to matching purchases made within the following seven days."""
    output_path = new_scratch_path(spark, "stream")
    sends, events = (
        stream_table(spark, data_dir, name) for name in ("campaign_sends", "shop_log")
    )
    recoveries.start(sends, events, output_path).awaitTermination()
    return Store(spark, output_path).read(recoveries.RECOVERED_CARTS)


RECOVERED_CARTS_SQL = """
SELECT DISTINCT send_id, event_time AS purchased_at, user_id, product_id, campaign_flag, sent_at
FROM campaign_sends JOIN shop_log USING (user_id, product_id)
WHERE event_type = 'purchase' AND sent_at < event_time AND event_time <= sent_at + INTERVAL 7 DAY
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per 24-hour sliding window with a six-hour slide."""
    output_path = new_scratch_path(spark, "stream")
    leaders.start_trending(
        stream_table(spark, data_dir, "shop_log"), output_path
    ).awaitTermination()
    ranked_products = explode_profiles(Store(spark, output_path).read(leaders.TRENDING))
    return ranked_products.select("window_start", "rank", "product_id", "score")


WINDOW_LEADERS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start, product_id, weight
    FROM weighted WHERE event_time IS NOT NULL AND product_id <> ''
)
SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY sum(weight) DESC, product_id)::INT AS rank,
    product_id, sum(weight)::BIGINT AS score
FROM windowed GROUP BY window_start, product_id QUALIFY rank <= 10
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    output_path = new_scratch_path(spark, "stream")
    visits.start(
        stream_table(spark, data_dir, "shop_log"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read(visits.VISITS)


USER_VISITS_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTE AS after_pause
    FROM weighted WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def stream_discount_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per discount request, deduplicating retries."""
    output_path = new_scratch_path(spark, "stream")
    requests = stream_table(spark, data_dir, "lookup_requests")
    profiles = read_table(spark, data_dir, "stored_profiles")
    discounts.start(requests, profiles, output_path).awaitTermination()
    return Store(spark, output_path).read(discounts.DECISIONS)
