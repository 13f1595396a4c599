"""Queries that incrementally maintain a table across daily loads and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs import erasure, incremental, serving, weekly_history
from shopsignals.operators import affinity
from shopsignals.queries.shared_sql import (
    ABANDONED_CARTS_CTE,
    BASKETS_CTE,
    CAMPAIGN_FLAG_EXPR,
    SCORES_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.store import create_scratch_store
from shopsignals.sources.tables import read_table, read_tables

_WEEKLY_RANKS_CTE = f"""{WEIGHTED_EVENTS_CTE},
runs AS (
    SELECT week, lead(week) OVER (ORDER BY week) AS next_week
    FROM (SELECT DISTINCT date_trunc('week', load_date)::DATE AS week FROM shop_log)
),
ranks AS (
    SELECT week, user_id, product_id,
        row_number() OVER (PARTITION BY week, user_id ORDER BY sum(weight) DESC, product_id) AS rank
    FROM runs JOIN counted ON load_date < week + 7 GROUP BY week, user_id, product_id
)"""


def affinity_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all loads into an empty score table and return the result."""
    store = create_scratch_store(spark)
    log_df = read_table(spark, data_dir, "shop_log")
    incremental.merge_deliveries(log_df, store, incremental.add_scores)
    return store.read(incremental.SCORES)


DATED_SCORES_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE}
SELECT user_id, product_id, sum(weight)::BIGINT AS score, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM counted GROUP BY ALL
"""


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's profiles into a copy of the store and return it with each user's action."""
    store = create_scratch_store(spark)
    log_df, stored_df = read_tables(spark, data_dir, "shop_log", "stored_profiles")
    serving.load_tables(store, profiles=stored_df)
    return serving.upsert_profiles(
        store, affinity.build_profiles(affinity.compute_product_scores(log_df))
    )


UPSERTED_PROFILES_SQL = f"""
WITH {SCORES_CTE}
SELECT coalesce(f.user_id, s.user_id) AS user_id,
    coalesce(f.top_products, s.top_products) AS top_products,
    CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN f.user_id IS NULL THEN 'kept'
        ELSE 'replaced' END AS action
FROM fresh_profiles f FULL JOIN stored_profiles s ON f.user_id = s.user_id
"""


def pair_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all loads into a copy of the pair store and return the result."""
    store = create_scratch_store(spark)
    log_df, stored_df = read_tables(spark, data_dir, "shop_log", "stored_pairs")
    serving.load_tables(store, pairs=stored_df)
    incremental.merge_deliveries(log_df, store, incremental.add_co_purchases)
    return store.read(serving.PAIRS)


MERGED_PAIRS_SQL = f"""
WITH {BASKETS_CTE}
SELECT item_a, item_b, coalesce(pair_count, 0) + coalesce(added, 0) AS pair_count,
    coalesce(added, 0) AS added_count
FROM stored_pairs FULL JOIN pairs p (item_a, item_b, added) USING (item_a, item_b)
"""


def daily_funnel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, carts, purchases and users per category, backfilled with late data."""
    store = create_scratch_store(spark)
    log_df = read_table(spark, data_dir, "shop_log")
    incremental.merge_deliveries(log_df, store, incremental.add_funnel_days)
    return store.read(incremental.DAILY_FUNNEL)


DAILY_FUNNEL_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE}
SELECT event_time::DATE AS event_date, category, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users
FROM weighted WHERE event_time IS NOT NULL GROUP BY ALL
"""


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's top five products, versioned by load week."""
    store = create_scratch_store(spark)
    weekly_history.run(read_table(spark, data_dir, "shop_log"), store)
    return store.read(weekly_history.PROFILE_HISTORY)


PROFILE_HISTORY_SQL = f"""
WITH {_WEEKLY_RANKS_CTE},
lists AS (
    SELECT week, user_id, list(product_id ORDER BY rank) AS products FROM ranks
    WHERE rank <= 5 GROUP BY ALL
),
versions AS (
    FROM lists
    QUALIFY products IS DISTINCT FROM lag(products) OVER (PARTITION BY user_id ORDER BY week)
)
SELECT user_id, week AS valid_from,
    lead(week) OVER (PARTITION BY user_id ORDER BY week) AS valid_to, products
FROM versions
"""


def campaign_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's target inserts, flag updates, and deletes caused by late purchases."""
    store = create_scratch_store(spark)
    weekly_history.run(read_table(spark, data_dir, "shop_log"), store)
    return store.read(weekly_history.CAMPAIGN_CHANGES)


CAMPAIGN_CHANGES_SQL = f"""
WITH {_WEEKLY_RANKS_CTE}, {ABANDONED_CARTS_CTE},
campaigns AS (
    SELECT DISTINCT r.week, next_week, c.user_id, c.product_id, {CAMPAIGN_FLAG_EXPR} AS flag
    FROM runs r JOIN carts c ON c.load_date < r.week + 7
    JOIN (SELECT *, rank <= 5 AS is_listed FROM ranks) USING (week, user_id, product_id)
    WHERE NOT EXISTS (
        FROM purchases p WHERE p.session_id = c.session_id AND p.load_date < r.week + 7)
)
SELECT week_start, user_id, product_id,
    CASE WHEN old_flag IS NULL THEN 'insert' WHEN new_flag IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    old_flag, new_flag
FROM (SELECT week AS week_start, user_id, product_id, flag AS new_flag FROM campaigns)
FULL JOIN (SELECT next_week AS week_start, user_id, product_id, flag AS old_flag FROM campaigns
    WHERE next_week IS NOT NULL) USING (week_start, user_id, product_id)
WHERE old_flag IS DISTINCT FROM new_flag
"""


def inactive_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive for four weeks from copies of the four tables and return the receipt."""
    store = create_scratch_store(spark)
    table_names = [table.name for table in erasure.REDACTED_TABLES.values()]
    erasure.run(*read_tables(spark, data_dir, *table_names), store)
    return store.read(erasure.RECEIPT)


ERASURE_RECEIPT_SQL = """
SELECT user_id, max(load_date) AS last_load_date, count(load_date) AS log_rows,
    count(profile) AS profiles, count(send_id) AS messages, count(request_id) AS requests
FROM (
    SELECT user_id, load_date FROM shop_log
    UNION ALL BY NAME SELECT user_id, 1 AS profile FROM stored_profiles
    UNION ALL BY NAME SELECT user_id, send_id FROM campaign_sends
    UNION ALL BY NAME SELECT user_id, request_id FROM lookup_requests
)
WHERE user_id IS NOT NULL GROUP BY user_id
HAVING coalesce(max(load_date), DATE '-infinity') <= (SELECT max(load_date) - 28 FROM shop_log)
"""
