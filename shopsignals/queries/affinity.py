"""User-product affinity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs import affinity_profiles
from shopsignals.operators import affinity, quality
from shopsignals.queries.loading import CRAWLER_SESSIONS_SQL
from shopsignals.queries.shared_sql import (
    SCORES_CTE,
    STORED_ENTRIES_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.store import create_scratch_store
from shopsignals.sources.tables import read_table


def affinity_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the affinity job and read each user's nested top five products from its Parquet output."""
    output = create_scratch_store(spark)
    affinity_profiles.run(read_table(spark, data_dir, "shop_log"), output)
    return affinity_profiles.read_export(output, "parquet")


USER_PROFILES_SQL = f"WITH {SCORES_CTE} SELECT * FROM fresh_profiles"


def affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every product that each user viewed, carted or purchased."""
    return affinity.rank_scores(
        affinity.compute_product_scores(read_table(spark, data_dir, "shop_log"))
    )


AFFINITY_SCORES_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores"


def user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five products as flat, ranked rows."""
    return affinity.top_products(
        affinity.compute_product_scores(read_table(spark, data_dir, "shop_log"))
    )


USER_TOP_PRODUCTS_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores WHERE rank <= 5"


def affinity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the affinity job and read the single-row summary from its JSON output."""
    output = create_scratch_store(spark)
    affinity_profiles.run(
        read_table(spark, data_dir, "shop_log"), output, summary_only=True
    )
    return output.read(affinity_profiles.SUMMARY_JSON)


AFFINITY_SUMMARY_SQL = f"""
WITH {SCORES_CTE},
popular AS (SELECT product_id, count(*) AS user_count FROM scores WHERE rank <= 5 GROUP BY ALL)
SELECT (SELECT count(*) FROM shop_log) AS total_rows_processed,
    (SELECT count(*) FROM counted) AS valid_events,
    100 * (SELECT count(*) FROM counted) / (SELECT nullif(count(*), 0) FROM shop_log) AS valid_pct,
    (SELECT count(*) FROM fresh_profiles) AS unique_users,
    (SELECT count(*) FROM scores) AS total_user_product_pairs,
    (SELECT avg(len(top_products)) FROM fresh_profiles) AS avg_top_products_per_user,
    (SELECT coalesce(list(popular ORDER BY user_count DESC, product_id)[:10], []) FROM popular)
        AS top_10_products
"""


def recency_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed affinity scores with a one-week half-life."""
    return affinity.compute_recency_scores(read_table(spark, data_dir, "shop_log"))


RECENCY_AFFINITY_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
aged AS (
    SELECT *, (SELECT max(load_date) FROM shop_log) - coalesce(event_time::DATE, load_date) AS age
    FROM counted
)
SELECT user_id, product_id, sum(weight)::BIGINT AS score,
    sum(weight * pow(0.5, greatest(age, 0) / 7)) AS recent_score
FROM aged GROUP BY ALL
"""


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's categories by weighted activity."""
    return affinity.category_affinity(read_table(spark, data_dir, "shop_log"))


CATEGORY_AFFINITY_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE}
SELECT user_id, category, sum(weight)::BIGINT AS score,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id) AS share,
    row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, category)::INT AS rank
FROM counted WHERE category <> '' GROUP BY user_id, category
"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between stored profiles and profiles rebuilt from the current log."""
    scores = affinity.compute_product_scores(read_table(spark, data_dir, "shop_log"))
    stored_profiles = read_table(spark, data_dir, "stored_profiles")
    return affinity.profile_drift(affinity.build_profiles(scores), stored_profiles)


PROFILE_DRIFT_SQL = f"""
WITH {SCORES_CTE}, {STORED_ENTRIES_CTE},
compared AS (
    SELECT user_id, count(*) FILTER (rank IS NOT NULL AND is_listed) AS kept,
        count(*) FILTER (is_listed IS NULL) AS added, count(*) FILTER (rank IS NULL) AS dropped
    FROM (FROM scores WHERE rank <= 5) FULL JOIN listed USING (user_id, product_id) GROUP BY ALL
)
SELECT user_id,
    CASE WHEN user_id NOT IN (SELECT user_id FROM stored_profiles) THEN 'new'
        WHEN user_id NOT IN (SELECT user_id FROM scores) THEN 'inactive'
        WHEN compared.added + compared.dropped = 0 THEN 'same' ELSE 'changed' END AS status,
    coalesce(kept, 0)::INT AS kept, coalesce(added, 0)::INT AS added,
    coalesce(dropped, 0)::INT AS dropped
FROM compared FULL JOIN stored_profiles USING (user_id)
"""


def cleaned_affinity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five products after removing crawler sessions and duplicate rows."""
    events = quality.remove_crawlers_and_duplicates(
        read_table(spark, data_dir, "shop_log")
    )
    return affinity.build_profiles(affinity.compute_product_scores(events))


CLEANED_PROFILES_SQL = f"""
WITH cleaned AS (
    SELECT DISTINCT * EXCLUDE (load_date)
    FROM shop_log ANTI JOIN ({CRAWLER_SESSIONS_SQL}) USING (session_id)
)
FROM (WITH shop_log AS (FROM cleaned), {SCORES_CTE} FROM fresh_profiles)
"""
