"""Queries for lookups and recommendations backed by the serving stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.jobs import answers
from shopsignals.operators import lookups, recommend
from shopsignals.queries.shared_sql import (
    STORED_ENTRIES_CTE,
    STORED_PARTNERS_CTE,
    WEIGHTED_EVENTS_CTE,
)
from shopsignals.sources.store import create_scratch_store
from shopsignals.sources.tables import read_table, read_tables


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored top products and scores for each recommendation request."""
    requests, profiles = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles"
    )
    return lookups.recommendations(requests, profiles)


USER_RECOMMENDATIONS_SQL = f"""
WITH {STORED_ENTRIES_CTE}
SELECT DISTINCT request_id, user_id, rank, product_id, score
FROM lookup_requests JOIN entries USING (user_id) WHERE request_kind = 'recommend'
"""


def discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each discount request, or null if the user has no profile."""
    requests, profiles = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles"
    )
    return lookups.discount_decisions(requests, profiles)


TIMED_DISCOUNT_DECISIONS_SQL = f"""
WITH {STORED_ENTRIES_CTE}
SELECT DISTINCT request_id, requested_at, r.user_id, item_id,
    CASE WHEN is_listed THEN 'HIGH_DISCOUNT'
        WHEN r.user_id IN (SELECT user_id FROM stored_profiles) THEN 'STANDARD_REMINDER'
    END AS decision
FROM lookup_requests r LEFT JOIN listed l ON l.user_id = r.user_id AND product_id = item_id
WHERE request_kind = 'discount'
"""

DISCOUNT_DECISIONS_SQL = (
    f"SELECT * EXCLUDE (requested_at) FROM ({TIMED_DISCOUNT_DECISIONS_SQL})"
)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the top five co-purchased products for each bought-together request."""
    return lookups.bought_together(
        *read_tables(spark, data_dir, "lookup_requests", "stored_pairs")
    )


BOUGHT_TOGETHER_SQL = f"""
WITH {STORED_PARTNERS_CTE}
SELECT DISTINCT request_id, item_id, rank, other_item, pair_count AS count
FROM lookup_requests JOIN partners USING (item_id) WHERE request_kind = 'together'
"""


def interested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item's top five users by affinity score for each interest request."""
    requests, profiles = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles"
    )
    return lookups.interested_users(requests, profiles)


INTERESTED_USERS_SQL = f"""
WITH {STORED_ENTRIES_CTE},
mentions AS (
    SELECT product_id, user_id, first(score ORDER BY rank) AS score FROM entries GROUP BY ALL
),
fans AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY score DESC NULLS LAST, user_id)::INT AS rank
    FROM mentions QUALIFY rank <= 5
)
SELECT DISTINCT request_id, item_id, rank, fans.user_id, score
FROM lookup_requests JOIN fans ON product_id = item_id WHERE request_kind = 'interested'
"""


def lookup_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, distinguishing unknown users or items from empty results."""
    store = create_scratch_store(spark)
    tables = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles", "stored_pairs"
    )
    answers.run(*tables, store, details=False)
    return store.read(answers.REPLIES)


REPLIES_SQL = f"""
WITH found AS (
    SELECT request_id, coalesce(list_transform(top_products, lambda p: p.product_id), []) AS answer
    FROM lookup_requests JOIN stored_profiles USING (user_id) WHERE request_kind = 'recommend'
    UNION SELECT request_id, [decision] FROM ({DISCOUNT_DECISIONS_SQL}) WHERE decision IS NOT NULL
    UNION SELECT request_id, list(other_item ORDER BY rank) FROM ({BOUGHT_TOGETHER_SQL}) GROUP BY 1
    UNION SELECT request_id, list(user_id ORDER BY rank) FROM ({INTERESTED_USERS_SQL}) GROUP BY 1
)
SELECT DISTINCT request_id, request_kind,
    CASE WHEN answer IS NOT NULL THEN 'found'
        WHEN request_kind IN ('recommend', 'discount', 'together', 'interested') THEN 'not_found'
        ELSE 'unknown_kind' END AS status,
    answer
FROM lookup_requests LEFT JOIN found USING (request_id)
"""


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per request, padding short profiles with popular products."""
    requests, profiles = read_tables(
        spark, data_dir, "lookup_requests", "stored_profiles"
    )
    return lookups.recommend_with_fallback(requests, profiles)


RECOMMENDATIONS_WITH_FALLBACK_SQL = f"""
WITH {STORED_ENTRIES_CTE},
asked AS (
    SELECT DISTINCT request_id, user_id FROM lookup_requests WHERE request_kind = 'recommend'
),
popular AS (
    SELECT product_id, count(*) AS users FROM listed GROUP BY ALL
    ORDER BY users DESC, product_id LIMIT 10
),
offers AS (
    SELECT request_id, product_id, 'profile' AS source, min(rank) AS place
    FROM asked JOIN entries USING (user_id) WHERE product_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT request_id, product_id, 'popular', -users
    FROM (FROM asked, popular) ANTI JOIN listed USING (user_id, product_id)
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY source DESC, place, product_id)::INT AS rank,
    product_id, source
FROM offers QUALIFY rank <= 5
"""


def cross_sell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per user that are co-purchased with their stored top products."""
    tables = read_tables(spark, data_dir, "stored_profiles", "stored_pairs", "shop_log")
    return recommend.recommend_cross_sell(*tables)


CROSS_SELL_RECOMMENDATIONS_SQL = f"""
WITH {STORED_ENTRIES_CTE}, {STORED_PARTNERS_CTE},
votes AS (
    SELECT user_id, other_item AS product_id, sum(score * pair_count)::BIGINT AS points
    FROM entries JOIN partners ON item_id = entries.product_id WHERE score IS NOT NULL GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY points DESC, product_id)::INT AS rank,
    product_id, points
FROM votes ANTI JOIN listed USING (user_id, product_id)
ANTI JOIN (FROM shop_log WHERE event_type = 'purchase') USING (user_id, product_id)
QUALIFY rank <= 5
"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five most similar users by overlap in stored top products."""
    return recommend.find_similar_users(read_table(spark, data_dir, "stored_profiles"))


SIMILAR_USERS_SQL = f"""
WITH {STORED_ENTRIES_CTE}
SELECT a.user_id,
    row_number() OVER (PARTITION BY a.user_id ORDER BY count(*) DESC, b.user_id)::INT AS rank,
    b.user_id AS other_user, count(*)::INT AS shared
FROM listed a JOIN listed b ON a.product_id = b.product_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id QUALIFY rank <= 5
"""


def related_products_by_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products within three hops of each product, following the top stored co-purchases."""
    return recommend.find_related_by_hops(read_table(spark, data_dir, "stored_pairs"))


RELATED_PRODUCTS_BY_HOPS_SQL = f"""
WITH RECURSIVE {STORED_PARTNERS_CTE},
paths (product_id, related_item, hops) AS (
    SELECT item_id, other_item, 1 FROM partners
    UNION
    SELECT product_id, other_item, hops + 1 FROM paths JOIN partners ON item_id = related_item
    WHERE hops < 3
)
SELECT product_id, related_item, min(hops) AS hops FROM paths
WHERE product_id <> related_item GROUP BY ALL
"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest profiles built from earlier loads against purchases from the last two weeks."""
    return recommend.backtest_profiles(read_table(spark, data_dir, "shop_log"))


RECOMMENDATION_BACKTEST_SQL = f"""
WITH {WEIGHTED_EVENTS_CTE},
split AS (SELECT *, load_date > (SELECT max(load_date) - 14 FROM shop_log) AS later FROM counted),
ranked AS (
    SELECT user_id, product_id,
        row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, product_id) AS rank
    FROM split WHERE NOT later GROUP BY user_id, product_id
),
targets AS (
    SELECT DISTINCT user_id, product_id, rank
    FROM split LEFT JOIN ranked USING (user_id, product_id)
    WHERE later AND event_type = 'purchase' AND user_id IN (SELECT user_id FROM ranked)
)
SELECT k::INT AS k, count(DISTINCT user_id) AS users, count(*) FILTER (rank <= k) AS hits,
    count(DISTINCT user_id) FILTER (rank <= k) / nullif(users, 0) AS hit_rate,
    hits / nullif(count(user_id), 0) AS recall
FROM range(1, 6) lengths (k) LEFT JOIN targets ON true GROUP BY k
"""


def bought_together_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest co-purchase rankings from earlier loads against baskets from the last two weeks."""
    return recommend.backtest_partners(read_table(spark, data_dir, "shop_log"))


PARTNER_BACKTEST_SQL = """
WITH lines AS (
    SELECT DISTINCT session_id, product_id,
        load_date > (SELECT max(load_date) - 14 FROM shop_log) AS later
    FROM shop_log WHERE event_type = 'purchase' AND product_id <> ''
),
met AS (
    SELECT session_id, later, a.product_id, b.product_id AS partner
    FROM lines a JOIN lines b USING (session_id, later) WHERE a.product_id <> b.product_id
),
ranked AS (
    SELECT product_id, partner,
        row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, partner) AS rank
    FROM met WHERE NOT later GROUP BY product_id, partner
),
first_hits AS (
    SELECT min(rank) AS rank FROM met LEFT JOIN ranked USING (product_id, partner)
    WHERE later GROUP BY session_id, product_id
)
SELECT *, hits / nullif(trials, 0) AS hit_rate FROM (
    SELECT k::INT AS k, (SELECT count(*) FROM first_hits) AS trials,
        (SELECT count(*) FROM first_hits WHERE rank <= k) AS hits
    FROM range(1, 6) lengths (k)
)
"""
