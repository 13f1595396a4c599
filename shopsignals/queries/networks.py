"""Graph queries over co-purchased products and users who share sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import audience, communities, network
from shopsignals.queries.shared_sql import BASKETS_CTE
from shopsignals.sources.tables import read_table

_COMPONENTS_CTE = """
reached (node, root) AS (
    SELECT a, a FROM links
    UNION SELECT b, root FROM reached JOIN links ON a = node WHERE root < b
),
components AS (SELECT node, min(root) AS root FROM reached GROUP BY node)"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components over strong co-purchase edges."""
    return network.product_groups(read_table(spark, data_dir, "shop_log"))


PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
totals AS (SELECT product_id, count(session_id) AS own FROM items GROUP BY product_id),
links AS (
    SELECT product_1 AS a, product_2 AS b FROM directed_pairs
    JOIN totals x ON x.product_id = product_1 JOIN totals y ON y.product_id = product_2
    WHERE count >= 2 AND count * 20 >= x.own + y.own - count
), {_COMPONENTS_CTE}
SELECT node AS product_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
FROM components
"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a household of accounts connected by shared sessions."""
    return audience.assign_households(read_table(spark, data_dir, "shop_log"))


HOUSEHOLDS_SQL = f"""
WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM shop_log
    WHERE session_id <> '' AND user_id NOT IN ('', 'guest')
),
links AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM logins x JOIN logins y USING (session_id)
), {_COMPONENTS_CTE}
SELECT node AS user_id, root AS household_id, count(*) OVER (PARTITION BY root) AS household_size
FROM components
"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, accurate to within 0.1%."""
    return network.compute_product_pagerank(read_table(spark, data_dir, "shop_log"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities in the co-purchase graph."""
    return communities.detect_product_communities(
        read_table(spark, data_dir, "shop_log")
    )
