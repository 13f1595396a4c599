"""Market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopsignals.jobs import market_basket, serving
from shopsignals.operators import baskets, patterns
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.ranking import top_n
from shopsignals.plans.scratch import materialize
from shopsignals.queries.shared_sql import BASKETS_CTE
from shopsignals.sources.store import create_scratch_store
from shopsignals.sources.tables import read_table


def market_basket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market basket job and read the top 20 products and top 100 pairs from its output."""
    output = create_scratch_store(spark)
    market_basket.run(
        read_table(spark, data_dir, "shop_log"), output, require_baskets=False
    )
    products = output.read(market_basket.TOP_PRODUCTS_JSON).toDF("product_1", "count")
    pairs = output.read(market_basket.TOP_PAIRS_JSON)
    rankings = {
        "products": top_n(products, "count", ["product_1"], 20),
        "pairs": top_n(pairs, "count", ["product_1", "product_2"], 100),
    }
    labelled_dfs = [
        df.withColumn("list_name", lit(name)) for name, df in rankings.items()
    ]
    return union_by_name(*labelled_dfs).select(
        "list_name", "rank", "product_1", "product_2", "count"
    )


TOP_PRODUCTS_AND_PAIRS_SQL = f"""
WITH {BASKETS_CTE}
SELECT 'products' AS list_name, row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank,
    product_id AS product_1, NULL::VARCHAR AS product_2, count(*) AS count
FROM multi_items GROUP BY product_id QUALIFY rank <= 20
UNION ALL
SELECT 'pairs', row_number() OVER (ORDER BY count DESC, product_1, product_2)::INT AS rank, *
FROM pairs QUALIFY rank <= 100
"""


def session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted basket of each session with at least two distinct purchased products."""
    return baskets.build_session_baskets(read_table(spark, data_dir, "shop_log"))


SESSION_BASKETS_SQL = f"""
WITH {BASKETS_CTE}
SELECT session_id, list(product_id ORDER BY product_id) AS products, count(*)::INT AS basket_size
FROM multi_items GROUP BY session_id
"""


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the multi-product baskets that contain each product."""
    items = baskets.get_purchased_items(read_table(spark, data_dir, "shop_log"))
    return baskets.compute_product_support(items)


PRODUCT_SUPPORT_SQL = f"""
WITH {BASKETS_CTE}
SELECT product_id, count(*) AS count FROM multi_items GROUP BY product_id
"""


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in which each product pair was purchased together."""
    basket_lines = baskets.basket_lines(read_table(spark, data_dir, "shop_log"))
    return baskets.count_product_pairs(materialize(basket_lines))


PAIR_COUNTS_SQL = f"WITH {BASKETS_CTE} SELECT * FROM pairs"


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for ordered pairs found in at least two baskets."""
    return baskets.association_rules(read_table(spark, data_dir, "shop_log"))


ASSOCIATION_RULES_SQL = f"""
WITH {BASKETS_CTE},
support AS (
    SELECT product_id, count(session_id) AS baskets,
        (SELECT count(DISTINCT session_id) FROM multi_items) AS n
    FROM multi_items GROUP BY product_id
)
SELECT product_1 AS antecedent, product_2 AS consequent, count AS pair_count,
    count / a.n AS support, count / a.baskets AS confidence,
    count / a.baskets * a.n / c.baskets AS lift
FROM directed_pairs JOIN support a ON a.product_id = product_1
JOIN support c ON c.product_id = product_2
WHERE count >= 2
"""


def product_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's bought-together document and read it back from the serving table."""
    store = create_scratch_store(spark)
    serving.publish_partners(store, read_table(spark, data_dir, "shop_log"))
    return store.read(serving.PARTNERS)


PRODUCT_PARTNERS_SQL = f"""
WITH {BASKETS_CTE}
SELECT product_1 AS product_id, count(*) AS partner_count,
    list(struct_pack(product_id := product_2, count) ORDER BY count DESC, product_2)[:5] AS partners
FROM directed_pairs GROUP BY product_1
"""


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and lift for category pairs purchased in the same session."""
    return baskets.category_pairs(read_table(spark, data_dir, "shop_log"))


CATEGORY_PAIRS_SQL = """
WITH bought AS (
    SELECT session_id, category, count(*) OVER (PARTITION BY category) AS own
    FROM shop_log WHERE event_type = 'purchase' AND session_id IS NOT NULL AND category <> ''
    GROUP BY session_id, category
)
SELECT a.category AS category_1, b.category AS category_2, count(*) AS sessions,
    count(*) * (SELECT count(DISTINCT session_id) FROM bought) / (a.own * b.own) AS lift
FROM bought a JOIN bought b ON a.session_id = b.session_id AND a.category < b.category
GROUP BY a.category, b.category, a.own, b.own
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products purchased in the same session."""
    return patterns.frequent_itemsets(read_table(spark, data_dir, "shop_log"))


FREQUENT_ITEMSETS_SQL = f"""
WITH {BASKETS_CTE},
totals AS (
    SELECT count(DISTINCT session_id) AS n, greatest(3, n / 10000) AS least FROM multi_items
),
twos AS (
    SELECT a.session_id, [a.product_id, b.product_id] AS products
    FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT least FROM totals)
),
threes AS (
    SELECT a.session_id, list_append(a.products, b.product_id) AS products
    FROM twos a JOIN items b ON a.session_id = b.session_id AND a.products[2] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.products, b.product_id) >= (SELECT least FROM totals)
),
fours AS (
    SELECT a.session_id, list_append(a.products, b.product_id) AS products
    FROM threes a JOIN items b ON a.session_id = b.session_id AND a.products[3] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.products, b.product_id) >= (SELECT least FROM totals)
)
SELECT products, len(products)::INT AS set_size, count(*) AS count,
    count(*) / (SELECT n FROM totals) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY products
"""


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of two or three products in users' purchase histories."""
    return patterns.purchase_sequences(read_table(spark, data_dir, "shop_log"))


PURCHASE_SEQUENCES_SQL = """
WITH bought AS (
    SELECT DISTINCT user_id, product_id, event_time FROM shop_log WHERE event_type = 'purchase'
        AND user_id IS NOT NULL AND event_time IS NOT NULL AND product_id <> ''
),
totals AS (SELECT greatest(2, count(DISTINCT user_id) / 2000) AS least FROM bought),
followed AS (
    SELECT a.user_id, a.product_id AS one, b.product_id AS two, min(b.event_time) AS done
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.event_time < b.event_time
    GROUP BY a.user_id, a.product_id, b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT least FROM totals)
),
latest AS (SELECT user_id, product_id AS three, max(event_time) AS last FROM bought GROUP BY ALL)
SELECT [one, two] AS products, count(*) AS users FROM followed GROUP BY one, two
UNION ALL
SELECT [one, two, three], count(*) FROM followed JOIN latest USING (user_id) WHERE done < last
GROUP BY one, two, three HAVING count(*) >= (SELECT least FROM totals)
"""
