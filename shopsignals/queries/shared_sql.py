"""Common table expressions (CTEs) shared by the SQL versions of several queries."""

WEIGHTED_EVENTS_CTE = """
weighted AS (
    SELECT *, CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 ELSE 5 END AS weight
    FROM shop_log WHERE event_type IN ('view', 'cart', 'purchase')
),
counted AS (SELECT * FROM weighted WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"""

SCORES_CTE = f"""{WEIGHTED_EVENTS_CTE},
scores AS (
    SELECT user_id, product_id, sum(weight)::BIGINT AS score,
        row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, product_id)::INT AS rank
    FROM counted GROUP BY user_id, product_id
),
fresh_profiles AS (
    SELECT user_id, list(struct_pack(product_id, score) ORDER BY rank) AS top_products
    FROM scores WHERE rank <= 5 GROUP BY user_id
)"""

BASKETS_CTE = """
items AS (
    SELECT DISTINCT session_id, product_id FROM shop_log
    WHERE event_type = 'purchase' AND product_id <> ''
),
multi_items AS (SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY session_id) >= 2),
directed_pairs AS (
    SELECT a.product_id AS product_1, b.product_id AS product_2, count(*) AS count
    FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
pairs AS (SELECT * FROM directed_pairs WHERE product_1 < product_2)"""

ABANDONED_CARTS_CTE = """
carts AS (
    SELECT * FROM shop_log WHERE event_type = 'cart'
        AND session_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
),
purchases AS (SELECT * FROM shop_log WHERE event_type = 'purchase'),
abandoned AS (SELECT * FROM carts ANTI JOIN purchases USING (session_id)),
targets AS (SELECT DISTINCT user_id, product_id FROM abandoned)"""

STORED_ENTRIES_CTE = """
entries AS (
    SELECT user_id, entry.product_id, entry.score, rank::INT AS rank
    FROM (SELECT user_id, unnest(top_products) AS entry,
        generate_subscripts(top_products, 1) AS rank FROM stored_profiles)
),
listed AS (
    SELECT DISTINCT user_id, product_id, true AS is_listed FROM entries WHERE product_id IS NOT NULL
)"""

STORED_PARTNERS_CTE = """
partners AS (
    SELECT *,
        row_number() OVER (PARTITION BY item_id ORDER BY pair_count DESC, other_item)::INT AS rank
    FROM (
        SELECT item_a AS item_id, item_b AS other_item, pair_count FROM stored_pairs
        UNION ALL SELECT item_b, item_a, pair_count FROM stored_pairs WHERE item_a <> item_b
    )
    QUALIFY rank <= 5
)"""

CAMPAIGN_FLAG_EXPR = (
    "CASE WHEN is_listed THEN 'High_Discount' ELSE 'Standard_Reminder' END"
)
