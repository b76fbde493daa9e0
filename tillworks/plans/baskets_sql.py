"""DuckDB reference queries for the market basket jobs."""

_PAIRS_CTE = """
line AS (SELECT * FROM saved_carts WHERE product_id IN (SELECT id FROM products)),
whole AS (SELECT count(DISTINCT session_id) AS n FROM line),
pair AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM line a JOIN line b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

PRODUCTS_CARTED_TOGETHER = f"""
WITH {_PAIRS_CTE}, holder AS (SELECT product_id AS id, count(*) AS carts FROM line GROUP BY ALL)
SELECT product_id,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS INTEGER)
           AS place,
       other_id, together, together / own.carts AS confidence,
       together / own.carts * (SELECT n FROM whole) / other.carts AS lift
FROM pair JOIN holder own ON own.id = product_id JOIN holder other ON other.id = other_id
QUALIFY place <= 4
"""

FREQUENT_CART_ITEMSETS = f"""
WITH {_PAIRS_CTE},
enough AS (SELECT greatest(3, n / 1000) AS carts FROM whole),
two AS (
    SELECT session_id, [a.product_id, b.product_id] AS items
    FROM line a JOIN line b USING (session_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (FROM enough)
),
three AS (
    SELECT session_id, list_append(two.items, product_id) AS items
    FROM two JOIN line USING (session_id) WHERE two.items[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY two.items, product_id) >= (FROM enough)
),
four AS (
    SELECT session_id, list_append(three.items, product_id) AS items
    FROM three JOIN line USING (session_id) WHERE three.items[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY three.items, product_id) >= (FROM enough)
)
SELECT array_to_string(items, ',') AS product_ids, CAST(len(items) AS INTEGER) AS set_size,
       count(*) AS carts, count(*) / (SELECT n FROM whole) AS support
FROM (FROM two UNION ALL FROM three UNION ALL FROM four)
GROUP BY items
"""
