"""DuckDB SQL equivalents of the saved-cart jobs."""

from tillworks.plans.shared_sql import FEED_ENTRIES_CTE, to_amount

_LINES_CTE = f"""
line AS (
    SELECT session_id, product_id, c.quantity, name, price, img, p.quantity AS stock,
           {to_amount("CAST(price AS DECIMAL(19, 2)) * c.quantity")} AS line_total, rrp
    FROM saved_carts c JOIN products p ON p.id = c.product_id
)"""

CART_LINES = f"WITH {_LINES_CTE} SELECT * EXCLUDE (rrp) FROM line"

CART_TOTALS = f"""
WITH {_LINES_CTE},
cart AS (
    SELECT session_id, count(product_id) AS item_count, {to_amount("sum(line_total)")} AS subtotal,
           CAST(CASE WHEN bool_or(ship) THEN 200 ELSE 0 END AS DECIMAL(12, 2)) AS shipping
    FROM saved_carts
    LEFT JOIN line USING (session_id, product_id)
    FULL JOIN shipping_choices USING (session_id)
    GROUP BY ALL
)
SELECT *, subtotal + shipping AS total FROM cart
"""

DISCOUNTED_TOTALS = f"""
WITH {_LINES_CTE}
SELECT session_id, list(product_id ORDER BY product_id) AS product_ids,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(line_total) AS total_price,
       round(sum(line_total) * 0.5, 2) AS discounted_price
FROM line GROUP BY session_id
"""

CHECK_QUANTITY_BOUNDS = """
SELECT session_id, product_id, c.quantity, p.quantity AS stock,
       c.quantity BETWEEN 1 AND 10 AS within_limit,
       CASE WHEN p.id IS NULL THEN 'delisted'
            WHEN c.quantity < 1 THEN 'below_minimum'
            WHEN p.quantity IS NULL THEN 'unknown_stock'
            WHEN c.quantity > p.quantity THEN 'above_stock'
            ELSE 'ok' END AS stock_check
FROM saved_carts c LEFT JOIN products p ON p.id = c.product_id
"""

CATEGORY_CART_VALUE = f"""
WITH {_LINES_CTE}, {FEED_ENTRIES_CTE},
label AS (
    SELECT id AS product_id,
           last(lower(trim(category, ' ')) ORDER BY received_at, feed_id, entry_no) AS category
    FROM entry WHERE trim(category, ' ') <> '' GROUP BY id
),
labelled AS (
    SELECT line.*, coalesce(category, 'UNKNOWN') AS kind,
           CASE WHEN ship THEN 'yes' ELSE 'no' END AS choice
    FROM line LEFT JOIN label USING (product_id) LEFT JOIN shipping_choices USING (session_id)
)
SELECT coalesce(kind, 'ALL') AS category, coalesce(choice, 'ALL') AS shipping,
       count(DISTINCT session_id) AS carts, CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_total) AS cart_value,
       {to_amount("sum(CAST(rrp - price AS DECIMAL(19, 2)) * quantity) FILTER (rrp > price)")}
           AS savings
FROM labelled GROUP BY CUBE (kind, choice) HAVING count(*) > 0
"""

ADMIT_CART_ADDS = """
SELECT DISTINCT seq, sub_seq, session_id, product_id, e.quantity,
       CASE WHEN p.id IS NULL THEN 'unknown_product'
            WHEN e.quantity >= 1 THEN 'ok'
            ELSE 'bad_quantity' END AS outcome
FROM cart_events e LEFT JOIN products p ON p.id = e.product_id
WHERE op = 'add'
"""

ACCUMULATE_CARTS = f"""
WITH added AS (
    SELECT session_id, product_id, CAST(sum(quantity) AS BIGINT) AS units
    FROM ({ADMIT_CART_ADDS}) WHERE outcome = 'ok' GROUP BY ALL
)
SELECT session_id, product_id, coalesce(c.quantity, 0) + coalesce(units, 0) AS quantity,
       coalesce(units, 0) AS added, c.quantity IS NULL AS is_new
FROM saved_carts c FULL JOIN added USING (session_id, product_id)
"""

SET_CART_QUANTITIES = """
WITH winner AS (
    SELECT DISTINCT ON (session_id, product_id) * FROM cart_events
    WHERE op = 'set' AND quantity > 0 ORDER BY seq DESC, sub_seq DESC
)
SELECT session_id, product_id, coalesce(w.quantity, c.quantity) AS quantity, seq AS applied_seq
FROM saved_carts c LEFT JOIN winner w USING (session_id, product_id)
"""

REMOVE_CART_ITEMS = """
SELECT session_id, product_id, quantity FROM saved_carts
ANTI JOIN (FROM cart_events WHERE op = 'remove') USING (session_id, product_id)
"""
