"""DuckDB reference queries for the cart log jobs."""

from tillworks.plans.shared_sql import (
    APP_LOG_CTE,
    DECODED_EVENTS_CTE,
    DISTINCT_REQUESTS_CTE,
    REPLAY_CTE,
    WEB_LOG_CTE,
    to_amount,
    canonical_integer,
    truncate_to_integer,
)

DECODE_CART_REQUESTS = f"WITH {DECODED_EVENTS_CTE} SELECT * FROM decoded"

EXPLODE_QUANTITY_UPDATES = f"""
WITH {DISTINCT_REQUESTS_CTE},
field AS (
    SELECT seq, session_id, form['update'] AS button, unnest(map_keys(form)) AS field_name,
           unnest(map_values(form)) AS value
    FROM request WHERE page = 'cart'
)
SELECT seq, session_id, field_name,
       {canonical_integer("replace(field_name, 'quantity-', '')")} AS product_id,
       {truncate_to_integer("value")} AS quantity,
       CASE WHEN button IS NULL THEN 'unsaved'
            WHEN product_id IS NULL THEN 'bad_id'
            WHEN quantity IS NULL THEN 'not_numeric'
            WHEN quantity < 1 THEN 'not_positive'
            ELSE 'ok' END AS outcome
FROM field WHERE contains(field_name, 'quantity-')
"""

CARTS_FROM_REQUESTS = f"""
WITH {WEB_LOG_CTE}, {REPLAY_CTE}
SELECT cart AS session_id, product_id, l.quantity, name, p.price,
       {to_amount("l.price * l.quantity")} AS line_total,
       count(*) OVER (PARTITION BY cart) AS item_count,
       {to_amount("sum(l.price * l.quantity) OVER (PARTITION BY cart)")} AS subtotal
FROM final_line l JOIN products p ON p.id = l.product_id
"""

REPLAY_CARTS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE}
SELECT cart AS session_id, product_id, quantity FROM final_line
"""

MERGE_CART_LOG = f"""
WITH cart_log AS (
    SELECT *, session_id AS cart FROM cart_events
    UNION BY NAME
    SELECT *, session_id AS cart, -9223372036854775807 AS seq, 'saved' AS op FROM saved_carts
), {REPLAY_CTE},
merged AS (SELECT cart AS session_id, product_id, quantity FROM final_line)
SELECT session_id, product_id, s.quantity AS old_quantity, m.quantity,
       CASE WHEN s.quantity IS NULL THEN 'inserted'
            WHEN m.quantity IS NULL THEN 'deleted'
            WHEN s.quantity <> m.quantity THEN 'updated'
            ELSE 'kept' END AS action
FROM saved_carts s FULL JOIN merged m USING (session_id, product_id)
"""

CART_SIZE_HISTORY = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE}
SELECT seq, sub_seq, session_id, op, item_count, units, subtotal,
       held <> lag(held, 1, '') OVER (PARTITION BY session_id ORDER BY n) AS changed
FROM cart_after
"""
