"""DuckDB reference queries for the final output of the cart streams over the full log."""

from tillworks.plans.cart_log_sql import CARTS_FROM_REQUESTS
from tillworks.plans.shared_sql import (
    APP_LOG_CTE,
    DECODED_EVENTS_CTE,
    REPLAY_CTE,
    to_amount,
)

STREAM_CART_REQUESTS = f"""
WITH {DECODED_EVENTS_CTE}
SELECT d.*, CASE WHEN op <> 'add' THEN 'ok'
                 WHEN p.id IS NULL THEN 'unknown_product'
                 WHEN d.quantity < 1 THEN 'bad_quantity'
                 ELSE 'ok' END AS outcome
FROM decoded d LEFT JOIN products p ON p.id = d.product_id
"""

STREAM_CARTS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE},
filled AS (
    SELECT cart, list(product_id ORDER BY product_id) AS ids,
           list(quantity ORDER BY product_id) AS units, sum(price * quantity) AS value
    FROM final_line GROUP BY cart
)
SELECT cart AS session_id, coalesce(ids, []) AS product_ids, coalesce(units, []) AS quantities,
       {to_amount("value")} AS subtotal, last_seq
FROM (SELECT cart, max(seq) AS last_seq FROM cart_log GROUP BY cart) LEFT JOIN filled USING (cart)
"""

STREAM_CARTS_FROM_REQUESTS = CARTS_FROM_REQUESTS

STREAM_ORDERS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE}
SELECT seq, sub_seq, session_id, ts, item_count, subtotal, outcome FROM checkout
"""

STREAM_EXPIRED_CARTS = f"""
WITH instant AS (SELECT DISTINCT session_id, epoch_us(ts) AS t FROM cart_events),
run_end AS (
    SELECT *, row_number() OVER (ORDER BY session_id, t) AS cart FROM instant
    QUALIFY coalesce(lead(t) OVER (PARTITION BY session_id ORDER BY t) - t > 86400000000, true)
),
cart_log AS (
    SELECT DISTINCT e.*, cart FROM cart_events e
    ASOF JOIN run_end r ON r.session_id = e.session_id AND r.t >= epoch_us(e.ts)
), {REPLAY_CTE}
SELECT session_id, make_timestamptz(t + 86400000000) AS expired_at, count(*) AS item_count,
       {to_amount("sum(price * quantity)")} AS subtotal,
       cart IN (SELECT cart FROM cart_log WHERE op = 'checkout') AS had_checkout
FROM final_line JOIN run_end USING (cart)
WHERE t + 86400000000 < (SELECT max(t) FROM instant)
GROUP BY cart, session_id, t
"""
