"""DuckDB reference queries for the expected results of the order jobs."""

from tillworks.plans.shared_sql import (
    APP_LOG_CTE,
    LOGINS_CTE,
    REPLAY_CTE,
    UTC_DAY,
    WEB_LOG_CTE,
    to_amount,
)

_CHECKOUTS_QUERY = """
SELECT seq, sub_seq, session_id, ts, outcome, item_count, units, subtotal FROM checkout"""
_WEEK_START = f"CAST(date_trunc('week', {UTC_DAY}) AS DATE)"

ORDERS_FROM_REQUESTS = f"WITH {WEB_LOG_CTE}, {REPLAY_CTE} SELECT * EXCLUDE (sub_seq) FROM ({_CHECKOUTS_QUERY})"

CHECKOUT_OUTCOMES = f"WITH {APP_LOG_CTE}, {REPLAY_CTE} {_CHECKOUTS_QUERY}"

ORDER_LINES = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE}
SELECT seq, sub_seq, session_id, ts AS ordered_at, product_id, quantity,
       CAST(price AS DECIMAL(12, 2)) AS price, {to_amount("price * quantity")} AS line_total
FROM order_line
"""

ORDER_LINES_FROM_REQUESTS = f"""
WITH {WEB_LOG_CTE}, {REPLAY_CTE}
SELECT seq, session_id, ts AS ordered_at, product_id, l.quantity, name, p.price,
       {to_amount("l.price * l.quantity")} AS line_total
FROM order_line l JOIN products p ON p.id = l.product_id
"""

RECONCILE_ORDER_CONFIRMATIONS = f"""
WITH {WEB_LOG_CTE}, {REPLAY_CTE},
listed AS (
    SELECT seq, session_id, ts, subtotal, true AS is_order FROM checkout WHERE outcome = 'placed'
    UNION ALL
    SELECT seq, session_id, ts, NULL, false FROM request WHERE page = 'placeorder'
)
SELECT seq, session_id, ts,
       CASE WHEN is_order AND NOT lead(is_order) OVER visit THEN 'confirmed'
            WHEN is_order THEN 'unconfirmed'
            WHEN bool_or(is_order) OVER visit THEN 'shown_again'
            ELSE 'no_order' END AS status,
       CASE WHEN is_order AND NOT lead(is_order) OVER visit THEN lead(seq) OVER visit END
           AS confirmation_seq,
       subtotal
FROM listed
WINDOW visit AS (PARTITION BY session_id ORDER BY seq)
QUALIFY is_order OR NOT lag(is_order, 1, false) OVER visit
"""

_MEMBER_ORDERS_CTE = f"""{LOGINS_CTE},
members_order AS (
    SELECT o.*, user_id FROM (
        SELECT *, 'W' AS channel FROM (WITH {WEB_LOG_CTE}, {REPLAY_CTE} {_CHECKOUTS_QUERY})
        UNION ALL
        SELECT *, '' FROM ({CHECKOUT_OUTCOMES})
    ) o
    ASOF JOIN decision d ON d.session_id = o.session_id AND d.seq < o.seq
    WHERE outcome = 'placed'
)"""

ORDER_MAIL_OUTBOX = f"""
WITH {_MEMBER_ORDERS_CTE}
SELECT 'order-' || channel || seq || '.' || sub_seq AS message_id, user_id, email AS recipient,
       concat('Dear ', full_name, ',') AS greeting, item_count, units, subtotal
FROM members_order JOIN users ON id = user_id
WHERE email <> ''
"""

CUSTOMER_VALUE = f"""
WITH {_MEMBER_ORDERS_CTE},
customer AS (
    SELECT user_id, count(*) FILTER (channel = 'W') AS web_orders,
           count(*) FILTER (channel = '') AS app_orders, count(DISTINCT session_id) AS sessions,
           min(ts) AS first_order_at, max(ts) AS last_order_at, sum(subtotal) AS order_value
    FROM members_order JOIN users ON id = user_id GROUP BY user_id
),
smaller AS (
    SELECT user_id, count(*) OVER () AS n, rank() OVER (ORDER BY last_order_at) - 1 AS recency,
           rank() OVER (ORDER BY web_orders + app_orders) - 1 AS frequency,
           rank() OVER (ORDER BY order_value) - 1 AS spend
    FROM customer
)
SELECT customer.*, CAST(1 + 5 * recency // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * frequency // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * spend // n AS INTEGER) AS value_score
FROM customer JOIN smaller USING (user_id)
"""

ORDER_VALUE_ROLLUP = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE},
dated AS (
    SELECT *, unnest(['day', 'week', 'all']) AS level,
           unnest([CAST({UTC_DAY} AS VARCHAR), CAST({_WEEK_START} AS VARCHAR), 'all']) AS period
    FROM checkout
),
totals AS (
    SELECT level, period, count(*) AS checkouts, count(*) FILTER (item_count > 0) AS order_count,
           count(DISTINCT session_id) FILTER (item_count > 0) AS buyers,
           sum(subtotal) AS order_value
    FROM dated GROUP BY ALL
)
SELECT *, CAST(sign(order_value) * CAST(
    (CAST(abs(order_value) * 200 AS HUGEINT) + order_count) // nullif(2 * order_count, 0) AS BIGINT
) * 0.01 AS DECIMAL(38, 2)) AS average_value
FROM totals
"""

REPEATED_ORDERS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE}
SELECT seq, sub_seq, session_id, lag(seq) OVER history AS previous_seq,
       epoch_us(ts) - lag(epoch_us(ts)) OVER history AS gap_micros, item_count, subtotal
FROM checkout WHERE item_count > 0
WINDOW history AS (PARTITION BY session_id ORDER BY n)
QUALIFY held = lag(held) OVER history
"""

STOCK_ALLOCATION = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE},
last_order AS (SELECT * FROM order_line QUALIFY n = max(n) OVER (PARTITION BY session_id)),
queue AS (
    SELECT l.*, greatest(coalesce(p.quantity, 0), 0) AS stock,
           sum(l.quantity) OVER (PARTITION BY product_id ORDER BY seq, sub_seq) AS wanted
    FROM last_order l JOIN products p ON p.id = l.product_id
)
SELECT session_id, product_id, seq AS order_seq, quantity,
       CAST(least(wanted, stock) - least(wanted - quantity, stock) AS BIGINT) AS allocated,
       quantity - allocated AS shortfall
FROM queue
"""

WEEKLY_BEST_SELLERS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE},
sale AS (
    SELECT {_WEEK_START} AS week_start, product_id, CAST(sum(quantity) AS BIGINT) AS units,
           {to_amount("sum(price * quantity)")} AS order_value
    FROM order_line GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY order_value DESC, product_id) AS place
    FROM sale
)
SELECT r.week_start, CAST(r.place AS INTEGER) AS place, r.product_id, r.units, r.order_value,
       earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier
  ON earlier.product_id = r.product_id AND earlier.week_start = r.week_start - 7
WHERE r.place <= 10
"""

ABANDONED_CARTS = f"""
WITH {APP_LOG_CTE}, {REPLAY_CTE},
idle AS (
    SELECT cart, max(ts) AS last_seen FROM step GROUP BY cart
    HAVING max(n) FILTER (adds) > coalesce(max(n) FILTER (op = 'checkout'), 0)
       AND epoch_us(max(ts)) + 86400000000 <= (SELECT epoch_us(max(ts)) FROM cart_events)
)
SELECT cart AS session_id, last_seen, count(*) AS item_count,
       CAST(sum(quantity) AS BIGINT) AS units, {to_amount("sum(price * quantity)")} AS subtotal,
       first(product_id ORDER BY coalesce(price, 0) * quantity DESC, product_id) AS top_product_id
FROM final_line JOIN idle USING (cart)
GROUP BY ALL
"""
