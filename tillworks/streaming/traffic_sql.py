"""DuckDB reference queries that compute each traffic stream's expected output over the full log."""

from tillworks.plans.shared_sql import DISTINCT_REQUESTS_CTE, VISITS_CTE

STREAM_PAGE_TRAFFIC = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_start, page, count(*) AS request_count,
       count(DISTINCT session_id) AS sessions
FROM request GROUP BY ALL
"""

STREAM_TRENDING_PRODUCTS = """
WITH admitted AS (
    SELECT DISTINCT * FROM cart_events
    WHERE op = 'add' AND quantity > 0 AND product_id IN (SELECT id FROM products)
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts, 'UTC') - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM admitted
),
counted AS (
    SELECT window_start, product_id, count(DISTINCT session_id) AS sessions,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM windowed GROUP BY ALL
)
SELECT window_start, CAST(rank() OVER (
           PARTITION BY window_start ORDER BY sessions DESC, units DESC, product_id
       ) AS INTEGER) AS place, product_id, sessions, units
FROM counted QUALIFY place <= 4
"""

STREAM_VISITS = f"""
WITH {VISITS_CTE}
SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS request_count,
       count(*) FILTER (page = 'cart') AS cart_requests, bool_or(page = 'placeorder') AS confirmed
FROM visit_request GROUP BY session_id, visit_no
"""

STREAM_VIEW_TO_ADD = f"""
WITH {DISTINCT_REQUESTS_CTE},
added AS (SELECT *, form['product_id'] AS id FROM request WHERE page = 'cart' AND id <> ''),
viewed AS (SELECT *, query['id'] AS id FROM request WHERE page = 'product')
SELECT a.seq, a.session_id, a.id AS raw_product_id, v.seq AS view_seq,
       epoch_us(a.ts) - epoch_us(v.ts) AS delay_micros
FROM added a
LEFT JOIN viewed v ON v.session_id = a.session_id AND v.id = a.id
 AND epoch_us(a.ts) - epoch_us(v.ts) BETWEEN 0 AND 1800000000
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY v.ts DESC, v.seq DESC) = 1
"""
