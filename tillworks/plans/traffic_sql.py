"""DuckDB reference queries for the expected results of the traffic jobs."""

from tillworks.plans.shared_sql import (
    DISTINCT_REQUESTS_CTE,
    UTC_DAY,
    VISITS_CTE,
    number,
)

SHOP_VISITS = f"""
WITH {VISITS_CTE}
SELECT session_id, visit_no, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS request_count, count(*) FILTER (page = 'product') AS product_views,
       first(page ORDER BY ts, seq) AS entry_page, last(page ORDER BY ts, seq) AS exit_page
FROM visit_request GROUP BY session_id, visit_no
"""

DAILY_FUNNEL = f"""
WITH {DISTINCT_REQUESTS_CTE},
visitor AS (SELECT DISTINCT session_id, day FROM request),
viewer AS (
    SELECT session_id, day, min(seq) AS viewed_at FROM request WHERE page = 'product' GROUP BY ALL
),
adder AS (
    SELECT session_id, day, min(seq) AS added_at FROM request JOIN viewer USING (session_id, day)
    WHERE page = 'cart' AND form['product_id'] IS NOT NULL AND seq > viewed_at GROUP BY ALL
),
submitter AS (
    SELECT session_id, day, min(seq) AS sent_at FROM request JOIN adder USING (session_id, day)
    WHERE page = 'cart' AND form['placeorder'] IS NOT NULL AND seq > added_at GROUP BY ALL
),
buyer AS (
    SELECT session_id, day, min(seq) AS done_at FROM request JOIN submitter USING (session_id, day)
    WHERE page = 'placeorder' AND seq > sent_at GROUP BY ALL
)
SELECT day, count(*) AS visited, count(viewed_at) AS viewed, count(added_at) AS added,
       count(sent_at) AS submitted, count(done_at) AS confirmed,
       count(done_at) / count(*) AS conversion
FROM visitor
LEFT JOIN viewer USING (session_id, day) LEFT JOIN adder USING (session_id, day)
LEFT JOIN submitter USING (session_id, day) LEFT JOIN buyer USING (session_id, day)
GROUP BY day
"""

PAGE_TRANSITIONS = f"""
WITH {DISTINCT_REQUESTS_CTE},
path AS (SELECT session_id, list(page ORDER BY seq) AS pages FROM request GROUP BY session_id),
move AS (
    SELECT session_id, unnest(['start'] || pages) AS from_page, unnest(pages || ['exit']) AS to_page
    FROM path
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM move GROUP BY from_page, to_page
"""

PRODUCT_CONVERSION = f"""
WITH {DISTINCT_REQUESTS_CTE},
added AS (
    SELECT seq, session_id, {number("form['product_id']")} AS id FROM request
    WHERE page = 'cart' AND {number("form['quantity']")} >= 1
),
viewed AS (
    SELECT seq, session_id, {number("query['id']")} AS id FROM request WHERE page = 'product'
),
converted AS (
    SELECT v.* FROM viewed v
    SEMI JOIN added a ON a.session_id = v.session_id AND a.id = v.id AND a.seq > v.seq
),
counted AS (
    SELECT p.id AS product_id,
           (SELECT count(*) FROM viewed WHERE id = p.id) AS views,
           (SELECT count(*) FROM added WHERE id = p.id) AS adds,
           (SELECT count(DISTINCT session_id) FROM viewed WHERE id = p.id) AS viewing_sessions,
           (SELECT count(DISTINCT session_id) FROM converted WHERE id = p.id) AS converted_sessions
    FROM products p
)
SELECT *, converted_sessions / nullif(viewing_sessions, 0) AS conversion FROM counted
"""

VISITOR_RETENTION = f"""
WITH active AS (SELECT DISTINCT session_id, {UTC_DAY} AS day FROM requests),
member AS (SELECT session_id, min(day) AS cohort_day FROM active GROUP BY session_id),
cohort AS (SELECT cohort_day, count(*) AS cohort_size FROM member GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS active_sessions,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN member USING (session_id) JOIN cohort USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
"""

SUSPICIOUS_SESSIONS = rf"""
WITH {DISTINCT_REQUESTS_CTE},
rated AS (
    SELECT session_id, ts,
           regexp_matches(array_to_string(map_values(query), ' '), '\.\.|://|[<''"]') AS probe,
           count(*) OVER (
               PARTITION BY session_id ORDER BY epoch_us(ts)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS rate
    FROM request
)
SELECT session_id, count(*) AS request_count, count(*) FILTER (probe) AS probes,
       max(rate) AS peak_rate, min(ts) AS first_seen, max(ts) AS last_seen
FROM rated GROUP BY session_id HAVING probes > 0 OR peak_rate >= 30
"""

LOG_DELIVERY_REPORT = f"""
WITH stored AS (
    SELECT 'requests' AS log_name, seq, 0 AS sub_seq, ts FROM requests
    UNION ALL SELECT 'cart_events', seq, sub_seq, ts FROM cart_events
    UNION ALL SELECT 'account_events', seq, 0, ts FROM account_events
    UNION ALL SELECT 'widget_adds', seq, 0, ts FROM widget_adds
),
lagged AS (
    SELECT *, greatest(0, max(epoch_us(ts)) OVER (
        PARTITION BY log_name ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(ts)) AS behind
    FROM stored
)
SELECT log_name, {UTC_DAY} AS day, count(*) AS stored_rows,
       count(DISTINCT (seq, sub_seq)) AS distinct_rows,
       count(DISTINCT (seq, sub_seq)) FILTER (behind > 600000000) AS late_rows,
       max(behind) AS max_lag_micros
FROM lagged GROUP BY ALL
"""
