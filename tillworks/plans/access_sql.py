"""DuckDB reference queries for the login and audit jobs."""

from tillworks.plans.shared_sql import ACCOUNT_REQUESTS_CTE, LOGINS_CTE, UTC_DAY

MATCH_SIGNINS = f"""
WITH {LOGINS_CTE}
SELECT seq, session_id, CASE WHEN user_id IS NULL THEN 'invalid' ELSE 'ok' END AS outcome, user_id
FROM signin
"""

SESSION_ACCESS = f"""
WITH {LOGINS_CTE}
SELECT r.seq, r.session_id, op, earlier.user_id AS user_before, latest.user_id AS user_after,
       CASE WHEN user_before IS NULL AND op = 'profile' THEN 'index.php'
            WHEN user_before IS NOT NULL AND op IN ('signup', 'signin', 'forgot', 'reset')
                THEN 'welcome.php' END AS redirect
FROM account_request r
ASOF LEFT JOIN decision earlier ON earlier.session_id = r.session_id AND earlier.seq < r.seq
ASOF LEFT JOIN decision latest ON latest.session_id = r.session_id AND latest.seq <= r.seq
"""

CHECKOUTS_BY_USER = f"""
WITH {LOGINS_CTE}
SELECT DISTINCT c.seq, sub_seq, c.session_id, user_id, email,
       CASE WHEN user_id IS NOT NULL THEN d.seq END AS login_seq
FROM (FROM cart_events WHERE op = 'checkout') c
ASOF LEFT JOIN decision d ON d.session_id = c.session_id AND d.seq < c.seq
LEFT JOIN users ON id = user_id
"""

SHARED_CREDENTIALS = """
WITH held AS (
    SELECT id, status, unnest(['email', 'token', 'password']) AS kind,
           unnest([lower(email), token, password]) AS value
    FROM users
)
SELECT kind, id AS user_id, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size,
       count(*) FILTER (status = '1') OVER alike AS verified_count
FROM held WHERE value <> ''
WINDOW alike AS (PARTITION BY kind, value)
QUALIFY group_size > 1
"""

SIGNUP_VERIFICATION_COHORTS = f"""
WITH {ACCOUNT_REQUESTS_CTE},
waited AS (
    SELECT {UTC_DAY} AS day, (
        SELECT arg_min(greatest(epoch_us(v.ts) - epoch_us(s.ts), 0), v.seq) FROM valid_request v
        WHERE v.op = 'verify' AND v.token = s.token AND v.seq > s.seq
    ) / 1e6 AS delay
    FROM first_signup s
)
SELECT day, count(*) AS signups, count(delay) AS verified,
       count(*) FILTER (delay <= 86400) AS verified_in_day, median(delay) AS median_delay
FROM waited GROUP BY day
"""

SIGNIN_FAILURE_BURSTS = f"""
WITH {LOGINS_CTE}
SELECT a.seq, a.session_id, a.ts, a.email_key, count(*) AS recent_failures,
       a.user_id IS NOT NULL AS succeeded
FROM signin a
JOIN signin f ON f.email_key = a.email_key AND f.user_id IS NULL
 AND epoch_us(a.ts) - epoch_us(f.ts) BETWEEN 1 AND 600000000
GROUP BY ALL HAVING count(*) >= 5
"""

TOKEN_REUSE_AUDIT = f"""
WITH {ACCOUNT_REQUESTS_CTE},
used AS (
    SELECT seq, session_id, op, token, min(id) AS user_id
    FROM valid_request JOIN users USING (token) WHERE op IN ('verify', 'reset') GROUP BY ALL
)
SELECT r.seq, r.session_id, r.user_id, count(*) AS earlier_uses,
       count(*) FILTER (e.op = 'reset') AS earlier_resets, min(e.seq) AS first_use_seq,
       bool_and(e.session_id <> r.session_id) AS new_session
FROM used r JOIN used e ON e.token = r.token AND e.seq < r.seq
WHERE r.op = 'reset'
GROUP BY ALL
"""
