"""DuckDB reference queries for the final output of the account streams over the full log."""

from tillworks.plans.shared_sql import ACCOUNT_REQUESTS_CTE, LOGINS_CTE

STREAM_SESSION_ACCESS = f"""
WITH {LOGINS_CTE},
latest AS (SELECT * FROM decision QUALIFY seq = max(seq) OVER (PARTITION BY session_id))
SELECT session_id, latest.user_id, latest.seq AS decided_seq, max(e.seq) AS last_seq
FROM account_events e LEFT JOIN latest USING (session_id)
GROUP BY ALL
"""

# The user ids match those assigned when the full log is processed in a single batch.
STREAM_SIGNUPS = f"""
WITH {ACCOUNT_REQUESTS_CTE}
SELECT lower(email) AS email_key, seq, email, full_name, token, '0' AS status, id AS user_id
FROM new_account
"""

STREAM_USER_UPDATES = f"""
WITH {ACCOUNT_REQUESTS_CTE},
applied AS (
    SELECT id, r.* FROM valid_request r JOIN users u ON u.token = r.token
    WHERE op IN ('verify', 'reset')
    UNION ALL
    SELECT user_id, * FROM valid_request WHERE op = 'profile'
)
SELECT id, CASE WHEN bool_or(op = 'verify') THEN '1' ELSE u.status END AS status,
       coalesce(arg_max(a.full_name, seq) FILTER (op = 'profile'), u.full_name) AS full_name,
       coalesce(arg_max(a.password, seq) FILTER (op <> 'verify'), u.password) AS password,
       max(seq) AS last_seq
FROM users u LEFT JOIN applied a USING (id)
GROUP BY id, u.status, u.full_name, u.password
"""

STREAM_SIGNIN_ALERTS = f"""
WITH {LOGINS_CTE}
SELECT session_id, time_bucket(INTERVAL 10 MINUTE, ts, 'UTC') AS window_start,
       count(*) - count(user_id) AS failures,
       count(DISTINCT email_key) FILTER (user_id IS NULL) AS emails, count(user_id) AS successes
FROM signin GROUP BY ALL HAVING failures >= 5
"""
