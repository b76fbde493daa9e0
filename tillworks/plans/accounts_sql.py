"""DuckDB reference queries for the account jobs."""

from tillworks.plans.shared_sql import ACCOUNT_REQUESTS_CTE

_LATEST_CHANGES_CTE = f"""{ACCOUNT_REQUESTS_CTE},
verification AS (
    SELECT token, min(seq) AS seq FROM valid_request WHERE op = 'verify' GROUP BY token
),
last_reset AS (
    SELECT token, arg_max(password, seq) AS password, max(seq) AS seq, count(*) AS resets
    FROM valid_request WHERE op = 'reset' GROUP BY token
),
last_profile AS (
    SELECT * FROM valid_request WHERE op = 'profile'
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
)"""

VALIDATE_ACCOUNT_EVENTS = (
    f"WITH {ACCOUNT_REQUESTS_CTE} SELECT seq, op, outcome FROM account_request"
)

RESOLVE_TOKENS = """
SELECT seq, session_id, op, min(u.id) AS user_id, count(DISTINCT u.id) AS holders
FROM account_events e LEFT JOIN users u ON u.token = e.token AND u.token <> ''
WHERE op IN ('verify', 'reset')
GROUP BY ALL
"""

USER_PROFILES = (
    "SELECT id, full_name, email, concat('uploads/', photo) AS photo_path FROM users"
)

REGISTER_USERS = f"""
WITH {ACCOUNT_REQUESTS_CTE},
message AS (
    SELECT seq, id, '0' AS status, 'Email verification' AS subject,
           concat('Dear ', full_name, ',') AS greeting,
           concat('https://shop.example/verify-email.php?token=', token) AS link
    FROM new_account
)
SELECT seq, email,
       CASE WHEN outcome = 'ok' AND id IS NULL THEN 'email_exists' ELSE outcome END AS outcome,
       id AS user_id, status, subject, greeting, link
FROM account_request LEFT JOIN message USING (seq)
WHERE op = 'signup'
"""

VERIFY_USERS = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT id, CASE WHEN seq IS NULL THEN u.status ELSE '1' END AS status,
       seq IS NOT NULL AND u.status IS DISTINCT FROM '1' AS newly_verified, seq AS verify_seq
FROM users u LEFT JOIN verification USING (token)
"""

RESET_MAIL_OUTBOX = """
WITH message AS (
    SELECT lower(email) AS email_key, id, 'Reset Password' AS subject,
           concat('Dear ', full_name, ',') AS greeting,
           concat('https://shop.example/reset-password.php?token=', token) AS link
    FROM users WHERE email <> '' QUALIFY id = min(id) OVER (PARTITION BY lower(email))
)
SELECT DISTINCT seq, email AS recipient,
       CASE WHEN id IS NULL THEN 'email_not_found' ELSE 'ok' END AS outcome,
       id AS user_id, subject, greeting, link
FROM account_events LEFT JOIN message ON email_key = lower(email)
WHERE op = 'forgot'
"""

RESET_PASSWORDS = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT id, coalesce(r.password, u.password) AS password, seq AS applied_seq,
       coalesce(resets, 0) AS reset_count
FROM users u LEFT JOIN last_reset r USING (token)
"""

UPDATE_PROFILES = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT id, u.email, coalesce(p.full_name, u.full_name) AS full_name,
       coalesce(p.password, u.password) AS password,
       coalesce(seq || '_' || photo_name, photo) AS photo, seq AS applied_seq
FROM users u LEFT JOIN last_profile p ON p.user_id = u.id
"""

APPLY_ACCOUNT_BATCH = f"""
WITH {_LATEST_CHANGES_CTE},
account AS (
    SELECT 'existing' AS origin, id AS origin_id, id, full_name, email, password, token, status
    FROM users
    UNION ALL
    SELECT 'signup', seq, id, full_name, email, password, token, '0' FROM new_account
)
SELECT origin, origin_id, id, coalesce(p.full_name, a.full_name) AS full_name, a.email,
       coalesce(p.password, r.password, a.password) AS password, a.token,
       CASE WHEN v.seq IS NULL THEN status ELSE '1' END AS status
FROM account a
LEFT JOIN verification v ON v.token = a.token
LEFT JOIN last_reset r ON r.token = a.token
LEFT JOIN last_profile p ON p.user_id = a.id AND origin = 'existing'
"""

SYNC_ACCOUNTS_TO_DATABASE = f"""
SELECT a.*, p.photo,
       CASE WHEN origin = 'signup' THEN 'inserted'
            WHEN applied_seq IS NOT NULL OR a.password IS DISTINCT FROM u.password
              OR a.status IS DISTINCT FROM u.status THEN 'updated'
            ELSE 'kept' END AS action
FROM ({APPLY_ACCOUNT_BATCH}) a
LEFT JOIN ({UPDATE_PROFILES}) p ON p.id = a.id
LEFT JOIN users u ON u.id = a.id
"""
