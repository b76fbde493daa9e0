"""DuckDB SQL fragments shared by the reference queries of several jobs.

The SQL favors simplicity over scalability so that it validates the Spark jobs independently
instead of mirroring them. Each ``*_CTE`` constant is a list of common table expressions.
"""

# The page that a request is routed to.
PAGE = """
CASE WHEN query['page'] IN ('home', 'products', 'product', 'cart', 'placeorder')
     THEN query['page'] ELSE 'home' END"""

UTC_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"


def number(string_expr: str) -> str:
    """Return SQL that parses a numeric string as a decimal, or yields null if it is invalid."""
    pattern = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
    return f"""
CASE WHEN regexp_full_match({string_expr}, '{pattern}') AND abs(TRY_CAST({string_expr} AS DOUBLE)) < 1e18
     THEN TRY_CAST({string_expr} AS DECIMAL(38, 18)) END"""


def truncate_to_integer(string_expr: str) -> str:
    """Return SQL that parses a numeric string and truncates it toward zero."""
    return f"CAST(trunc({number(string_expr)}) AS BIGINT)"


def canonical_integer(string_expr: str) -> str:
    """Return SQL that parses an integer string in canonical form, or yields null otherwise."""
    int_expr = truncate_to_integer(string_expr)
    return f"CASE WHEN CAST({int_expr} AS VARCHAR) = {string_expr} THEN {int_expr} END"


def to_amount(expression: str) -> str:
    """Return SQL that casts an expression to a monetary amount, treating null as 0."""
    return f"CAST(coalesce({expression}, 0) AS DECIMAL(38, 2))"


DISTINCT_REQUESTS_CTE = f"""
request AS (SELECT DISTINCT ON (seq) *, {PAGE} AS page, {UTC_DAY} AS day FROM requests)"""

PRICES_CTE = """
prices AS (SELECT id AS product_id, CAST(price AS DECIMAL(19, 2)) AS price FROM products)"""

FEED_ENTRIES_CTE = r"""
feed AS (
    SELECT feed_id, received_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.products[*]') END AS items
    FROM catalog_feeds
),
item AS (
    SELECT feed_id, received_at, generate_subscripts(items, 1) AS entry_no, unnest(items) AS j
    FROM feed
),
entry AS (
    SELECT feed_id, received_at, CAST(entry_no AS INTEGER) AS entry_no,
           CASE WHEN regexp_full_match(j ->> 'id', '[+-]?\d+')
                THEN TRY_CAST(j ->> 'id' AS BIGINT) END AS id,
           CASE WHEN json_type(j, 'title') = 'VARCHAR' THEN j ->> 'title' END AS title,
           CASE WHEN json_type(j, 'image') = 'VARCHAR' THEN j ->> 'image' END AS image,
           TRY_CAST(j ->> 'price' AS DECIMAL(12, 2)) AS price,
           CASE WHEN json_type(j, 'category') = 'VARCHAR' THEN j ->> 'category' END AS category
    FROM item
),
offer AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, feed_id DESC, entry_no DESC
    ) AS age
    FROM entry WHERE id IS NOT NULL AND price >= 0
)"""

DECODED_EVENTS_CTE = f"""{DISTINCT_REQUESTS_CTE},
cart_request AS (
    SELECT *, {number("form['product_id']")} AS posted_id,
           {truncate_to_integer("form['quantity']")} AS posted_quantity
    FROM request WHERE page = 'cart'
),
other_request AS (SELECT * FROM cart_request WHERE posted_id IS NULL OR posted_quantity IS NULL),
saved_field AS (
    SELECT seq, session_id, ts, generate_subscripts(map_keys(form), 1) AS field_no,
           unnest(map_keys(form)) AS name, unnest(map_values(form)) AS value
    FROM other_request WHERE form['update'] IS NOT NULL
),
candidate AS (
    SELECT seq, session_id, ts, 0 AS turn, 'add' AS op,
           CASE WHEN posted_id = trunc(posted_id) THEN CAST(posted_id AS BIGINT) END AS product_id,
           posted_quantity AS quantity
    FROM cart_request WHERE posted_id IS NOT NULL AND posted_quantity IS NOT NULL
    UNION ALL
    SELECT seq, session_id, ts, 0, 'remove', {canonical_integer("query['remove']")}, NULL
    FROM other_request
    UNION ALL
    SELECT seq, session_id, ts, field_no, 'set', {canonical_integer("replace(name, 'quantity-', '')")},
           {truncate_to_integer("value")}
    FROM saved_field WHERE contains(name, 'quantity-')
    UNION ALL
    SELECT seq, session_id, ts, 1, 'checkout', NULL, NULL
    FROM other_request WHERE form['update'] IS NULL AND form['placeorder'] IS NOT NULL
),
decoded AS (
    SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY turn) - 1 AS INTEGER) AS sub_seq,
           session_id, ts, op, product_id, quantity
    FROM candidate
    WHERE op IN ('add', 'checkout') OR product_id IS NOT NULL AND (op = 'remove' OR quantity > 0)
)"""

# Alternative event logs to replay. Each defines ``cart_log``, where ``cart`` is the cart key.
APP_LOG_CTE = """
cart_log AS (SELECT DISTINCT *, session_id AS cart FROM cart_events)"""

WEB_LOG_CTE = f"""{DECODED_EVENTS_CTE},
cart_log AS (
    SELECT *, session_id AS cart FROM decoded
    UNION BY NAME
    SELECT seq, 2147483647 AS sub_seq, session_id, ts, 'clear' AS op, session_id AS cart
    FROM account_events WHERE op = 'logout'
)"""

# ``step`` assigns each event a row number ``n`` within its cart. ``line_state`` holds each line
# item's quantity history, valid from step ``since`` (inclusive) to ``until`` (exclusive).
REPLAY_CTE = f"""{PRICES_CTE},
step AS (
    SELECT *, row_number() OVER (PARTITION BY cart ORDER BY seq, sub_seq) AS n,
           op = 'saved'
               OR op = 'add' AND quantity > 0 AND product_id IN (SELECT id FROM products) AS adds
    FROM cart_log
),
wipe AS (SELECT cart, n, op, product_id FROM step WHERE op IN ('clear', 'remove')),
touch AS (
    SELECT s.cart, s.product_id, s.n, s.op, s.quantity,
           coalesce(max(w.n) FILTER (w.n < s.n), 0) AS wiped,
           coalesce(min(w.n) FILTER (w.n > s.n), 9e18) AS next_wipe
    FROM step s
    LEFT JOIN wipe w ON w.cart = s.cart AND (w.op = 'clear' OR w.product_id = s.product_id)
    WHERE s.adds OR s.op = 'set' AND s.quantity > 0
    GROUP BY ALL
),
effective AS (
    SELECT * FROM touch
    QUALIFY bool_or(op <> 'set') OVER (PARTITION BY cart, product_id, wiped ORDER BY n)
),
since_set AS (
    SELECT *, count_if(op = 'set') OVER line AS sets,
           coalesce(lead(n) OVER line, next_wipe) AS until
    FROM effective WINDOW line AS (PARTITION BY cart, product_id, wiped ORDER BY n)
),
line_state AS (
    SELECT cart, product_id, price, n AS since, until, CAST(sum(quantity) OVER (
        PARTITION BY cart, product_id, wiped, sets ORDER BY n
    ) AS BIGINT) AS quantity
    FROM since_set LEFT JOIN prices USING (product_id)
),
final_line AS (SELECT * FROM line_state WHERE until = 9e18),
moment AS (
    SELECT s.seq, s.sub_seq, s.session_id, s.ts, s.op, s.n, l.product_id, l.quantity, l.price
    FROM step s LEFT JOIN line_state l ON l.cart = s.cart AND l.since <= s.n AND s.n < l.until
),
cart_after AS (
    SELECT seq, sub_seq, session_id, ts, op, n, count(product_id) AS item_count,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           {to_amount("sum(price * quantity)")} AS subtotal,
           coalesce(string_agg(product_id || 'x' || quantity, ' ' ORDER BY product_id), '') AS held
    FROM moment GROUP BY ALL
),
checkout AS (
    SELECT *, CASE WHEN item_count > 0 THEN 'placed' ELSE 'empty_cart' END AS outcome
    FROM cart_after WHERE op = 'checkout'
),
order_line AS (SELECT * FROM moment WHERE op = 'checkout' AND product_id IS NOT NULL)"""

ACCOUNT_REQUESTS_CTE = r"""
account_request AS (
    SELECT DISTINCT *, CASE
        WHEN op NOT IN ('signup', 'signin', 'verify', 'forgot', 'reset', 'profile', 'logout')
            THEN 'unknown_op'
        WHEN coalesce(full_name, '') = '' AND op IN ('signup', 'profile')
          OR coalesce(email, '') = '' AND op IN ('signup', 'signin', 'forgot')
          OR coalesce(password, '') = '' AND op IN ('signup', 'signin', 'reset', 'profile')
          OR coalesce(cpassword, '') = '' AND op IN ('signup', 'reset', 'profile')
          OR coalesce(token, '') = '' AND op IN ('verify', 'reset')
          OR coalesce(photo_name, '') = '' AND op = 'profile' THEN 'missing_field'
        WHEN op = 'signup' AND NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+')
            THEN 'bad_email'
        WHEN op = 'profile' AND coalesce(photo_type, '') NOT ILIKE 'image/%' THEN 'bad_photo_type'
        WHEN op IN ('signup', 'reset', 'profile') AND password <> cpassword
            THEN 'password_mismatch'
        WHEN op = 'profile' AND photo_size > 5242880 THEN 'photo_too_big'
        ELSE 'ok' END AS outcome
    FROM account_events
),
valid_request AS (SELECT * FROM account_request WHERE outcome = 'ok'),
first_signup AS (
    SELECT * FROM valid_request r
    WHERE op = 'signup' AND NOT EXISTS (FROM users u WHERE lower(u.email) = lower(r.email))
    QUALIFY seq = min(seq) OVER (PARTITION BY lower(email))
),
new_account AS (
    SELECT *, (SELECT greatest(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id
    FROM first_signup
)"""

LOGINS_CTE = f"""{ACCOUNT_REQUESTS_CTE},
signin AS (
    SELECT seq, session_id, ts, nullif(lower(email), '') AS email_key, (
        SELECT min(u.id) FROM users u
        WHERE lower(u.email) = lower(r.email) AND u.password = r.password AND u.status = '1'
          AND u.email <> '' AND u.password <> ''
    ) AS user_id
    FROM account_request r WHERE op = 'signin'
),
decision AS (
    SELECT seq, session_id, user_id FROM signin WHERE user_id IS NOT NULL
    UNION ALL
    SELECT seq, session_id, (SELECT min(id) FROM users u WHERE u.token = r.token AND u.token <> '')
    FROM account_request r WHERE op = 'verify'
    UNION ALL
    SELECT seq, session_id, NULL FROM account_request WHERE op = 'logout'
)"""

VISITS_CTE = f"""{DISTINCT_REQUESTS_CTE},
paced AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (
        PARTITION BY session_id ORDER BY ts, seq
    ) AS pause
    FROM request
),
visit_request AS (
    SELECT *, CAST(count_if(pause IS NULL OR pause > 1800000000) OVER (
        PARTITION BY session_id ORDER BY ts, seq
    ) AS BIGINT) AS visit_no
    FROM paced
)"""
