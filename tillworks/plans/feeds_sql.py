"""DuckDB SQL equivalents of the feed jobs."""

from tillworks.plans.shared_sql import FEED_ENTRIES_CTE

IMPORT_CATALOG_FEEDS = f"""
WITH {FEED_ENTRIES_CTE}
SELECT feed_id, entry_no, id, title, image, price, category,
       CASE WHEN image LIKE 'data:%' THEN 'data'
            WHEN image LIKE 'http://%' OR image LIKE 'https://%' THEN 'url'
            WHEN image IS NOT NULL THEN 'path' END AS image_kind
FROM entry
"""

MERGE_FEEDS_INTO_CATALOG = f"""
WITH {FEED_ENTRIES_CTE}, winner AS (SELECT * FROM offer WHERE age = 1)
SELECT id, coalesce(nullif(title, ''), name) AS name, coalesce(w.price, p.price) AS price,
       coalesce(nullif(image, ''), img) AS img, rrp, quantity, date_added,
       CASE WHEN age IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM products p LEFT JOIN winner w USING (id)
UNION ALL
SELECT id, title, price, image, 0, 0, received_at AT TIME ZONE 'UTC', 'inserted'
FROM winner WHERE id NOT IN (SELECT id FROM products)
"""

FEED_PRICE_HISTORY = f"""
WITH {FEED_ENTRIES_CTE},
observation AS (
    SELECT id, received_at, arg_min(price, age) AS price FROM offer GROUP BY ALL
),
run AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at)
            - row_number() OVER (PARTITION BY id, price ORDER BY received_at) AS run_no
    FROM observation
),
period AS (
    SELECT id, price, min(received_at) AS valid_from, count(*) AS observations
    FROM run GROUP BY id, price, run_no
)
SELECT id AS product_id, valid_from, lead(valid_from) OVER history AS valid_to, price,
       lag(price) OVER history AS previous_price, observations
FROM period WINDOW history AS (PARTITION BY id ORDER BY valid_from)
"""

CART_PRICE_DRIFT = f"""
WITH {FEED_ENTRIES_CTE},
priced AS (
    SELECT seq, sub_seq, product_id, e.quantity, arg_min(o.price, o.age) AS price_then,
           p.price AS price_now
    FROM cart_events e
    JOIN products p ON p.id = e.product_id
    LEFT JOIN offer o ON o.id = e.product_id AND o.received_at <= e.ts
    WHERE op = 'add' AND e.quantity > 0
    GROUP BY ALL
)
SELECT *, CAST(price_now - price_then AS DECIMAL(19, 2)) * quantity AS drift FROM priced
"""

DUPLICATE_FEED_FILES = """
SELECT feed_id,
       first(feed_id) OVER (PARTITION BY body ORDER BY received_at, feed_id) AS original_feed_id,
       count(*) OVER (PARTITION BY body) AS group_size, strlen(body) AS body_bytes
FROM catalog_feeds WHERE body <> ''
QUALIFY feed_id <> original_feed_id
"""
