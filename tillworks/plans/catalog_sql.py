"""DuckDB SQL equivalents of the catalog jobs."""

from tillworks.plans.shared_sql import (
    DISTINCT_REQUESTS_CTE,
    number,
    truncate_to_integer,
)

_CARDS_CTE = """
card AS (
    SELECT *, row_number() OVER (ORDER BY date_added DESC NULLS LAST, id) AS "position",
           'index.php?page=product&id=' || id AS link,
           concat('imgs/', img) AS image_path,
           concat('$', price) AS price_label,
           CASE WHEN rrp > 0 THEN concat('$', rrp) END AS rrp_label
    FROM products
),
paged AS (SELECT *, ("position" + 3) // 4 AS page_number FROM card)"""

PUBLISH_CATALOG_PAGES = f"""
WITH {_CARDS_CTE}
SELECT id, "position", page_number, name, description, link, image_path, price_label, rrp_label,
       page_number > 1 AS has_prev, page_number < max(page_number) OVER () AS has_next,
       count(*) OVER () AS total_products
FROM paged
"""

RECENT_PRODUCTS = f"""
WITH {_CARDS_CTE}
SELECT CAST("position" AS INTEGER) AS "position", id, name, date_added, link, image_path,
       price_label, rrp_label
FROM card WHERE "position" <= 4
"""

ANSWER_CATALOG_REQUESTS = f"""
WITH {_CARDS_CTE}, {DISTINCT_REQUESTS_CTE},
asked AS (
    SELECT seq, session_id, coalesce({truncate_to_integer("query['p']")}, 1) AS page_number,
           (SELECT count(*) FROM products) AS total_products
    FROM request WHERE page = 'products'
),
shown AS (SELECT page_number, list(id ORDER BY "position") AS ids FROM paged GROUP BY ALL)
SELECT seq, session_id, page_number,
       CASE WHEN page_number < 1 THEN 'bad_page' ELSE 'ok' END AS outcome,
       CASE WHEN page_number >= 1 THEN coalesce(ids, []) END AS product_ids,
       CASE WHEN page_number >= 1 THEN page_number > 1 END AS has_prev,
       CASE WHEN page_number >= 1 THEN total_products > 4 * page_number END AS has_next,
       total_products
FROM asked LEFT JOIN shown USING (page_number)
"""

RESOLVE_PRODUCT_VIEWS = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT seq, session_id, query['id'] AS raw_id,
       CASE WHEN p.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       p.id AS product_id, name, price, quantity AS stock,
       CASE WHEN rrp > 0 THEN rrp END AS list_price
FROM request LEFT JOIN products p ON p.id = {number("query['id']")}
WHERE page = 'product'
"""

PRODUCTS_BY_IDS = """
SELECT id, name, description, price, rrp, quantity, img, date_added
FROM products WHERE id IN (SELECT product_id FROM saved_carts)
"""
