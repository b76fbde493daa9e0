"""DuckDB SQL equivalents of the listing jobs."""

from tillworks.plans.shared_sql import to_amount

_LISTINGS_CTE = r"""
uncommented AS (
    SELECT page_id, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
        '(?i)<button\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>'
    ) AS tags
    FROM listing_pages
),
tag AS (SELECT page_id, generate_subscripts(tags, 1) AS tag_no, unnest(tags) AS t FROM uncommented),
raw_attribute AS (
    SELECT page_id, tag_no,
           lower(unnest(regexp_extract_all(t, '([\w-]+)\s*=\s*("[^"]*"|''[^'']*'')', 1))) AS key,
           unnest(regexp_extract_all(t, '([\w-]+)\s*=\s*("[^"]*"|''[^'']*'')', 2)) AS quoted
    FROM tag
),
button AS (
    SELECT page_id, tag_no, map(list(key), list(
        replace(replace(replace(replace(replace(quoted[2:-2],
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')
    )) AS a
    FROM raw_attribute GROUP BY ALL
),
listing AS (
    SELECT page_id,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_no) AS INTEGER) AS button_no,
           CASE WHEN regexp_full_match(a['data-id'], ' *\d{1,18} *')
                THEN TRY_CAST(a['data-id'] AS BIGINT) END AS id,
           a['data-name'] AS name,
           a['data-summary'] AS summary,
           CASE WHEN regexp_full_match(a['data-price'], ' *\d{1,10}(\.\d\d?)? *')
                THEN TRY_CAST(a['data-price'] AS DECIMAL(12, 2)) END AS price,
           CASE WHEN regexp_full_match(a['data-quantity'], ' *\d{1,18} *')
                THEN TRY_CAST(a['data-quantity'] AS BIGINT) END AS quantity,
           a['data-image'] AS image
    FROM button WHERE list_contains(regexp_split_to_array(a['class'], '\s+'), 'my-cart-btn')
)"""

EXTRACT_LISTINGS = f"WITH {_LISTINGS_CTE} SELECT * FROM listing"

WIDGET_CHECKOUT_TOTALS = f"""
WITH {_LISTINGS_CTE},
first_button AS (
    SELECT * FROM listing QUALIFY button_no = min(button_no) OVER (PARTITION BY page_id, id)
),
press AS (
    SELECT session_id, b.id, b.quantity, CAST(b.price AS DECIMAL(19, 2)) * b.quantity AS value
    FROM (SELECT DISTINCT * FROM widget_adds) w
    LEFT JOIN first_button b
      ON b.page_id = w.page_id AND b.id = w.product_id AND b.price IS NOT NULL AND b.quantity > 0
)
SELECT session_id, list_sort(list_distinct(list(id))) AS product_ids,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       {to_amount("sum(value)")} AS total_price,
       {to_amount("round(sum(value) * 0.5, 2)")} AS discounted_price,
       count(*) - count(id) AS refused_adds
FROM press GROUP BY session_id
"""

LISTING_CATALOG_MISMATCHES = f"""
WITH {_LISTINGS_CTE}
SELECT page_id, button_no, l.id AS product_id,
       CASE WHEN l.id IS NULL THEN 'bad_id'
            WHEN p.id IS NULL THEN 'not_listed'
            WHEN l.price IS NULL THEN 'bad_price'
            WHEN l.price IS DISTINCT FROM p.price THEN 'price_differs'
            WHEN lower(trim(coalesce(l.name, ''), ' ')) <> lower(trim(coalesce(p.name, ''), ' '))
                THEN 'name_differs'
            WHEN p.quantity <= 0 THEN 'sold_out' END AS issue,
       l.price AS listed_price, p.price AS catalog_price
FROM listing l LEFT JOIN products p ON p.id = l.id
WHERE issue IS NOT NULL
"""
