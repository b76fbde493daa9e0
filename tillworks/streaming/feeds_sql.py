"""DuckDB reference query for the final output of the feed stream over all feed files."""

from tillworks.plans.shared_sql import FEED_ENTRIES_CTE

STREAM_CATALOG_FEEDS = f"""
WITH {FEED_ENTRIES_CTE}
SELECT id, title, price, category, feed_id, received_at,
       min(received_at) OVER (PARTITION BY id) AS first_seen,
       count(*) OVER (PARTITION BY id) AS entry_count
FROM offer QUALIFY age = 1
"""
