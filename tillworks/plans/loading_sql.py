"""DuckDB SQL equivalents of the loading jobs."""

from tillworks.plans.shared_sql import DISTINCT_REQUESTS_CTE, truncate_to_integer
from tillworks.sources.schemas import SCHEMAS

SNAPSHOT_TABLES = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table}""" for table in ("products", "users") for column in SCHEMAS[table].names)

INGEST_REQUEST_LOG = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT seq, session_id, ts, day, page,
       CASE WHEN page = 'products' THEN coalesce({truncate_to_integer("query['p']")}, 1) END AS page_number,
       (SELECT count(*) FROM requests stored WHERE stored.seq = request.seq) AS deliveries
FROM request
"""
