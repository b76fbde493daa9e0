"""Helpers for building test tables and comparing Spark results with DuckDB."""

import importlib
import importlib.util
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.jobs import JOBS
from tillworks.sources.schemas import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


# Reference SQL keyed by job name, for the jobs that define it.
REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test logs."""
    return START + timedelta(**offset)


def product(id: int, price: str | None = "10", **fields) -> dict:
    return {
        "id": id,
        "name": f"Product {id}",
        "price": price and Decimal(price),
        **fields,
    }


def request(
    seq: int, query: dict | None = None, form: dict | None = None, **fields
) -> dict:
    return {
        "session_id": 1,
        "seq": seq,
        "ts": at(seconds=seq),
        "query": query,
        "form": form,
    } | fields


def cart_event(seq: int, op: str, product_id=None, quantity=None, **fields) -> dict:
    event = {"session_id": 1, "seq": seq, "sub_seq": 0, "ts": at(seconds=seq), "op": op}
    return event | {"product_id": product_id, "quantity": quantity} | fields


def account_event(seq: int, op: str, **fields) -> dict:
    """Build an account event. The confirmation (`cpassword`) defaults to the password."""
    event = {"session_id": 1, "seq": seq, "ts": at(seconds=seq), "op": op}
    return event | {"cpassword": fields.get("password")} | fields


def cart_line(session_id: int, product_id: int, quantity: int = 1) -> dict:
    return {"session_id": session_id, "product_id": product_id, "quantity": quantity}


def feed(feed_id: int, body: str | None, **fields) -> dict:
    return {"feed_id": feed_id, "received_at": at(hours=feed_id), "body": body} | fields


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named shop table's schema. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_part(
    source: Path | str, table_name: str, rows: list[dict], part: int = 0
) -> None:
    """Write a Parquet part file to a table's directory."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{part}.parquet"
    )


def write_shop(source: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        write_part(source, table_name, tables.get(table_name, []))
    return str(source)


def stored_rows(source: Path | str, table_name: str) -> list[dict]:
    columns, rows = run_sql(source, f"FROM {table_name}")
    return [dict(zip(columns, row)) for row in rows]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect the given columns as tuples, or as scalars for a single column.

    Rows are sorted by `by`, which defaults to the selected columns.
    """
    sorted_rows = collect_records(df.orderBy(by or list(columns)).select(*columns))
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]]
        for row in sorted_rows
    ]


def run_sql(source: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `source` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(source) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, source: Path | str, sql: str, min_rows: int = 0
) -> None:
    """Assert that `df` has the same columns and rows as the query result.

    Row order is ignored, and doubles are compared to ten significant digits.
    """
    columns, expected = run_sql(source, sql)
    assert df.columns == columns
    assert len(expected) >= min_rows
    actual = Counter(
        _normalize_value(list(row.values())) for row in collect_records(df)
    )
    expected = Counter(map(_normalize_value, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )
