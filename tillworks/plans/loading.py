"""Jobs that ingest the shop's tables and request log into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import utc_day
from tillworks.operators.joins import union_by_name
from tillworks.operators.requests import deduplicate_requests
from tillworks.sources.arrivals import PendingFiles
from tillworks.sources.database import Database
from tillworks.sources.database_snapshots import publish_to_database
from tillworks.sources.snapshots import publishing
from tillworks.sources.tables import Source, read_table

SNAPSHOT_TABLES = ("products", "users")


def snapshot_tables(
    spark: SparkSession, source: Source, target: Source | None = None
) -> DataFrame:
    """Copy ``products`` and ``users`` into a new snapshot and return their column profiles.

    Source and target can each be a directory or a database. The row, null and distinct counts per
    column are read back from the written snapshot, so they can be reconciled with the source.
    """
    tables = {name: read_table(spark, source, name) for name in SNAPSHOT_TABLES}
    if isinstance(target, Database):
        copies = publish_to_database(spark, target, tables)
    else:
        with publishing(spark, target) as snapshot:
            copies = {name: snapshot.write(name, df) for name, df in tables.items()}
    return union_by_name(*(_profile_columns(name, df) for name, df in copies.items()))


def ingest_request_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load deduplicated, page-labelled requests into a ``requests`` table partitioned by day.

    The load is incremental: only new or modified files are read, and only the affected partitions
    are rewritten, including those that receive late-arriving rows.
    """
    with publishing(spark, target) as snapshot:
        pending_files = PendingFiles(snapshot, "requests", source, requests=None)
        incoming, existing = pending_files.rows("requests"), None
        if "requests" in snapshot:
            affected_days = incoming.agg(F.collect_set(utc_day())).first()[0]
            existing = snapshot.read("requests").where(F.col("day").isin(affected_days))
        snapshot.replace_partitions(
            "requests", deduplicate_requests(incoming, existing), "day"
        )
        pending_files.record(snapshot)
    return snapshot.read("requests").select(
        "seq", "session_id", "ts", "day", "page", "page_number", "deliveries"
    )


def _profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute the row, null and distinct counts of each column in a single pass."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column_name)).alias("null_count"),
            F.count_distinct(column_name).alias("distinct_count"),
        )
        for column_name in rows.columns
    )
    return rows.agg(F.array(*column_stats).alias("counts")).select(F.inline("counts"))
