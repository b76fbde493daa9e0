"""Versioned snapshots of the shop's tables in a relational database.

Each run writes its own tables, named ``<table>_<suffix>``, and then appends a (version, suffix)
row to the registry table. A snapshot is committed only once that row is written.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.database import Database
from tillworks.sources.folders import materialize
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.tables import conform_to_schema

REGISTRY_TABLE = "snapshot_register"

_MAX_WRITE_ATTEMPTS = 3


def publish_to_database(
    spark: SparkSession, database: Database, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables as the next snapshot version and return DataFrames that read them back.

    JDBC writes commit per task, so losing an executor just after a commit duplicates its rows on
    retry. Row counts are therefore validated, and all tables are rewritten on any mismatch.
    """
    tables = {name: materialize(df) for name, df in tables.items()}
    for _ in range(_MAX_WRITE_ATTEMPTS):
        suffix = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            database.write(df, f"{name}_{suffix}")
        written_dfs = {
            name: _read_snapshot_table(spark, database, name, suffix) for name in tables
        }
        if all(written_dfs[name].count() == df.count() for name, df in tables.items()):
            _register_snapshot(spark, database, suffix)
            return written_dfs
    raise RuntimeError("the database does not hold the rows that were written to it")


def read_database_snapshot(
    spark: SparkSession, database: Database, name: str, version: int | None = None
) -> DataFrame:
    """Read a table from the given snapshot version, defaulting to the latest."""
    registry_df = database.read(spark, REGISTRY_TABLE)
    if version is not None:
        registry_df = registry_df.where(F.col("version") == version)
    suffix = registry_df.agg(F.max_by("suffix", "version")).first()[0]
    if suffix is None:
        raise LookupError("the database has no such snapshot")
    return _read_snapshot_table(spark, database, name, suffix)


def _read_snapshot_table(
    spark: SparkSession, database: Database, name: str, suffix: str
) -> DataFrame:
    schema, table = SCHEMAS[name], f"{name}_{suffix}"
    return conform_to_schema(
        database.read(spark, table, split_by=schema[0].name), schema, table
    )


def _register_snapshot(spark: SparkSession, database: Database, suffix: str) -> None:
    def build_entries(start: int, end: int) -> DataFrame:
        versions_df = spark.range(start, end, numPartitions=1)
        return versions_df.select(
            F.col("id").alias("version"), F.lit(suffix).alias("suffix")
        )

    # Appending an empty DataFrame creates the registry table if this is the first snapshot.
    database.write(build_entries(0, 0), REGISTRY_TABLE, "append")
    latest_version = (
        database.read(spark, REGISTRY_TABLE).agg(F.max("version")).first()[0] or 0
    )
    database.write(
        build_entries(latest_version + 1, latest_version + 2), REGISTRY_TABLE, "append"
    )
