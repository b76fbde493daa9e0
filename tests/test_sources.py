"""Test schema validation on read and atomic snapshot publishing."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    product,
    collect_records,
    settings,
    stored_rows,
    values,
)
from tillworks.plans.loading import snapshot_tables
from tillworks.sources.database import Database
from tillworks.sources.database_snapshots import read_database_snapshot
from tillworks.sources.folders import discarding_steps, materialize
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.snapshots import (
    open_snapshot,
    list_published_versions,
    publishing,
    write_table,
)
from tillworks.sources.tables import SchemaMismatchError, conform_to_schema

PRODUCTS = [
    product(
        1,
        "0.05",
        name=" Crème\n“brûlée” ",
        date_added=datetime(2025, 3, 9, 2, 30, 0, 123_456),
    ),
    product(2, None, name="", description='<p>It\'s "good"</p>'),
    product(2**40, "9999999999.99", name=None),
]
# Synthetic accounts.
USERS = [{"id": 1, "email": "A@x.test", "token": ""}, {"id": 2, "email": "a@x.test"}]


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Return an empty in-memory Derby database embedded in Spark's JVM; no port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def test_rejects_missing_columns_and_lossy_casts(spark):
    products_df = make_df(spark, "products", PRODUCTS)
    for invalid_df in (
        products_df.drop("rrp"),
        products_df.withColumn("id", F.col("id").cast("string")),
        products_df.withColumn("price", F.col("price").cast("double")),
        products_df.withColumn("price", F.col("price").cast("decimal(13,3)")),
    ):
        with pytest.raises(SchemaMismatchError):
            conform_to_schema(invalid_df, SCHEMAS["products"], "the test")


def test_accepts_narrower_types_and_source_column_names(spark):
    source_df = (
        make_df(spark, "products", PRODUCTS[:2])
        .withColumns(
            {
                "id": F.col("id").cast("int"),
                "price": F.col("price").cast("decimal(7,2)"),
            }
        )
        .withColumnsRenamed({"description": "desc", "name": "NAME"})
        .withColumn("extra", F.lit(1))
    )
    conformed_df = conform_to_schema(source_df, SCHEMAS["products"], "the test")
    assert conformed_df.schema == SCHEMAS["products"]
    assert values(conformed_df, "id", "price") == [(1, Decimal("0.05")), (2, None)]


def test_interrupted_run_publishes_nothing_and_preserves_earlier_snapshots(
    spark, target
):
    write_table(spark.range(1), target, "numbers")
    with pytest.raises(InterruptedError), publishing(spark, target) as aborted_snapshot:
        aborted_snapshot.write("numbers", spark.range(2))
        aborted_snapshot.marks["done"] = True
        raise InterruptedError
    assert (
        open_snapshot(spark, target).read("numbers").count(),
        open_snapshot(spark, target).marks,
    ) == (1, {})

    write_table(spark.range(3), target, "numbers")
    assert list_published_versions(spark, target) == [1, 3]
    assert open_snapshot(spark, target).read("numbers").count() == 3
    assert open_snapshot(spark, target, 1).read("numbers").count() == 1


def test_publish_fails_after_concurrent_commit(spark, target):
    with pytest.raises(RuntimeError, match="another run"), publishing(
        spark, target
    ) as stale_snapshot:
        write_table(spark.range(1), target, "numbers")
        stale_snapshot.write("numbers", spark.range(2))
    assert open_snapshot(spark, target).read("numbers").count() == 1


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf_overrides):
        materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert values(materialized_df, "id") == [0, 1, 2]


def test_cleanup_deletes_only_intermediate_tables_created_in_scope(spark, target):
    existing_df = materialize(spark.range(3))
    with discarding_steps(spark):
        with discarding_steps(spark):
            intermediate_df = materialize(existing_df, outlive_block=True)
        published_df = write_table(intermediate_df, target, "numbers")
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert values(existing_df, "id") == values(published_df, "id") == [0, 1, 2]


def test_snapshots_preserve_all_values(spark, shop, target):
    source = shop(products=PRODUCTS, users=USERS)
    snapshot_tables(spark, source, target)
    for name in ("products", "users"):
        snapshot_df = open_snapshot(spark, target).read(name)
        assert collect_records(snapshot_df.orderBy("id")) == stored_rows(source, name)


def test_snapshots_support_jdbc_source_and_target(spark, shop, database):
    expected = stored_rows(shop(products=PRODUCTS), "products")
    products_df = make_df(spark, "products", PRODUCTS).withColumnRenamed(
        "description", "desc"
    )
    database.write(products_df.where("id = 1"), "products")
    database.write(make_df(spark, "users", USERS), "users")
    snapshot_tables(spark, database, database)
    database.write(products_df.where("id > 1"), "products", mode="append")
    counts_df = snapshot_tables(spark, database, database)

    assert values(counts_df.where("column_name = 'id'"), "table_name", "row_count") == [
        ("products", 3),
        ("users", 2),
    ]
    assert (
        collect_records(
            read_database_snapshot(spark, database, "products").orderBy("id")
        )
        == expected
    )
    assert (
        collect_records(read_database_snapshot(spark, database, "products", version=1))
        == expected[:1]
    )


def test_unreachable_source_fails_the_job(spark, tmp_path, target):
    with pytest.raises(AnalysisException):
        snapshot_tables(spark, str(tmp_path / "nowhere"), target)
    with pytest.raises(Py4JJavaError):
        snapshot_tables(spark, Database("jdbc:nothing:here"), target)
    assert not Path(target).exists()
