"""Jobs that process the shop's incoming JSON catalog feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import feeds
from tillworks.sources.feed_files import read_catalog_feed
from tillworks.sources.folders import materialize
from tillworks.sources.snapshots import publishing
from tillworks.sources.tables import Source, read_documents, read_table, read_tables


def import_catalog_feeds(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    json_files: bool = False
) -> DataFrame:
    """Load catalog feeds into a typed ``feed_entries`` table.

    Malformed files are quarantined in ``broken_files``. If ``json_files`` is true, ``source`` is
    a directory of raw JSON files rather than a directory of tables.
    """
    files = read_catalog_feed(spark, source) if json_files else _files(spark, source)
    parsed = materialize(feeds.parse_feeds(files))
    entries = feeds.get_parsed_entries(parsed).withColumn(
        "image_kind", feeds.image_kind(F.col("image"))
    )
    with publishing(spark, target) as snapshot:
        snapshot.write("broken_files", feeds.broken_files(parsed))
        return snapshot.write("feed_entries", entries).drop("received_at")


def merge_feeds_into_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    products: str | None = None
) -> DataFrame:
    """Upsert each product's latest offer into the catalog and publish the updated ``products``.

    The ``products`` argument is the path of the base catalog, and defaults to the source's table.
    """
    parsed = materialize(feeds.parse_feeds(_files(spark, source)))
    entries = feeds.get_parsed_entries(parsed)
    catalog = read_table(spark, source, "products", products)
    merged = materialize(feeds.merge_into_catalog(catalog, entries))
    with publishing(spark, target) as snapshot:
        snapshot.write("products", merged.select(*catalog.columns))
        snapshot.write("rejected_entries", feeds.rejected_entries(entries))
        snapshot.write("broken_files", feeds.broken_files(parsed))
    return merged.select(
        "id", "name", "price", "img", "rrp", "quantity", "date_added", "action"
    )


def feed_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each product's price history (SCD Type 2) from the catalog feeds."""
    return feeds.build_price_history(feeds.feed_entries(_files(spark, source)))


def cart_price_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the feed price as of each add event with the current catalog price.

    The historical price comes from the feeds because carts do not store prices.
    """
    events, products = read_tables(spark, source, "cart_events", "products")
    return feeds.compute_price_drift(
        events, feeds.feed_entries(_files(spark, source)), products
    )


def duplicate_feed_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed files that are exact duplicates of an earlier file and can be deleted."""
    return feeds.find_duplicate_files(read_table(spark, source, "catalog_feeds"))


def _files(spark: SparkSession, source: Source) -> DataFrame:
    return read_documents(spark, source, "catalog_feeds")
