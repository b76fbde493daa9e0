"""Jobs that process the static product listing pages and their cart widget."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import listings
from tillworks.operators.carts import Discount, half_price
from tillworks.sources.snapshots import write_table
from tillworks.sources.tables import Source, read_documents, read_table


def extract_listings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the product fields of every add-to-cart button as a ``listings`` table."""
    return write_table(_read_listings(spark, source), target, "listings")


def widget_checkout_totals(
    spark: SparkSession, source: Source, *, discount: Discount = half_price
) -> DataFrame:
    """Compute each session's cart widget totals and discounted price from add-to-cart clicks."""
    widget_adds = read_table(spark, source, "widget_adds")
    return listings.compute_widget_totals(
        widget_adds, _read_listings(spark, source), discount
    )


def listing_catalog_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find add-to-cart buttons for delisted, mispriced, misnamed or sold-out products."""
    products = read_table(spark, source, "products")
    return listings.find_catalog_mismatches(_read_listings(spark, source), products)


def _read_listings(spark: SparkSession, source: Source) -> DataFrame:
    return listings.extract_listings(read_documents(spark, source, "listing_pages"))
