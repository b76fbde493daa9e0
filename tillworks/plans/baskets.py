"""Market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    top_co_occurring_products,
)
from tillworks.operators.catalog import filter_listed_products
from tillworks.sources.tables import Source, read_tables


def products_carted_together(
    spark: SparkSession, source: Source, *, n: int = 4
) -> DataFrame:
    """Find each product's top ``n`` co-occurring products in carts, with confidence and lift."""
    return top_co_occurring_products(_read_saved_baskets(spark, source), n)


def frequent_cart_itemsets(
    spark: SparkSession, source: Source, *, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` products, as candidates for bundles."""
    return find_frequent_itemsets(_read_saved_baskets(spark, source), max_size)


def _read_saved_baskets(spark: SparkSession, source: Source) -> Baskets:
    return Baskets.of(
        filter_listed_products(*read_tables(spark, source, "saved_carts", "products"))
    )
