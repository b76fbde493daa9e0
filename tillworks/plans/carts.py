"""Jobs that price, validate and update the saved carts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import carts
from tillworks.operators.feeds import feed_entries, get_product_categories
from tillworks.sources.snapshots import write_table
from tillworks.sources.tables import Source, read_documents, read_table, read_tables


def cart_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Price every saved cart line from the current catalog."""
    return carts.cart_lines(*read_tables(spark, source, "saved_carts", "products"))


def cart_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    shipping_fee: Decimal = carts.SHIPPING_FEE,
) -> DataFrame:
    """Publish each cart's item count, subtotal, shipping fee and total."""
    saved_carts, products = read_tables(spark, source, "saved_carts", "products")
    shipping_choices = read_table(spark, source, "shipping_choices")
    subtotals = carts.compute_cart_subtotals(
        saved_carts, products, sessions=shipping_choices
    )
    totals = carts.compute_totals_with_shipping(
        subtotals, shipping_choices, shipping_fee
    )
    return write_table(totals, target, "cart_totals")


def discounted_totals(
    spark: SparkSession, source: Source, *, discount: carts.Discount = carts.half_price
) -> DataFrame:
    """Return each saved cart's product IDs, totals and price after applying ``discount``."""
    return carts.compute_discounted_totals(cart_lines(spark, source), discount)


def check_quantity_bounds(
    spark: SparkSession, source: Source, *, max_quantity: int = carts.MAX_QUANTITY
) -> DataFrame:
    """Check saved quantities against stock and the form limit, which the server never enforces."""
    saved_carts, products = read_tables(spark, source, "saved_carts", "products")
    return carts.check_quantity_bounds(saved_carts, products, max_quantity)


def category_cart_value(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate saved cart value and savings by feed category and shipping choice."""
    saved_carts, products = read_tables(spark, source, "saved_carts", "products")
    shipping_choices = read_table(spark, source, "shipping_choices")
    categories = get_product_categories(
        feed_entries(read_documents(spark, source, "catalog_feeds"))
    )
    return carts.aggregate_value_by_category(
        saved_carts, products, categories, shipping_choices
    )


def admit_cart_adds(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each add event: the product must exist and the quantity must be positive."""
    events, products = read_tables(spark, source, "cart_events", "products")
    add_events = events.where(F.col("op") == "add").drop("ts").distinct()
    validated_adds = carts.validate_cart_adds(add_events, products)
    return validated_adds.select(
        "seq", "sub_seq", *carts.LINE_KEY, "quantity", "outcome"
    )


def accumulate_carts(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert valid add events into the saved carts, ignoring other event types."""
    saved_carts, events, products = read_tables(
        spark, source, "saved_carts", "cart_events", "products"
    )
    return carts.upsert_cart_adds(saved_carts, carts.get_valid_adds(events, products))


def set_cart_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite saved quantities from ``set`` events, ignoring other event types."""
    return carts.set_cart_quantities(
        *read_tables(spark, source, "saved_carts", "cart_events")
    )


def remove_cart_items(spark: SparkSession, source: Source) -> DataFrame:
    """Delete saved cart lines that match a ``remove`` event, ignoring other event types."""
    return carts.remove_cart_items(
        *read_tables(spark, source, "saved_carts", "cart_events")
    )
