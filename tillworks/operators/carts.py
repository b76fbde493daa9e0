"""Pricing and bulk updates for carts, stored as (session, product, quantity) rows.

Carts do not store prices, so they are always priced from the given catalog. Stock levels never
limit quantities.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import (
    PRICE_TYPE,
    to_amount,
    line_total,
    round_to_cents,
    total_amount,
)
from tillworks.functions.text import first_matching_rule
from tillworks.operators.catalog import filter_listed_products, with_product
from tillworks.operators.joins import lookup_join, union_by_name

LINE_KEY = ["session_id", "product_id"]

# Flat shipping fee and the maximum quantity per product offered by the cart form.
SHIPPING_FEE = Decimal(200)
MAX_QUANTITY = 10

# Maps a cart's product ids, total price and total quantity to the amount payable.
Discount = Callable[[Column, Column, Column], Column]


def half_price(
    product_ids: Column, total_price: Column, total_quantity: Column
) -> Column:
    """Apply the shop's default discount of 50%."""
    return total_price * Decimal("0.5")


def cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Return priced lines as shown on the cart page, dropping those for delisted products."""
    return with_product(
        carts, products, "name", "price", "img", "stock", how="inner"
    ).select(
        *LINE_KEY,
        "quantity",
        "name",
        "price",
        "img",
        "stock",
        line_total().alias("line_total"),
    )


def add_cart_metrics(lines: DataFrame) -> DataFrame:
    """Add the cart-level ``item_count`` and ``subtotal`` to each priced line."""
    return lookup_join(
        lines, lines.groupBy("session_id").agg(*cart_metric_aggs()), "session_id"
    )


def count_cart_items(
    carts: DataFrame, sessions: DataFrame | None = None, *extra_aggs: Column
) -> DataFrame:
    """Count lines (not units) per cart, including delisted products, plus any extra aggregates.

    The count is shown on the cart badge. Pass ``sessions`` to include empty carts.
    """
    lines = (
        carts
        if sessions is None
        else union_by_name(carts, sessions.select("session_id"))
    )
    return lines.groupBy("session_id").agg(_item_count(), *extra_aggs)


def compute_cart_subtotals(
    carts: DataFrame, products: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Compute each cart's item count and subtotal. Pass ``sessions`` to include empty carts as 0."""
    return count_cart_items(
        with_product(carts, products, "price"), sessions, _subtotal()
    )


def cart_metric_aggs() -> list[Column]:
    """Return the ``item_count`` and ``subtotal`` aggregate expressions for priced lines."""
    return [_item_count(), _subtotal()]


def compute_totals_with_shipping(
    subtotals: DataFrame, shipping_choices: DataFrame, fee: Decimal = SHIPPING_FEE
) -> DataFrame:
    """Add ``shipping``, charged only for sessions that selected it, and the ``total``."""
    shipping = F.when(F.col("ship"), F.lit(fee)).otherwise(0).cast(PRICE_TYPE)
    return subtotals.join(shipping_choices, "session_id", "left").select(
        *subtotals.columns,
        shipping.alias("shipping"),
        to_amount(F.col("subtotal") + shipping).alias("total"),
    )


def add_shipping_choice(df: DataFrame, shipping_choices: DataFrame) -> DataFrame:
    """Add ``shipping``: 'yes' for sessions that selected it, and 'no' otherwise."""
    joined = lookup_join(df, shipping_choices.where("ship"), "session_id")
    return joined.withColumn(
        "shipping", first_matching_rule("no", yes=F.col("ship"))
    ).drop("ship")


def compute_discounted_totals(
    lines: DataFrame, discount: Discount = half_price, **extra_aggs: Column
) -> DataFrame:
    """Compute each cart's product ids, totals, discounted price and any extra aggregates.

    The discounted price is rounded to cents once per cart.
    """
    carts = lines.groupBy("session_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
        total_amount("line_total").alias("total_price"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    discounted_price = discount(
        F.col("product_ids"), F.col("total_price"), F.col("total_quantity")
    )
    return carts.select(
        "session_id",
        "product_ids",
        "total_quantity",
        "total_price",
        round_to_cents(discounted_price).alias("discounted_price"),
        *extra_aggs,
    )


def check_quantity_bounds(
    carts: DataFrame, products: DataFrame, max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Check each line against limits enforced only client-side. Quantities are not clamped."""
    quantity = F.col("quantity")
    stock = F.col("stock")
    stock_check = first_matching_rule(
        delisted=F.col("listed").isNull(),
        below_minimum=quantity < 1,
        unknown_stock=stock.isNull(),
        above_stock=quantity > stock,
    )
    return with_product(carts, products, "listed", "stock").select(
        *LINE_KEY,
        "quantity",
        "stock",
        quantity.between(1, max_quantity).alias("within_limit"),
        stock_check.alias("stock_check"),
    )


def aggregate_value_by_category(
    carts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    shipping_choices: DataFrame,
) -> DataFrame:
    """Sum cart value and list-price savings by category and shipping choice, with 'ALL' totals."""
    lines = with_product(carts, products, "price", "rrp", how="inner")
    markdown = F.col("rrp") - F.col("price")
    per_cart = (
        lookup_join(lines, categories, "product_id")
        .groupBy(
            "session_id", F.coalesce("category", F.lit("UNKNOWN")).alias("category")
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_total()).alias("cart_value"),
            F.sum(F.when(markdown > 0, markdown * F.col("quantity"))).alias("savings"),
        )
    )
    return (
        add_shipping_choice(per_cart, shipping_choices)
        .cube("category", "shipping")
        .agg(
            F.count_distinct("session_id").alias("carts"),
            F.sum("units").alias("units"),
            total_amount("cart_value").alias("cart_value"),
            total_amount("savings").alias("savings"),
        )
        .fillna("ALL", ["category", "shipping"])
    )


def filter_positive_adds(events: DataFrame) -> DataFrame:
    """Keep the 'add' events with a positive quantity."""
    return events.where((F.col("op") == "add") & (F.col("quantity") > 0))


def get_valid_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated 'add' events with a positive quantity and a listed product."""
    return filter_listed_products(filter_positive_adds(events).distinct(), products)


def validate_cart_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each event: the rejection reason for an invalid add, otherwise 'ok'."""
    is_add = F.col("op") == "add"
    outcome = first_matching_rule(
        unknown_product=is_add & F.col("listed").isNull(),
        bad_quantity=is_add & (F.zeroifnull("quantity") < 1),
    )
    joined = with_product(events, products, "listed")
    return joined.select(*events.columns, outcome.alias("outcome"))


def refused_adds(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the deduplicated 'add' events that fail validation, each with its ``reason``."""
    return get_rejected_adds(
        validate_cart_adds(events.where(F.col("op") == "add"), products)
    )


def get_rejected_adds(validated_events: DataFrame) -> DataFrame:
    """Like ``refused_adds``, but for events already processed by ``validate_cart_adds``."""
    return (
        validated_events.where(F.col("outcome") != "ok")
        .withColumnRenamed("outcome", "reason")
        .distinct()
    )


def upsert_cart_adds(carts: DataFrame, adds: DataFrame) -> DataFrame:
    """Upsert valid adds into the carts, with each line's ``added`` quantity and ``is_new`` flag."""
    existing_quantity = F.sum("quantity")
    added_quantity = F.zeroifnull(F.sum("added"))
    return (
        union_by_name(carts, adds.select(*LINE_KEY, F.col("quantity").alias("added")))
        .groupBy(*LINE_KEY)
        .agg(
            (F.zeroifnull(existing_quantity) + added_quantity).alias("quantity"),
            added_quantity.alias("added"),
            existing_quantity.isNull().alias("is_new"),
        )
    )


def set_cart_quantities(carts: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the latest positive 'set' event to each line. Lines are never inserted or deleted."""
    latest_updates = (
        events.where((F.col("op") == "set") & (F.col("quantity") > 0))
        .groupBy(*LINE_KEY)
        .agg(F.max(F.struct("seq", "sub_seq", "quantity")).alias("winner"))
    )
    return carts.join(latest_updates, LINE_KEY, "left").select(
        *LINE_KEY,
        F.coalesce("winner.quantity", "quantity").alias("quantity"),
        F.col("winner.seq").alias("applied_seq"),
    )


def remove_cart_items(carts: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the cart lines that match a 'remove' event."""
    removals = events.where(F.col("op") == "remove").select(*LINE_KEY).distinct()
    return carts.join(removals, LINE_KEY, "anti")


def diff_cart_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, returning each line's old and new quantity and its ``action``."""
    old = F.col("old_quantity")
    new = F.col("quantity")
    action = first_matching_rule(
        "kept", inserted=old.isNull(), deleted=new.isNull(), updated=old != new
    )
    return (
        before.withColumnRenamed("quantity", "old_quantity")
        .join(after, LINE_KEY, "full")
        .select(*LINE_KEY, old, new, action.alias("action"))
    )


def _item_count() -> Column:
    return F.count("product_id").alias("item_count")


def _subtotal() -> Column:
    return total_amount(line_total()).alias("subtotal")
