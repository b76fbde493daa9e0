"""Tests for pricing and bulk-updating saved carts."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import cart_event, cart_line, make_df, product, values
from tillworks.operators import carts
from tillworks.plans.carts import cart_totals, discounted_totals

PRODUCTS = [
    product(1, "250.99"),
    product(2, "650.99"),
    product(3, None),
    product(4, "0.05"),
]
DELISTED_PRODUCT_ID = 99


def test_totals_count_lines_and_charge_shipping_only_when_selected(spark, shop):
    source = shop(
        products=PRODUCTS,
        saved_carts=[
            cart_line(1, 1, 7),
            cart_line(1, 2, 5),
            cart_line(2, 3),
            cart_line(2, DELISTED_PRODUCT_ID),
        ],
        shipping_choices=[
            {"session_id": n, "ship": ship}
            for n, ship in [(1, True), (2, None), (3, True)]
        ],
    )
    totals_df = cart_totals(spark, source)
    assert values(totals_df, *totals_df.columns) == [
        (1, 2, Decimal("5011.88"), 200, Decimal("5211.88")),
        (2, 2, 0, 0, 0),
        (3, 0, 0, 200, 200),
    ]
    custom_fee_df = cart_totals(spark, source, shipping_fee=Decimal("4.95"))
    assert values(custom_fee_df, "shipping", by="session_id") == [
        Decimal("4.95"),
        0,
        Decimal("4.95"),
    ]


def test_item_count_counts_lines_and_is_zero_without_cart(spark):
    saved_df = make_df(
        spark, "saved_carts", [cart_line(1, 1, 7), cart_line(1, DELISTED_PRODUCT_ID)]
    )
    sessions_df = spark.range(1, 3).toDF("session_id")
    assert values(
        carts.count_cart_items(saved_df, sessions_df), "session_id", "item_count"
    ) == [
        (1, 2),
        (2, 0),
    ]


def test_custom_discount_overrides_half_price_default(spark, shop):
    source = shop(
        products=PRODUCTS,
        saved_carts=[cart_line(1, 4), cart_line(2, 4, 2**33), cart_line(2, 3)],
    )

    def apply_product_3_rebate(product_ids, total_price, total_quantity):
        rebate_cents = F.when(
            F.array_contains(product_ids, 3), total_quantity
        ).otherwise(0)
        return total_price - rebate_cents * Decimal("0.01")

    default_df = discounted_totals(spark, source)
    custom_df = discounted_totals(spark, source, discount=apply_product_3_rebate)
    assert values(default_df, "discounted_price") == [
        Decimal("0.03"),
        Decimal("0.025") * 2**33,
    ]
    rebated_price = Decimal("0.05") * 2**33 - Decimal("0.01") * (2**33 + 1)
    assert values(custom_df, "discounted_price") == [Decimal("0.05"), rebated_price]


def test_set_quantities_does_not_insert_or_delete_lines(spark):
    saved_df = make_df(spark, "saved_carts", [cart_line(1, 1, 5)])
    events = [
        cart_event(1, "set", 1, 2),
        cart_event(2, "set", 1, 0),
        cart_event(3, "set", 2, 4),
    ]
    updated_df = carts.set_cart_quantities(
        saved_df, make_df(spark, "cart_events", events)
    )
    assert values(updated_df, "product_id", "quantity", "applied_seq") == [(1, 2, 1)]


def test_remove_cart_items_is_idempotent(spark):
    saved_df = make_df(
        spark, "saved_carts", [cart_line(1, 1), cart_line(1, 2), cart_line(2, 1)]
    )
    events_df = make_df(
        spark, "cart_events", [cart_event(1, "remove", 1), cart_event(2, "remove")]
    )
    first_run_df = carts.remove_cart_items(saved_df, events_df)
    second_run_df = carts.remove_cart_items(first_run_df, events_df)
    assert (
        values(first_run_df, *carts.LINE_KEY)
        == values(second_run_df, *carts.LINE_KEY)
        == [(1, 2), (2, 1)]
    )
