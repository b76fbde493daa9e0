"""Tests for product co-occurrence and frequent itemsets against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import cart_line, make_df, values
from tillworks.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    top_co_occurring_products,
)


@pytest.fixture(scope="module")
def carts() -> list[list[int]]:
    rng = random.Random(0)
    sizes = [rng.randrange(1, 6) for _ in range(150)] + [12, 14, 16, 20, 25, 30]
    return [sorted(rng.sample(range(40 if size > 6 else 20), size)) for size in sizes]


@pytest.fixture(params=["broadcast", "masks"])
def either_method(request, monkeypatch) -> None:
    """Run a test with each large-cart strategy: broadcast and bitmask encoding."""
    if request.param == "masks":
        monkeypatch.setattr("tillworks.operators.baskets.FEW_PAIRS", 0)


def baskets(spark, carts, large_cart) -> Baskets:
    lines = [
        cart_line(session_id, product_id)
        for session_id, cart in enumerate(carts)
        for product_id in cart
    ]
    return Baskets.of(make_df(spark, "saved_carts", lines), large_cart)


@pytest.mark.usefixtures("either_method")
@pytest.mark.parametrize("large_cart", [100, 20, 6, 0])
def test_top_co_occurring_products_are_independent_of_large_cart_threshold(
    spark, carts, large_cart
):
    pair_counts = Counter(pair for cart in carts for pair in permutations(cart, 2))
    expected = []
    for product_id in range(40):
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == product_id and n >= 3
        )
        expected += [
            (product_id, rank, b, -n) for rank, (n, b) in enumerate(ranked[:4], 1)
        ]
    top_products_df = top_co_occurring_products(baskets(spark, carts, large_cart))
    assert (
        values(top_products_df, "product_id", "place", "other_id", "together")
        == expected
    )


@pytest.mark.usefixtures("either_method")
@pytest.mark.parametrize("large_cart", [100, 6])
def test_frequent_itemsets_are_independent_of_large_cart_threshold(
    spark, carts, large_cart
):
    support_counts = Counter(
        items
        for cart in carts
        for size in (2, 3, 4)
        for items in combinations(cart, size)
    )
    expected = sorted(
        (",".join(map(str, items)), n) for items, n in support_counts.items() if n >= 3
    )
    itemsets_df = find_frequent_itemsets(baskets(spark, carts, large_cart))
    assert values(itemsets_df, "product_ids", "carts") == expected


def test_full_catalog_carts_are_counted_without_pair_explosion(spark):
    lines_df = spark.range(4 * 50_000).select(
        (F.col("id") % 4).alias("session_id"),
        F.floor(F.col("id") / 4).alias("product_id"),
    )
    top_products_df = top_co_occurring_products(Baskets.of(lines_df))
    counts_df = top_products_df.groupBy("other_id", "together").count()
    assert values(counts_df, *counts_df.columns) == [
        *((product_id, 4, 49_999) for product_id in range(4)),
        (4, 4, 4),
    ]
