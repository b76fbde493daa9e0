"""Tests for catalog pagination and product lookups."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import make_df, product, request, values
from tillworks.operators import catalog
from tillworks.plans.catalog import publish_catalog_pages
from tillworks.sources.snapshots import open_snapshot

# Product 1 has a null date_added; the rest share dates in pairs to exercise tie-breaking.
NINE_PRODUCTS = [product(1)] + [
    product(id, date_added=datetime(2025, 1, id // 2)) for id in range(2, 10)
]
EXPECTED_PAGES = [[8, 9, 6, 7], [4, 5, 2, 3], [1]]


@pytest.fixture
def products(spark):
    return make_df(spark, "products", NINE_PRODUCTS)


def test_pagination_returns_each_product_once_newest_first(products):
    pages = [
        values(catalog.get_catalog_page(products, n), "id", by="position")
        for n in (1, 2, 3, 4)
    ]
    assert pages == [*EXPECTED_PAGES, []]
    with pytest.raises(ValueError):
        catalog.get_catalog_page(products, 0)


def test_pagination_handles_large_offsets(spark):
    products_df = make_df(spark, "products", [product(id) for id in range(1, 1_203)])
    assert values(catalog.get_catalog_page(products_df, 301), "position", "id") == [
        (1201, 1201),
        (1202, 1202),
    ]


def test_catalog_requests_resolve_to_page_and_pagination_flags(spark, products):
    page_params = ["abc", "2.9", "3", "4", "0", "9" * 18]
    requests = [
        request(n, {"page": "products", "p": p}) for n, p in enumerate(page_params)
    ]
    resolved_df = catalog.resolve_catalog_requests(
        make_df(spark, "requests", requests), products
    )
    assert values(
        resolved_df, "outcome", "product_ids", "has_prev", "has_next", by="seq"
    ) == [
        ("ok", EXPECTED_PAGES[0], False, True),
        ("ok", EXPECTED_PAGES[1], True, True),
        ("ok", EXPECTED_PAGES[2], True, False),
        ("ok", [], True, False),
        ("bad_page", None, None, None),
        ("ok", [], True, False),
    ]


def test_lookups_by_id(products):
    assert values(catalog.get_product_by_id(products, 3), "id") == [3]
    assert values(catalog.get_product_by_id(products, 30), "id") == []
    assert values(catalog.get_products_by_ids(products, [3, 3, 30, 1]), "id") == [1, 3]
    assert values(catalog.get_products_by_ids(products, []), "id") == []
    assert values(catalog.count_products(products), "total_products") == [9]


def test_positive_rrp_is_shown_even_when_below_price(spark):
    rows = [
        product(1, "10", rrp=Decimal(5), img="a.png"),
        product(2, None, rrp=Decimal(0)),
    ]
    cards_df = catalog.build_product_cards(make_df(spark, "products", rows))
    assert values(cards_df, "link", "image_path", "price_label", "rrp_label") == [
        ("index.php?page=product&id=1", "imgs/a.png", "$10.00", "$5.00"),
        ("index.php?page=product&id=2", "imgs/", "$", None),
    ]


def test_rerun_overwrites_all_published_pages(spark, shop, target):
    publish_catalog_pages(spark, shop(products=NINE_PRODUCTS), target)
    publish_catalog_pages(spark, shop(products=NINE_PRODUCTS[:2]), target)
    published_df = open_snapshot(spark, target).read("catalog_pages")
    assert values(published_df, "position", "id", "has_next") == [
        (1, 2, False),
        (2, 1, False),
    ]
