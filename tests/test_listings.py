"""Tests for extracting add-to-cart buttons from HTML. All pages, valid or malformed, are synthetic."""

from decimal import Decimal

from tests.support import at, make_df, values
from tillworks.operators.listings import extract_listings, compute_widget_totals


def button(id, extra_attrs: str = "") -> str:
    return f'<button class="my-cart-btn" data-id="{id}" {extra_attrs}>'


def listings(spark, *pages):
    rows = [
        {"page_id": n, "fetched_at": at(), "html": html} for n, html in enumerate(pages)
    ]
    return extract_listings(make_df(spark, "listing_pages", rows))


def test_extracts_only_complete_button_tags_with_exact_class(spark):
    ignored_tags = [
        '<button class="my-cart-btn-2" data-id="90">',
        '<button class="MY-CART-BTN" data-id="91">',
        '<button data-class="my-cart-btn" title=" class=\'my-cart-btn\'" data-id="92">',
        '<buttons class="my-cart-btn" data-id="93">',
        f"<!-- sold\nout {button(94)} -->",
        f"<a title='{button(95)}'>",
        "<button> it's 1 < 2",
    ]
    matching_tags = [
        button(1),
        "<BUTTON\nDATA-ID = '2'\n\tClass='wide\nmy-cart-btn'/>",
        "<button disabled data-id=3 class=my-cart-btn>",
        button(4, 'title="<!-- a > b"'),
        button(1, 'data-id="96"'),
    ]
    page = "".join(ignored_tags + matching_tags + ignored_tags)
    listings_df = listings(
        spark, page + button(97)[:-1], page + "<!-- " + button(98), None, ""
    )
    assert values(listings_df, "page_id", "button_no", "id") == [
        (page_id, n, id)
        for page_id in (0, 1)
        for n, id in enumerate([1, 2, 3, 4, 1], 1)
    ]


def test_decodes_entities_once_and_distinguishes_missing_from_empty_attributes(spark):
    page = button(
        1,
        """data-name=" &lt;&amp;lt;&#39;&quot;&eacute; data-image='x' " data-summary=''""",
    )
    assert values(listings(spark, page), "name", "summary", "image") == [
        (""" <&lt;'"&eacute; data-image='x' """, "", None)
    ]


def test_malformed_numbers_are_null(spark):
    numbers = [" 07 ", "1.5", "1.005", "-1", "1.", "1e1", "\t7", "", "9" * 11, "9" * 19]
    page = "".join(button(n, f'data-price="{n}"') for n in numbers)
    assert values(listings(spark, page), "id", "price", by="button_no") == [
        (7, 7),
        (None, Decimal("1.5")),
        *[(None, None)] * 6,
        (10**11 - 1, None),
        (None, None),
    ]


def test_parses_large_and_pathological_pages_without_truncation(spark):
    image = "data:," + "A" * 2_000_000
    pages = [
        button(1, "a=b " * 100_000 + f'data-image="{image}"'),
        "<p>" * 300_000
        + "<!--"
        + "-" * 500_000
        + "-->"
        + button(2)
        + "<button a='" * 100_000,
    ]
    assert values(listings(spark, *pages), "id", "image") == [(1, image), (2, None)]


def test_widget_totals_apply_fifty_percent_discount(spark):
    page = "".join(
        button(n, f'data-price="{n}0" data-quantity="1"') for n in range(1, 6)
    )
    page += button(6, 'data-quantity="1"') + button(
        6, 'data-price="1" data-quantity="1"'
    )
    add_events = [
        {"session_id": 1, "seq": n, "page_id": 0, "product_id": n} for n in range(1, 7)
    ]
    add_events += [add_events[0], {"session_id": 2, "seq": 9, "product_id": 1}]
    totals_df = compute_widget_totals(
        make_df(spark, "widget_adds", add_events), listings(spark, page)
    )
    assert values(totals_df, *totals_df.columns) == [
        (1, [1, 2, 3, 4, 5], 5, 150, 75, 1),
        (2, [], 0, 0, 0, 1),
    ]
