"""Test ingesting the request log into daily partitions and decoding it into cart events."""

from datetime import date

from tests.support import at, make_df, request, values, write_part
from tillworks.operators.requests import decode_cart_requests, resolve_pages
from tillworks.plans.loading import ingest_request_log
from tillworks.sources.snapshots import open_snapshot

CART_PARAMS = {"page": "cart"}


def test_unknown_pages_default_to_home_and_only_catalog_is_paginated(spark):
    queries = [None, {"page": None}, {"page": "Cart"}, {"page": "cart", "p": "2"}]
    queries += [{"page": "products", "p": p} for p in (None, "abc", "2.9", "-1")]
    requests_df = make_df(
        spark, "requests", [request(n, query) for n, query in enumerate(queries)]
    )
    assert values(resolve_pages(requests_df), "page", "page_number", by="seq") == [
        *[("home", None)] * 3,
        ("cart", None),
        *(("products", page) for page in (1, 1, 2, -1)),
    ]


def test_cart_request_decodes_to_add_or_else_remove_then_update_or_checkout(spark):
    update_and_checkout_form = {"quantity-2": "3", "update": "", "placeorder": ""}
    quantity_fields = {
        "quantity-9": "1",
        "quantity-01": "1",
        "quantity-3": "0",
        "4quantity-": "2.7",
        "5": "1",
    }
    requests = [
        request(
            1,
            CART_PARAMS | {"remove": "1"},
            {"product_id": "1.5", "quantity": "0.9"} | update_and_checkout_form,
        ),
        request(
            2,
            CART_PARAMS | {"remove": "1"},
            {"product_id": "1", "quantity": "x"} | update_and_checkout_form,
        ),
        request(3, CART_PARAMS | {"remove": "01"}, quantity_fields | {"update": ""}),
        request(
            4,
            CART_PARAMS | {"remove": "-1"},
            update_and_checkout_form | {"update": None},
        ),
        request(5, {"page": "Cart"}, update_and_checkout_form),
        request(6, CART_PARAMS),
    ]
    events_df = decode_cart_requests(make_df(spark, "requests", requests))
    assert values(events_df, "seq", "sub_seq", "op", "product_id", "quantity") == [
        (1, 0, "add", None, 0),
        (2, 0, "remove", 1, None),
        (2, 1, "set", 2, 3),
        (3, 0, "set", 9, 1),
        (3, 1, "set", 4, 2),
        (4, 0, "remove", -1, None),
        (4, 1, "checkout", None, None),
    ]


def test_incremental_load_rewrites_only_affected_partitions(spark, shop, target):
    monday_request = request(1, CART_PARAMS, {"b": "1", "a": None})
    tuesday_request = request(2, ts=at(days=1))
    source = shop(requests=[monday_request, monday_request, tuesday_request])
    ingest_request_log(spark, source, target)
    write_part(
        source,
        "requests",
        [monday_request, request(3), request(4, ts=at(days=2))],
        part=1,
    )
    ingest_request_log(spark, source, target)
    rerun_df = ingest_request_log(spark, source, target)

    assert values(rerun_df, "seq", "day", "deliveries") == [
        (1, date(2025, 3, 3), 3),
        (2, date(2025, 3, 4), 1),
        (3, date(2025, 3, 3), 1),
        (4, date(2025, 3, 5), 1),
    ]
    snapshot = open_snapshot(spark, target)
    assert sorted(snapshot.folders("requests")) == [
        "version=1/day=2025-03-04",
        "version=2/day=2025-03-03",
        "version=2/day=2025-03-05",
    ]
    stored_params = values(snapshot.read("requests"), "query", "form", by="seq")[0]
    assert stored_params == ([("page", "cart")], [("b", "1"), ("a", None)])


def test_reingesting_appended_file_does_not_double_count(spark, shop, target):
    source = shop(requests=[request(1), request(2)])
    ingest_request_log(spark, source, target)
    write_part(source, "requests", [request(1), request(2), request(2), request(3)])
    ingest_request_log(spark, source, target)
    result_df = ingest_request_log(spark, shop(requests=[request(3)]), target)
    assert values(result_df, "seq", "deliveries") == [(1, 1), (2, 2), (3, 2)]
