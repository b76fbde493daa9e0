"""Run each job on a small input and check hand-computed results for boundary cases and ties.

All names, addresses, digests and tokens are synthetic.
"""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    account_event,
    at,
    cart_event,
    cart_line,
    feed,
    product,
    request,
    values,
)
from tillworks.jobs import JOBS
from tillworks.sources.snapshots import open_snapshot

EXAMPLES = {}
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)
CART_PARAMS = {"page": "cart"}
ANN_USER = {
    "id": 7,
    "email": "ann@x.test",
    "password": "d1",
    "token": "t1",
    "status": "1",
}
ONE_MICROSECOND = {"microseconds": 1}


def example(check):
    """Register a check, which must be named after its job and receives a runner for that job."""
    EXAMPLES[check.__name__] = check
    return check


def page(seq: int, name: str | None, session: int = 1, ts=None, **query) -> dict:
    return request(
        seq, {"page": name} | query, session_id=session, ts=ts or at(seconds=seq)
    )


def cart_post_request(seq: int, session: int = 1, ts=None, **form) -> dict:
    return page(seq, "cart", session, ts) | {"form": form}


def make_cart_events(
    session: int, first_seq: int, *actions: tuple, **fields
) -> list[dict]:
    numbered = enumerate(actions, first_seq)
    return [
        cart_event(seq, *action, session_id=session, **fields)
        for seq, action in numbered
    ]


def offers(feed_id: int, hour: int, *entries: dict) -> dict:
    return feed(feed_id, json.dumps({"products": entries}), received_at=at(hours=hour))


def signin(seq: int, password: str, email: str = "ANN@x.test", **fields) -> dict:
    return account_event(seq, "signin", email=email, password=password, **fields)


@example
def resolve_product_views(run):
    views = [
        page(n, "product", id=id)
        for n, id in enumerate([" 07", "70E-1", "8", "7.5", None])
    ]
    products = [
        product(7, quantity=3, rrp=Decimal(5)),
        product(8, None, rrp=Decimal(0)),
    ]
    assert run(
        products=products, requests=[*views, views[0], page(9, "Product", id="7")]
    ) == [
        (0, 1, " 07", "ok", 7, "Product 7", 10, 3, 5),
        (1, 1, "70E-1", "ok", 7, "Product 7", 10, 3, 5),
        (2, 1, "8", "ok", 8, "Product 8", None, None, None),
        (3, 1, "7.5", "not_found", None, None, None, None, None),
        (4, 1, None, "not_found", None, None, None, None, None),
    ]


@example
def explode_quantity_updates(run):
    fields = {
        "quantity-1": "1.9",
        "quantity-02": "x",
        "quantity-3": None,
        "quantity-4": "0.9",
    }
    update = request(
        1, CART_PARAMS, fields | {"5quantity-": "2", "Quantity-6": "1", "update": ""}
    )
    assert run(
        requests=[
            update,
            update,
            request(2, CART_PARAMS, {"quantity-1": "1", "update": None}),
        ]
    ) == [
        (1, 1, "5quantity-", 5, 2, "ok"),
        (1, 1, "quantity-02", None, None, "bad_id"),
        (1, 1, "quantity-1", 1, 1, "ok"),
        (1, 1, "quantity-3", 3, None, "not_numeric"),
        (1, 1, "quantity-4", 4, 0, "not_positive"),
        (2, 1, "quantity-1", 1, 1, "unsaved"),
    ]


@example
def check_quantity_bounds(run):
    lines = [
        cart_line(*line)
        for line in [(1, 1, 10), (2, 1, 11), (3, 2, 0), (4, 2, 1), (5, 9, 0)]
    ]
    assert run(products=[product(1, quantity=10), product(2)], saved_carts=lines) == [
        (1, 1, 10, 10, True, "ok"),
        (2, 1, 11, 10, False, "above_stock"),
        (3, 2, 0, None, False, "below_minimum"),
        (4, 2, 1, None, True, "unknown_stock"),
        (5, 9, 0, None, False, "delisted"),
    ]


@example
def accumulate_carts(run):
    actions = [
        ("add", 1, 2),
        ("clear",),
        ("add", 1, 3),
        ("add", 2, 1),
        ("add", 2, -1),
        ("add", 9, 1),
    ]
    assert run(
        products=[product(1), product(2)],
        saved_carts=[cart_line(1, 1, 10), cart_line(1, 9, 4)],
        cart_events=make_cart_events(1, 1, *actions) * 2,
    ) == [(1, 1, 15, 5, False), (1, 2, 1, 1, True), (1, 9, 4, 0, False)]


@example
def resolve_tokens(run):
    token_ops = [
        ("verify", "t1"),
        ("reset", "T1"),
        ("verify", ""),
        ("signup", "n1"),
        ("verify", "n1"),
    ]
    events = [
        account_event(seq, op, token=token) for seq, (op, token) in enumerate(token_ops)
    ]
    users = [
        ANN_USER,
        ANN_USER | {"id": 3, "status": "0"},
        ANN_USER | {"id": 1, "token": ""},
    ]
    assert run(users=users, account_events=events * 2) == [
        (0, 1, "verify", 3, 2),
        (1, 1, "reset", None, 0),
        (2, 1, "verify", None, 0),
        (4, 1, "verify", None, 0),
    ]


PRICE_FEEDS = [
    offers(2, 1, {"id": 1, "price": 9}, {"id": 1, "price": 5}),
    offers(1, 1, {"id": 1, "price": 8}),
    offers(3, 2, {"id": 1, "price": "5.00"}, {"id": 1, "price": -1}),
    offers(5, 3, {"id": 1, "price": 0}),
    offers(4, 4, {"id": 1, "price": 5}),
]


@example
def feed_price_history(run):
    assert run(catalog_feeds=PRICE_FEEDS) == [
        (1, at(hours=1), at(hours=3), 5, None, 2),
        (1, at(hours=3), at(hours=4), 0, 5, 1),
        (1, at(hours=4), None, 5, 0, 1),
    ]


@example
def cart_price_drift(run):
    timestamps = [at(hours=1, microseconds=-1), at(hours=1), at(hours=3)]
    adds = [cart_event(seq, "add", 1, 2, ts=ts) for seq, ts in enumerate(timestamps)]
    assert run(
        products=[product(1, "4")], catalog_feeds=PRICE_FEEDS, cart_events=adds * 2
    ) == [
        (0, 0, 1, 2, None, 4, None),
        (1, 0, 1, 2, 5, 4, -2),
        (2, 0, 1, 2, 0, 4, 8),
    ]


@example
def duplicate_feed_files(run):
    files = [(1, "é", 2), (2, "é", 1), (3, "é", 1), (4, "É", 0), (5, "", 0), (6, "", 0)]
    feeds = [feed(id, body, received_at=at(hours=hour)) for id, body, hour in files]
    assert run(catalog_feeds=feeds) == [(1, 2, 3, 2), (3, 2, 3, 2)]


@example
def listing_catalog_mismatches(run):
    buttons = [
        ("x", "", "1"),
        (9, "", "x"),
        (1, "", "1.005"),
        (1, "", "9.99"),
        (1, "Other", "10"),
    ]
    buttons += [(1, " PRODUCT 1 ", "10.0"), (2, "Product 2", "10")]
    html = "".join(
        f'<button class="my-cart-btn" data-id="{id}" data-name="{name}" data-price="{price}">'
        for id, name, price in buttons
    )
    pages = [{"page_id": 1, "fetched_at": at(), "html": html}]
    assert run(products=[product(1, quantity=0), product(2)], listing_pages=pages) == [
        (1, 1, None, "bad_id", 1, None),
        (1, 2, 9, "not_listed", None, None),
        (1, 3, 1, "bad_price", None, 10),
        (1, 4, 1, "price_differs", Decimal("9.99"), 10),
        (1, 5, 1, "name_differs", 10, 10),
        (1, 6, 1, "sold_out", 10, 10),
    ]


@example
def category_cart_value(run):
    entries = [{"id": 1, "category": name} for name in ("Old", " Dips ", " ")]
    assert run(
        products=[product(1, rrp=Decimal(12)), product(2, "3", rrp=Decimal(1))],
        catalog_feeds=[offers(1, 1, *entries)],
        saved_carts=[
            cart_line(1, 1, 2),
            cart_line(1, 2),
            cart_line(2, 1),
            cart_line(3, 9),
        ],
        shipping_choices=[{"session_id": 1, "ship": True}],
    ) == [
        ("ALL", "ALL", 2, 4, 33, 6),
        ("ALL", "no", 1, 1, 10, 2),
        ("ALL", "yes", 1, 3, 23, 4),
        ("UNKNOWN", "ALL", 1, 1, 3, 0),
        ("UNKNOWN", "yes", 1, 1, 3, 0),
        ("dips", "ALL", 2, 3, 30, 6),
        ("dips", "no", 1, 1, 10, 2),
        ("dips", "yes", 1, 2, 20, 4),
    ]


@example
def order_value_rollup(run):
    actions = ("checkout",), ("add", 1, 2), ("checkout",), ("set", 1, 3), ("checkout",)
    events = make_cart_events(1, 1, *actions) + make_cart_events(
        2, 9, ("checkout",), ts=at(days=7)
    )
    total, average = Decimal("0.05"), Decimal("0.03")
    assert run(products=[product(1, "0.01")], cart_events=events * 2) == [
        ("all", "all", 4, 2, 1, total, average),
        ("day", "2025-03-03", 3, 2, 1, total, average),
        ("day", "2025-03-10", 1, 0, 0, 0, None),
        ("week", "2025-03-03", 3, 2, 1, total, average),
        ("week", "2025-03-10", 1, 0, 0, 0, None),
    ]


@example
def abandoned_carts(run):
    events = make_cart_events(
        1, 10, ("add", 2, 2), ("checkout",), ("add", 1, 1), ts=at()
    )
    events += make_cart_events(
        2, 20, ("add", 1, 1), ("checkout",), ("add", 9, 1), ts=at()
    )
    events += make_cart_events(3, 30, ("add", 1, 1), ts=at(**ONE_MICROSECOND))
    events += make_cart_events(4, 40, ("wish",), ts=at(days=1))
    products = [product(1, "10"), product(2, "5")]
    assert run(products=products, cart_events=events) == [(1, at(), 2, 3, 20, 1)]


@example
def shared_credentials(run):
    users = [
        ANN_USER,
        {"id": 3, "email": "ANN@x.test", "token": "T1", "password": "", "status": "0"},
    ]
    users.append(
        {"id": 9, "email": " ann@x.test", "token": "t1", "password": "", "status": "1"}
    )
    assert run(users=users) == [
        ("email", 3, 3, 2, 1),
        ("email", 7, 3, 2, 1),
        ("token", 7, 7, 2, 2),
        ("token", 9, 7, 2, 2),
    ]


@example
def signup_verification_cohorts(run):
    def make_signup_event(seq: int, ts) -> dict:
        form = {
            "full_name": "Bo",
            "email": f"{seq}@x.test",
            "password": "d1",
            "token": f"n{seq}",
        }
        return account_event(seq, "signup", ts=ts, **form)

    events = [make_signup_event(seq, at()) for seq in (1, 2, 3, 4)] + [
        make_signup_event(5, at(days=1))
    ]
    verifications = [
        (0, 5, at(days=1)),
        (11, 1, at(seconds=-5)),
        (12, 2, at(seconds=10)),
        (13, 2, at()),
    ]
    verifications += [(14, 3, at(days=1)), (15, 4, at(days=1, **ONE_MICROSECOND))]
    events += [
        account_event(seq, "verify", token=f"n{n}", ts=ts)
        for seq, n, ts in verifications
    ]
    assert run(account_events=events * 2) == [
        (MONDAY, 4, 4, 3, 43_205),
        (TUESDAY, 1, 0, 0, None),
    ]


@example
def page_transitions(run):
    pages = [page(1, "Cart"), page(2, None), page(3, "home", ts=at()), page(4, "cart")]
    assert run(requests=[*pages, pages[0], page(5, "home", session=2)]) == [
        ("cart", "exit", 1, 1, 1),
        ("home", "cart", 1, 1, 0.25),
        ("home", "exit", 1, 1, 0.25),
        ("home", "home", 2, 1, 0.5),
        ("start", "home", 2, 2, 1),
    ]


@example
def product_conversion(run):
    requests = [
        page(1, "product", id="1.0"),
        cart_post_request(2, product_id="1", quantity="1"),
    ]
    requests += [
        page(3, "product", id="1"),
        cart_post_request(4, 2, product_id="01", quantity="2"),
    ]
    requests += [
        page(5, "product", 2, id="1"),
        cart_post_request(6, 2, product_id="1", quantity="0.9"),
    ]
    assert run(products=[product(1), product(2)], requests=requests * 2) == [
        (1, 3, 2, 2, 1, 0.5),
        (2, 0, 0, 0, 0, None),
    ]


@example
def visitor_retention(run):
    visits = [
        (1, at(days=2)),
        (1, at()),
        (2, at(days=1, microseconds=-1)),
        (3, at(days=1)),
    ]
    assert run(
        requests=[page(seq, None, *visit) for seq, visit in enumerate(visits)]
    ) == [
        (MONDAY, 0, 2, 2, 1),
        (MONDAY, 2, 1, 2, 0.5),
        (TUESDAY, 0, 1, 1, 1),
    ]


@example
def log_delivery_report(run):
    timestamps = [
        at(days=1),
        at(days=1, minutes=-10),
        at(days=1, minutes=-10, microseconds=-1),
    ]
    requests = [request(seq, ts=ts) for seq, ts in enumerate(timestamps)]
    events = [
        cart_event(9, "add"),
        cart_event(9, "add"),
        cart_event(9, "set", sub_seq=1),
    ]
    assert run(requests=[*requests, requests[2]], cart_events=events) == [
        ("cart_events", MONDAY, 3, 2, 0, 0),
        ("requests", MONDAY, 3, 2, 1, 600_000_001),
        ("requests", TUESDAY, 1, 1, 0, 0),
    ]


@example
def stock_allocation(run):
    events = make_cart_events(1, 10, ("add", 1, 3), ("checkout",))
    events += make_cart_events(
        2, 20, ("add", 1, 4), ("add", 2, 1), ("checkout",), ("clear",), ("checkout",)
    )
    events += make_cart_events(1, 30, ("checkout",), ("add", 1, 9))
    assert run(
        products=[product(1, quantity=5), product(2, quantity=-1)], cart_events=events
    ) == [
        (1, 1, 30, 3, 1, 2),
        (2, 1, 22, 4, 4, 0),
        (2, 2, 22, 1, 0, 1),
    ]


@example
def weekly_best_sellers(run):
    sunday = at(days=7, microseconds=-1)
    events = make_cart_events(
        1, 0, *(("add", id, 1) for id in range(1, 12)), ("checkout",), ts=sunday
    )
    actions = ("add", 11, 1), ("checkout",), ("add", 12, 2), ("checkout",)
    events += make_cart_events(2, 20, *actions, ts=at(days=7))
    assert run(products=[product(id) for id in range(1, 13)], cart_events=events) == [
        *((MONDAY, id, id, 1, 10, None) for id in range(1, 11)),
        (NEXT_MONDAY, 1, 11, 2, 20, 11),
        (NEXT_MONDAY, 2, 12, 2, 20, None),
    ]


@example
def daily_funnel(run):
    requests = [
        page(1, "product"),
        cart_post_request(2, product_id="x"),
        cart_post_request(3, placeorder=""),
    ]
    requests += [
        page(4, "placeorder"),
        cart_post_request(5, 2, product_id="1"),
        page(6, "product", 2),
    ]
    requests += [
        page(7, "product", 3),
        cart_post_request(8, 3, product_id="1", placeorder=""),
    ]
    requests += [
        page(9, "placeorder", 3),
        page(10, "home", 4),
        page(11, "product", 4, at(days=1)),
    ]
    assert run(requests=requests) == [
        (MONDAY, 4, 3, 2, 1, 1, 0.25),
        (TUESDAY, 1, 1, 0, 0, 0, 0),
    ]


@example
def suspicious_sessions(run):
    def make_burst(session: int, first_ts) -> list[dict]:
        timestamps = [first_ts] + [at(seconds=60)] * 29
        return [
            page(100 * session + n, "home", session, ts)
            for n, ts in enumerate(timestamps)
        ]

    probes = [
        page(1, "home", 3, at(), ref="../x"),
        cart_post_request(2, 4, note="../x"),
    ]
    assert run(
        requests=(make_burst(1, at(**ONE_MICROSECOND)) + make_burst(2, at()) + probes)
        * 2
    ) == [
        (1, 30, 0, 30, at(**ONE_MICROSECOND), at(seconds=60)),
        (3, 1, 1, 1, at(), at()),
    ]


@example
def shop_visits(run):
    last_ts = at(minutes=60, **ONE_MICROSECOND)
    requests = [
        page(2, "cart", ts=at()),
        page(1, "product", ts=at()),
        page(0, "x", ts=at(minutes=30)),
    ]
    assert run(requests=[*requests, requests[1], page(3, "products", ts=last_ts)]) == [
        (1, 1, at(), at(minutes=30), 3, 1, "product", "home"),
        (1, 2, last_ts, last_ts, 1, 0, "products", "products"),
    ]


@example
def signin_failure_bursts(run):
    events = [signin(seq, "wrong", session_id=seq, ts=at()) for seq in range(5)]
    events += [signin(5, "d1", ts=at()), signin(6, "d1", ts=at(minutes=10))]
    events += [signin(7, "wrong", ts=at(minutes=10, **ONE_MICROSECOND))]
    result = run(users=[ANN_USER], account_events=events * 2)
    assert result == [(6, 1, at(minutes=10), "ann@x.test", 5, True)]


@example
def token_reuse_audit(run):
    def make_reset_event(seq: int, session: int, **fields) -> dict:
        return (
            account_event(seq, "reset", session_id=session, token="t1", password="d2")
            | fields
        )

    events = [
        make_reset_event(1, 2, cpassword="other"),
        account_event(2, "verify", token="t1"),
    ]
    events += [
        make_reset_event(3, 2),
        make_reset_event(4, 1),
        make_reset_event(5, 1, token="t9"),
        make_reset_event(6, 1, token="t9"),
    ]
    assert run(users=[ANN_USER, ANN_USER | {"id": 8}], account_events=events * 2) == [
        (3, 2, 7, 1, 0, 2, True),
        (4, 1, 7, 2, 1, 2, False),
    ]


@example
def reconcile_order_confirmations(run):
    requests = [
        cart_post_request(1, placeorder=""),
        page(2, "placeorder"),
        cart_post_request(3, product_id="1", quantity="2"),
    ]
    requests += [
        cart_post_request(4, placeorder=""),
        cart_post_request(5, placeorder=""),
        page(6, "home"),
    ]
    requests += [page(7, "placeorder"), page(8, "placeorder")]
    assert run(products=[product(1)], requests=requests * 2) == [
        (2, 1, at(seconds=2), "no_order", None, None),
        (4, 1, at(seconds=4), "unconfirmed", None, 20),
        (5, 1, at(seconds=5), "confirmed", 7, 20),
        (8, 1, at(seconds=8), "shown_again", None, None),
    ]


@example
def customer_value(run):
    users = [{"id": n, "token": f"t{n}"} for n in (1, 2, 3)]
    logins = [
        account_event(n, "verify", session_id=n, token=f"t{n}") for n in (1, 2, 3)
    ]
    events = [
        e
        for n in (1, 2, 3, 4)
        for e in make_cart_events(n, 10 * n, ("add", 1, n), ("checkout",))
    ]
    requests = [
        cart_post_request(50, product_id="1", quantity="1"),
        cart_post_request(51, placeorder=""),
    ]
    tables = {
        "users": users,
        "account_events": logins,
        "cart_events": events,
        "requests": requests,
    }
    assert run(products=[product(1)], **tables) == [
        (1, 1, 1, 1, at(seconds=11), at(seconds=51), 20, 4, 4, 1),
        (2, 0, 1, 1, at(seconds=21), at(seconds=21), 20, 1, 1, 1),
        (3, 0, 1, 1, at(seconds=31), at(seconds=31), 30, 2, 1, 4),
    ]


KIOSK_LOG = [
    *make_cart_events(
        1, 1, ("set", 2, 9), ("checkout",), ("add", 2, 1), ("add", 1, 2), ("set", 1, 0)
    ),
    *make_cart_events(1, 6, ("checkout",), ("add", 9, 1), ("set", 1, 5), ("wish",)),
    *make_cart_events(2, 10, ("add", 1, 1), ("clear",)),
]


@example
def stream_carts(run):
    assert run(
        products=[product(1), product(2, None)], cart_events=KIOSK_LOG[::-1] * 2
    ) == [
        (1, [1, 2], [5, 1], 50, 9),
        (2, [], [], 0, 11),
    ]


@example
def stream_orders(run):
    assert run(
        products=[product(1), product(2, None)], cart_events=KIOSK_LOG[::-1] * 2
    ) == [
        (2, 0, 1, at(seconds=2), 0, 0, "empty_cart"),
        (6, 0, 1, at(seconds=6), 2, 20, "placed"),
    ]


@example
def stream_cart_requests(run):
    adds = [("9", "0"), ("1", "0.9"), ("1", "1")]
    requests = [
        cart_post_request(n, ts=at(), product_id=id, quantity=quantity)
        for n, (id, quantity) in enumerate(adds)
    ]
    requests.append(page(3, "cart", ts=at(), remove="9"))
    assert run(products=[product(1)], requests=requests * 2) == [
        (0, 0, 1, at(), "add", 9, 0, "unknown_product"),
        (1, 0, 1, at(), "add", 1, 0, "bad_quantity"),
        (2, 0, 1, at(), "add", 1, 1, "ok"),
        (3, 0, 1, at(), "remove", 9, None, "ok"),
    ]


@example
def stream_carts_from_requests(run):
    adds = [(1, "1"), (2, "1"), (3, "1"), (4, "2"), (5, "9")]
    requests = [
        cart_post_request(seq, product_id=id, quantity=str(seq)) for seq, id in adds
    ]
    tables = {"requests": requests * 2, "account_events": [account_event(2, "logout")]}
    assert run(products=[product(1), product(2, None)], **tables) == [
        (1, 1, 3, "Product 1", 10, 30, 2, 30),
        (1, 2, 4, "Product 2", None, 0, 2, 30),
    ]
    assert run.published("refused_adds", "seq", "reason") == [(5, "unknown_product")]


@example
def stream_session_access(run):
    events = [signin(1, "d1"), signin(2, "wrong"), signin(3, "d1", session_id=2)]
    events += [account_event(4, "verify", session_id=2, token="t9")]
    events += [
        account_event(5, "verify", session_id=3, token="t1"),
        signin(6, "", session_id=4),
    ]
    assert run(
        users=[ANN_USER, ANN_USER | {"id": 3, "status": "0"}],
        account_events=events[::-1],
    ) == [
        (1, 7, 1, 2),
        (2, None, 4, 4),
        (3, 3, 5, 5),
        (4, None, None, 6),
    ]


@example
def stream_user_updates(run):
    form = {
        "full_name": "Bo",
        "password": "d3",
        "photo_name": "a",
        "photo_type": "IMAGE/png",
    }
    events = [
        account_event(1, "verify", token="t1"),
        account_event(2, "profile", user_id=7, **form),
        account_event(3, "reset", token="t1", password="d2"),
        account_event(4, "profile", user_id=8, **form),
        account_event(5, "profile", user_id=7, photo_size=5_242_881, **form),
        account_event(6, "profile", user_id=1, **form),
        account_event(7, "verify", token="T1"),
    ]
    users = [ANN_USER, ANN_USER | {"id": 8, "status": "0"}, {"id": 9}]
    assert run(users=users, account_events=events * 2) == [
        (7, "1", "Bo", "d2", 3),
        (8, "1", "Bo", "d3", 4),
        (9, None, None, None, None),
    ]
    expected_reasons = [(5, "photo_too_big"), (6, "unknown_user"), (7, "unknown_token")]
    assert run.published("quarantine", "seq", "reason") == expected_reasons


@example
def stream_signin_alerts(run):
    emails = ["ann@x.test", "ANN@x.test", "bo@x.test", "", None]
    events = [
        signin(n, "wrong", email, ts=at(minutes=10)) for n, email in enumerate(emails)
    ]
    events += [signin(5, "d1", ts=at(minutes=20, microseconds=-1))]
    events += [signin(seq, "wrong", ts=at(minutes=20)) for seq in range(6, 10)]
    assert run(users=[ANN_USER], account_events=events * 2) == [
        (1, at(minutes=10), 5, 2, 1)
    ]


@example
def stream_catalog_feeds(run):
    assert run(catalog_feeds=[*PRICE_FEEDS, feed(6, '{"products": [')]) == [
        (1, None, 5, None, 4, at(hours=4), at(hours=1), 6)
    ]
    expected_reasons = [(3, 2, "negative_price"), (6, None, "malformed_json")]
    assert (
        run.published("quarantine", "feed_id", "entry_no", "reason") == expected_reasons
    )


@example
def stream_trending_products(run):
    events = make_cart_events(
        1, 1, *(("add", id, 3) for id in (1, 2, 3)), ("add", 4, 9), ts=at()
    )
    events += make_cart_events(2, 10, ("add", 5, 1), ts=at()) + make_cart_events(
        3, 20, ("add", 5, 1), ts=at(hours=6)
    )
    ranked = run(products=[product(id) for id in range(1, 6)], cart_events=events * 2)
    assert [row[1:] for row in ranked if row[0] == at(hours=-18)] == [
        (1, 4, 1, 9),
        *((id + 1, id, 1, 3) for id in (1, 2, 3)),
    ]
    assert [row[2] for row in ranked if row[0] == at()] == [5, 4, 1, 2]
    assert ranked[16:] == [(at(hours=6), 1, 5, 1, 1)]


@example
def stream_view_to_add(run):
    requests = [page(seq, "product", ts=at(), id="7") for seq in (8, 9)]
    adds = [
        ("7", at()),
        ("7", at(minutes=30)),
        ("7", at(minutes=30, **ONE_MICROSECOND)),
        ("07", at()),
    ]
    requests += [
        cart_post_request(seq, ts=ts, product_id=id)
        for seq, (id, ts) in enumerate(adds)
    ]
    assert run(requests=requests * 2) == [
        (0, 1, "7", 9, 0),
        (1, 1, "7", 9, 1_800_000_000),
        (2, 1, "7", None, None),
        (3, 1, "07", None, None),
    ]


class Run:
    """Run a job on the given input tables and return its output rows in sorted order."""

    def __init__(self, spark, shop, name: str):
        self._spark = spark
        self._shop = shop
        self._name = name

    def __call__(self, **tables: list[dict]) -> list[tuple]:
        source = self._shop(**tables)
        self._target = f"{source}-target"
        target_args = [self._target] if self._name.startswith("stream_") else []
        result_df = JOBS[self._name](self._spark, source, *target_args)
        return values(result_df, *result_df.columns)

    def published(self, table: str, *columns: str) -> list[tuple]:
        return values(open_snapshot(self._spark, self._target).read(table), *columns)


def work_through(spark, shop, name: str) -> None:
    EXAMPLES[name](Run(spark, shop, name))


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, shop, side_by_side, name):
    side_by_side(partial(work_through, spark, shop), name)
