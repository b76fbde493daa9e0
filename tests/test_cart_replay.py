"""Tests for cart event replay against a sequential reference implementation."""

from collections import defaultdict

import pytest

from tests.crowded_shop import generate_shop_tables
from tests.support import (
    REFERENCE_SQL,
    account_event,
    assert_matches_sql,
    at,
    cart_event,
    make_df,
    product,
    request,
    values,
    write_part,
)
from tillworks.jobs import JOBS
from tillworks.operators import orders
from tillworks.operators.replay import (
    EVENT_ORDER,
    build_cart_history,
    merge_actions,
    replay_carts,
)
from tillworks.plans import cart_log
from tillworks.plans.orders import order_lines, order_mail_outbox, orders_from_requests
from tillworks.sources.snapshots import open_snapshot, list_published_versions

LINE_COLUMNS = ("session_id", "product_id", "quantity")
CART_PARAMS = {"page": "cart"}


def reference_replay(events, products, saved_lines=()):
    """Replay events sequentially and return the final cart lines and per-event cart metrics."""
    prices = {row["id"]: row["price"] or 0 for row in products}
    carts, history = defaultdict(dict), []
    for line in saved_lines:
        carts[line["session_id"]][line["product_id"]] = line["quantity"]
    for _, event in sorted(
        {(row["seq"], row["sub_seq"]): row for row in events}.items()
    ):
        cart = carts[event["session_id"]]
        previous_cart, op, product_id, quantity = (
            dict(cart),
            event["op"],
            event["product_id"],
            event["quantity"] or 0,
        )
        if op == "add" and product_id in prices and quantity > 0:
            cart[product_id] = cart.get(product_id, 0) + quantity
        elif op == "set" and product_id in cart and quantity > 0:
            cart[product_id] = quantity
        elif op == "remove":
            cart.pop(product_id, None)
        elif op == "clear":
            cart.clear()
        subtotal = sum(
            prices.get(product_id, 0) * units for product_id, units in cart.items()
        )
        history.append((len(cart), sum(cart.values()), subtotal, cart != previous_cart))
    return (
        sorted(
            (session_id, *line)
            for session_id, cart in carts.items()
            for line in cart.items()
        ),
        history,
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_replay_matches_sequential_reference(spark, sliced_or_not, seed):
    tables = generate_shop_tables(seed)
    table_names = ("cart_events", "products", "saved_carts")
    events_df, products_df, saved_df = (
        make_df(spark, name, tables[name]) for name in table_names
    )

    expected_lines, _ = reference_replay(*(tables[name] for name in table_names))
    assert (
        values(replay_carts(events_df, products_df, saved_df), *LINE_COLUMNS)
        == expected_lines
    )
    _, expected_history = reference_replay(tables["cart_events"], tables["products"])
    metric_cols = ("item_count", "units", "subtotal", "changed")
    assert (
        values(
            build_cart_history(events_df, products_df).rows(),
            *metric_cols,
            by=EVENT_ORDER,
        )
        == expected_history
    )


def test_single_session_requests_end_to_end(spark, shop, target):
    def make_add_request(seq, product_id, quantity, **query):
        return request(
            seq, CART_PARAMS | query, {"product_id": product_id, "quantity": quantity}
        )

    requests = [
        request(1, CART_PARAMS, {"placeorder": ""}),
        make_add_request(2, "1", "2.7"),
        make_add_request(3, "1.0", "3"),
        make_add_request(4, "1.5", "1"),
        make_add_request(5, "2", "0.9", remove="1"),
        request(6, CART_PARAMS, {"quantity-1": "0", "quantity-2": "4", "update": ""}),
        make_add_request(7, "2", "1e1"),
        request(8, CART_PARAMS | {"remove": "01"}, {"placeorder": ""}),
        request(
            9,
            CART_PARAMS | {"remove": "1"},
            {"quantity-1": "7", "quantity-2": "3", "update": ""},
        ),
        request(10, CART_PARAMS, {"quantity-2": "9", "placeorder": ""}),
    ]
    source = shop(products=[product(1, "10"), product(2, "20")], requests=requests)
    assert values(
        cart_log.carts_from_requests(spark, source, target), *LINE_COLUMNS, "subtotal"
    ) == [(1, 2, 3, 60)]
    orders_from_requests(spark, source, target)
    checkouts_df = orders_from_requests(spark, source, target)
    assert values(checkouts_df, "seq", "outcome", "units", "subtotal") == [
        (1, "empty_cart", 0, 0),
        (8, "placed", 15, 250),
        (10, "placed", 3, 60),
    ]
    snapshot = open_snapshot(spark, target)
    assert values(snapshot.read("orders"), "seq") == [8, 10]
    assert values(snapshot.read("refused_checkouts"), "seq") == [1]
    assert values(snapshot.read("refused_adds"), "seq", "reason") == [
        (4, "unknown_product"),
        (5, "bad_quantity"),
    ]


def test_logout_clears_cart_after_request_with_same_seq(spark, shop):
    requests = [request(1, CART_PARAMS, {"product_id": "1", "quantity": "1"})]
    requests += [request(seq, CART_PARAMS, {"placeorder": ""}) for seq in (2, 3)]
    source = shop(
        products=[product(1)],
        requests=requests,
        account_events=[account_event(2, "logout")],
    )
    assert values(orders_from_requests(spark, source), "outcome", by="seq") == [
        "placed",
        "empty_cart",
    ]


def test_incremental_merge_resumes_after_interruption(spark, shop, target, monkeypatch):
    tables = generate_shop_tables(4)
    early_events = [event for event in tables["cart_events"] if event["seq"] < 500]
    source = shop(**tables | {"cart_events": early_events})

    def fail_on_second_batch(*args):
        if list_published_versions(spark, target):
            raise InterruptedError
        return merge_actions(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cart_log.replay, "merge_actions", fail_on_second_batch)
        cart_log.merge_cart_log(spark, source, target, seqs_per_load=300)
    write_part(source, "cart_events", tables["cart_events"], part=1)
    cart_log.merge_cart_log(spark, source, target, seqs_per_load=300)
    cart_log.merge_cart_log(spark, source, target)

    expected_lines, _ = reference_replay(
        tables["cart_events"], tables["products"], tables["saved_carts"]
    )
    snapshot = open_snapshot(spark, target)
    assert values(snapshot.read("saved_carts"), *LINE_COLUMNS) == expected_lines
    assert snapshot.marks["last_seq"] == max(
        event["seq"] for event in tables["cart_events"]
    )
    assert len(list_published_versions(spark, target)) == 3


def test_late_events_below_watermark_are_applied_in_seq_order(spark, shop, target):
    source = shop(products=[product(1)], cart_events=[cart_event(10, "add", 1, 2)])
    cart_log.merge_cart_log(spark, source, target)
    cases = [(cart_event(5, "add", 1, 3), 5), (cart_event(7, "set", 1, 20), 22)]
    for part, (late_event, expected_quantity) in enumerate(cases, 1):
        write_part(
            source, "cart_events", [late_event, cart_event(10, "add", 1, 2)], part
        )
        assert values(cart_log.merge_cart_log(spark, source, target), "quantity") == [
            expected_quantity
        ]
    assert open_snapshot(spark, target).marks["last_seq"] == 10


@pytest.mark.parametrize(
    "name", ["order_lines", "orders_from_requests", "order_lines_from_requests"]
)
def test_out_of_order_incremental_loads_match_full_load(
    spark, shop, side_by_side, name
):
    def check_incremental_load(name: str) -> None:
        tables = generate_shop_tables(6)
        log_names = ("cart_events", "requests", "account_events")
        full_source = shop(**tables)
        for batch in (0, 1):
            source = shop(**tables | {log: tables[log][batch::2] for log in log_names})
            result_df = JOBS[name](spark, source, f"{full_source}-target")
        assert_matches_sql(result_df, full_source, REFERENCE_SQL[name], min_rows=1)

    side_by_side(check_incremental_load, name)


def test_late_logout_retracts_order_without_rewriting_other_partitions(
    spark, shop, target
):
    requests = [request(1, CART_PARAMS, {"product_id": "1", "quantity": "1"})]
    requests += [
        request(2 * n, CART_PARAMS, {"placeorder": ""}, ts=at(days=n)) for n in (1, 2)
    ]
    source = shop(products=[product(1)], requests=requests)
    job = JOBS["order_lines_from_requests"]
    assert values(job(spark, source, target), "seq") == [2, 4]
    write_part(source, "account_events", [account_event(3, "logout")], part=1)
    assert values(job(spark, source, target), "seq") == [2]
    assert open_snapshot(spark, target).folders("web_order_lines") == [
        "version=1/day=2025-03-04"
    ]


def test_removed_quantities_do_not_overflow_running_totals(spark):
    events = [
        cart_event(n, "remove" if n % 2 else "add", 1, 9 * 10**17) for n in range(41)
    ]
    history = build_cart_history(
        make_df(spark, "cart_events", events), make_df(spark, "products", [product(1)])
    )
    assert values(history.rows(), "units", "subtotal", by="seq")[-1] == (
        9 * 10**17,
        9 * 10**18,
    )


def test_repeated_order_requires_all_lines_to_match(spark):
    log = [
        ("add", 1, 1),
        ("checkout",),
        ("clear",),
        ("checkout",),
        ("add", 1, 1),
        ("checkout",),
    ]
    log += [
        ("set", 1, 2),
        ("set", 1, 1),
        ("checkout",),
        ("remove", 1),
        ("add", 2, 1),
        ("checkout",),
    ]
    events_df = make_df(
        spark, "cart_events", [cart_event(seq, *event) for seq, event in enumerate(log)]
    )
    repeats_df = orders.find_repeated_orders(
        events_df, make_df(spark, "products", [product(1), product(2)])
    )
    assert values(repeats_df, "seq", "previous_seq") == [(5, 1), (8, 5)]


def test_outbox_contains_only_logged_in_orders_and_is_idempotent(spark, shop, target):
    # Synthetic test credentials.
    credentials = {"email": "ann@x.test", "password": "d1"}
    source = shop(
        products=[product(1, "2.50")],
        users=[{"id": 7, "full_name": "Ann", "status": "1"} | credentials],
        account_events=[
            account_event(3, "signin", **credentials),
            account_event(5, "logout"),
        ],
        cart_events=[
            cart_event(1, "add", 1, 3),
            *(cart_event(n, "checkout") for n in (2, 4, 6)),
        ],
    )
    for _ in range(2):
        order_mail_outbox(spark, source, target)
    snapshot = open_snapshot(spark, target)
    ((recipient, body),) = values(snapshot.read("order_outbox"), "recipient", "body")
    assert recipient == "ann@x.test"
    assert (
        "order 4.0. Products: 1. Units: 3. Subtotal: $7.50.<br>3 x Product 1: $7.50"
        in body
    )
    assert values(snapshot.read("unaddressed_orders"), "seq") == [2, 6]


def test_line_left_in_cart_appears_in_every_later_order(spark, shop):
    events = [cart_event(0, "add", 1, 2)] + [
        cart_event(seq, "checkout") for seq in range(1, 2_502)
    ]
    lines_df = order_lines(spark, shop(products=[product(1)], cart_events=events))
    assert values(lines_df, "seq", "line_total") == [
        (seq, 20) for seq in range(1, 2_502)
    ]
