"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.crowded_shop import generate_shop_tables
from tests.support import at, cart_line, product, request, stored_rows, values
from tillworks.functions.requests import SHOP_PAGES
from tillworks.operators.sketches import PERCENTILES
from tillworks.plans import estimates
from tillworks.sources.snapshots import open_snapshot


@pytest.fixture(params=["supplied", "crowded"])
def source(request, data_dir, shop) -> str:
    return (
        str(data_dir / "sf0.1")
        if request.param == "supplied"
        else shop(**generate_shop_tables(6))
    )


def test_visitor_counts_are_within_error_bounds(spark, source):
    sessions = defaultdict(set)
    for row in stored_rows(source, "requests"):
        day = row["ts"].date()
        requested_page = (row["query"] or {}).get("page")
        for period in (
            ("day", str(day)),
            ("week", str(day - timedelta(day.weekday()))),
            ("all", "all"),
        ):
            for page in (
                requested_page if requested_page in SHOP_PAGES else "home",
                "ALL",
            ):
                sessions[(*period, page)].add(row["session_id"])
    actual = values(
        estimates.approx_visitor_counts(spark, source),
        "level",
        "period",
        "page",
        "sessions",
    )
    assert actual == [
        (*key, pytest.approx(len(sessions[key]), rel=0.05, abs=2))
        for key in sorted(sessions)
    ]


def test_incremental_loads_merge_into_visitor_sketches(spark, shop, target):
    first_batch = [request(1), request(2, session_id=2)]
    estimates.approx_visitor_counts(spark, shop(requests=first_batch), target)
    second_batch = [first_batch[0], request(3, session_id=3, ts=at(days=1))]
    counts_df = estimates.approx_visitor_counts(
        spark, shop(requests=second_batch), target
    )
    assert values(counts_df.where("page = 'ALL'"), "level", "period", "sessions") == [
        ("all", "all", 3),
        ("day", "2025-03-03", 2),
        ("day", "2025-03-04", 1),
        ("week", "2025-03-03", 3),
    ]


def test_cart_value_quantiles_are_within_rank_error_bounds(spark, source):
    prices = {row["id"]: row["price"] for row in stored_rows(source, "products")}
    shipping_sessions = {
        row["session_id"]
        for row in stored_rows(source, "shipping_choices")
        if row["ship"]
    }
    subtotals, groups = Counter(), defaultdict(list)
    for line in stored_rows(source, "saved_carts"):
        subtotals[line["session_id"]] += (prices.get(line["product_id"]) or 0) * line[
            "quantity"
        ]
    for session_id, subtotal in sorted(subtotals.items(), key=lambda item: item[1]):
        for group in ("ALL", "yes" if session_id in shipping_sessions else "no"):
            groups[group].append(subtotal)

    quantiles_df = estimates.approx_cart_value_quantiles(spark, source)
    actual = values(quantiles_df, *quantiles_df.columns)
    assert [row[:3] for row in actual] == [
        (g, p, len(groups[g])) for g in sorted(groups) for p in PERCENTILES
    ]
    for group, percentile, cart_count, estimate in actual:
        min_rank = bisect_left(groups[group], estimate) + 1
        max_rank = bisect_right(groups[group], estimate)
        tolerance = cart_count / 1000 + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= cart_count * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_preserve_cents_beyond_double_precision(spark, shop):
    expensive_product = product(1, "9999999999.99")
    source = shop(
        products=[expensive_product], saved_carts=[cart_line(1, 1, 2**33 + 1)]
    )
    actual = values(estimates.approx_cart_value_quantiles(spark, source), "subtotal")
    assert set(actual) == {expensive_product["price"] * (2**33 + 1)}


def test_hot_keys_are_within_error_bounds(spark, source):
    hits = {"session": Counter(), "product": Counter()}
    for row in stored_rows(source, "requests"):
        hits["session"][str(row["session_id"])] += 1
        query = row["query"] or {}
        if query.get("page") == "product" and query.get("id") is not None:
            hits["product"][query["id"]] += 1
    actual = values(estimates.approx_hot_keys(spark, source), "kind", "hot_key", "hits")
    for kind, exact_counts in hits.items():
        total = exact_counts.total()
        approx_counts = {
            key: estimate for row_kind, key, estimate in actual if row_kind == kind
        }
        assert {key for key, n in exact_counts.items() if n >= 0.01 * total} <= set(
            approx_counts
        )
        for key, estimate in approx_counts.items():
            assert exact_counts[key] >= 0.008 * total
            assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_taken_email_filter_is_within_error_and_size_bounds(spark, source, target):
    users = stored_rows(source, "users")
    taken_emails = {user["email"].lower() for user in users if user["email"]}
    signups = {
        (event["seq"], event["email"].lower())
        for event in stored_rows(source, "account_events")
        if event["op"] == "signup" and event["email"]
    }
    actual = values(
        estimates.approx_taken_emails(spark, source, target),
        "seq",
        "email_key",
        "maybe_taken",
    )
    assert [row[:2] for row in actual] == sorted(signups)
    assert all(maybe_taken for _, email, maybe_taken in actual if email in taken_emails)
    available_email_flags = {
        email: maybe_taken
        for _, email, maybe_taken in actual
        if email not in taken_emails
    }
    assert sum(available_email_flags.values()) <= 0.02 * len(available_email_flags) + 3

    filter_dir = Path(open_snapshot(spark, target).path("email_filter"))
    assert (
        sum(file.stat().st_size for file in filter_dir.iterdir())
        <= 4 * len(users) + 4096
    )
