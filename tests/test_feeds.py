"""Tests for parsing feeds and upserting them into the catalog. All malformed files are synthetic."""

import json
from decimal import Decimal

from tests.support import feed, make_df, product, collect_records, values
from tillworks.operators import feeds
from tillworks.plans.feeds import import_catalog_feeds, merge_feeds_into_catalog
from tillworks.sources.snapshots import open_snapshot


def parse_field_literals(spark, field_name: str, literals) -> dict:
    """Map each JSON literal to its parsed value when used as the given field of a feed entry."""
    body = '{"products": [%s]}' % ", ".join(
        f'{{"{field_name}": {literal}}}' for literal in literals
    )
    entries_df = feeds.feed_entries(make_df(spark, "catalog_feeds", [feed(1, body)]))
    return dict(
        zip(literals, values(entries_df, field_name, by="entry_no"), strict=True)
    )


def test_id_accepts_quoted_and_unquoted_integers(spark):
    expected = {"7": 7, '"7"': 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["7.0", "7e0", '"7.0"', '"x"', '""', str(2**63), "true", "[7]", "null"]
    )
    assert parse_field_literals(spark, "id", expected) == expected


def test_price_is_parsed_as_decimal_rounded_to_cents(spark):
    prices = {
        "12": "12",
        '"12.5"': "12.5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049999": "1",
    }
    prices |= {"1.25e1": "12.5", '"1E2"': "100", "9999999999.994": "9999999999.99"}
    prices |= {"1.00499999999999999999e0": "1", "1.004" + "9" * 50: "1"}
    expected = {literal: Decimal(price) for literal, price in prices.items()}
    expected |= dict.fromkeys(
        ["9999999999.995", "1e400", '"ask"', '"NaN"', "true", "{}", "null"]
    )
    assert parse_field_literals(spark, "price", expected) == expected


def test_title_accepts_only_strings_and_unescapes_them(spark):
    expected = {r'" aé\n\"b\" "': ' aé\n"b" ', '""': "", '"null"': "null"}
    expected |= {r'"|a\": 1, \\"': '|a": 1, \\', '"$1"': "$1"}
    expected |= dict.fromkeys(["5", "true", '["a"]', '{"a": 1, "a": 2}', "null"])
    assert parse_field_literals(spark, "title", expected) == expected


def test_malformed_files_are_rejected_with_a_reason(spark):
    valid_body = '{"note": {"products": 1}, "products": [{"id": 1, "tags": [[]]}]}'
    expected_reasons = {
        None: "empty_file",
        "": "empty_file",
        valid_body[:-1]: "malformed_json",
        valid_body + " and more": "malformed_json",
        valid_body + valid_body: "malformed_json",
        valid_body.replace('"', "'"): "malformed_json",
        "<h1>Gateway error</h1>": "malformed_json",
        f"[{valid_body}]": "no_product_list",
        '{"Products": [{"id": 1}]}': "no_product_list",
        '{"products": null}': "no_product_list",
        '{"products": {"id": 1}}': "no_product_list",
        '{"products": [1, 2]}': "no_product_list",
    }
    bodies = [*expected_reasons, '{"products": []}', f"\n{valid_body}\n"]
    parsed_df = feeds.parse_feeds(
        make_df(
            spark,
            "catalog_feeds",
            [feed(*feed_args) for feed_args in enumerate(bodies)],
        )
    )
    assert values(feeds.broken_files(parsed_df), "reason", by="feed_id") == list(
        expected_reasons.values()
    )
    assert values(feeds.get_parsed_entries(parsed_df), "feed_id", "id") == [
        (len(bodies) - 1, 1)
    ]


def test_directory_import_is_idempotent(spark, tmp_path, target):
    feed_dir = tmp_path / "feed files"
    feed_dir.mkdir()
    (feed_dir / "one_line.json").write_text(
        json.dumps({"products": [{"id": 1}, {"id": 1}]})
    )
    (feed_dir / "many_lines.json").write_text(
        json.dumps({"products": [{"id": 2}]}, indent=2)
    )
    (feed_dir / "cut.json").write_text('{"products": [{"id": 3}')
    (feed_dir / "empty.json").touch()
    first_run_df = import_catalog_feeds(spark, str(feed_dir), target, json_files=True)
    import_catalog_feeds(spark, str(feed_dir), target, json_files=True)

    snapshot = open_snapshot(spark, target)
    assert values(first_run_df, "id", "entry_no") == [(1, 1), (1, 2), (2, 1)]
    key_columns = ("feed_id", "entry_no")
    assert values(snapshot.read("feed_entries"), *key_columns) == values(
        first_run_df, *key_columns
    )
    rejected_files = values(snapshot.read("broken_files"), "file_name", "reason")
    assert [(name.rpartition("/")[2], reason) for name, reason in rejected_files] == [
        ("cut.json", "malformed_json"),
        ("empty.json", "empty_file"),
    ]


def test_catalog_upsert_is_idempotent(spark, shop, target):
    entries = [
        {"id": 1, "title": "Old", "price": 1},
        {"id": 1, "title": "", "price": 2},
        {"id": 1, "title": "Refused", "price": -1},
        {"id": 3, "title": "New", "price": 3},
        {"price": 4},
    ]
    source = shop(
        products=[product(1, description="Kept"), product(2)],
        catalog_feeds=[feed(1, json.dumps({"products": entries}))],
    )
    merged_df = merge_feeds_into_catalog(spark, source, target)
    assert values(merged_df, "id", "name", "price", "action") == [
        (1, "Product 1", 2, "updated"),
        (2, "Product 2", 10, "kept"),
        (3, "New", 3, "inserted"),
    ]
    first_snapshot = open_snapshot(spark, target)
    assert values(first_snapshot.read("products"), "description", by="id") == [
        "Kept",
        None,
        None,
    ]
    assert values(first_snapshot.read("rejected_entries"), "reason") == [
        "missing_id",
        "negative_price",
    ]

    merge_feeds_into_catalog(
        spark, source, target, products=first_snapshot.path("products")
    )
    rerun_df = open_snapshot(spark, target).read("products")
    assert collect_records(rerun_df.orderBy("id")) == collect_records(
        first_snapshot.read("products").orderBy("id")
    )
