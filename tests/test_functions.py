"""Tests for number, money, text and time column functions, using exact Python arithmetic as a reference."""

import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_records
from tillworks.functions.money import average_amount, price_label
from tillworks.functions.numbers import (
    canonical_integer,
    truncated_number,
    whole_number,
)
from tillworks.functions.text import escape_html, unescape_html
from tillworks.functions.times import utc_day, to_utc_ntz, week_start


def evaluate(spark, inputs: dict[str, list], *columns) -> list[tuple]:
    aliased_columns = (column.alias(f"c{n}") for n, column in enumerate(columns))
    return [
        tuple(row.values())
        for row in collect_records(
            spark.createDataFrame(pa.table(inputs)).select(*aliased_columns)
        )
    ]


def parse_numbers(spark, texts: list[str | None]) -> dict:
    columns = (
        parser(F.col("text"))
        for parser in (truncated_number, whole_number, canonical_integer)
    )
    return dict(
        zip(texts, evaluate(spark, {"text": pa.array(texts, pa.string())}, *columns))
    )


def reference_parse_number(text: str) -> tuple:
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None, None, None
    value = Fraction(Decimal(text))
    if abs(value) >= 10**18:
        return None, None, None
    truncated = int(value)
    return (
        truncated,
        truncated if truncated == value else None,
        truncated if str(truncated) == text else None,
    )


def test_number_parsing_edge_cases(spark):
    expected = {
        "7": (7, 7, 7),
        "-7": (-7, -7, -7),
        "0": (0, 0, 0),
        "-0": (0, 0, None),
        " 07\t": (7, 7, None),
        "7\n": (7, 7, None),
        "+7.": (7, 7, None),
        "70E-1": (7, 7, None),
        "1e1": (10, 10, None),
        "2.7": (2, None, None),
        "-2.7": (-2, None, None),
        ".5": (0, None, None),
        "0." + "9" * 60: (0, None, None),
        "7." + "0" * 60 + "1": (7, None, None),
        "0" * 60 + "7": (7, 7, None),
        "9" * 18: (10**18 - 1,) * 3,
        "1e-400": (0, None, None),
        "0e" + "9" * 400: (0, 0, None),
    }
    non_numeric = [
        "2x",
        "1d",
        "NaN",
        "0x1F",
        "1,5",
        "",
        ".",
        "e1",
        "1e",
        "- 1",
        "٣",
        " 7",
        None,
    ]
    out_of_range = ["1e18", "1" + "0" * 18, "-1e30", "1e" + "9" * 400]
    expected |= dict.fromkeys(non_numeric + out_of_range, (None, None, None))
    assert parse_numbers(spark, list(expected)) == expected


NUMBER_LIKE_STRINGS = st.from_regex(
    r"[ \v]?[+-]?[0019]{0,20}\.?[0019]{0,22}([eE][+-]?[012]{0,2})?[ x]?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NUMBER_LIKE_STRINGS, min_size=30, max_size=60))
def test_number_parsing_matches_reference(spark, texts):
    assert parse_numbers(spark, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_average_amount_avoids_double_rounding(spark):
    cases = {
        ("0.05", 2): "0.03",
        ("-0.05", 2): "-0.03",
        ("10.00", 3): "3.33",
        ("49999.99", 10_000_000): "0.00",
        ("50000.00", 10_000_000): "0.01",
        ("0.00", 0): None,
    }
    inputs = {
        "total": [Decimal(total) for total, _ in cases],
        "n": [n for _, n in cases],
    }
    averages = evaluate(spark, inputs, average_amount(F.col("total"), F.col("n")))
    assert averages == [(mean and Decimal(mean),) for mean in cases.values()]


def test_price_labels(spark):
    prices = {"price": [Decimal("1234.5"), Decimal(0), None]}
    assert evaluate(spark, prices, price_label(F.col("price"))) == [
        ("$1234.50",),
        ("$0.00",),
        ("$",),
    ]


def test_html_escaping_round_trips(spark):
    texts = ["<a href='x'>\"&\"</a>", "&amp;lt;", ""]
    restored = evaluate(
        spark, {"text": texts}, unescape_html(escape_html(F.col("text")))
    )
    assert restored == [(text,) for text in texts]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    naive_timestamps = [
        datetime(2025, 3, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    inputs = {"ts": [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]}
    assert evaluate(
        spark, inputs, utc_day(), week_start(utc_day()), to_utc_ntz("ts")
    ) == [
        (date(2025, 3, 10), date(2025, 3, 10), naive_timestamps[0]),
        (date(1969, 12, 31), date(1969, 12, 29), naive_timestamps[1]),
    ]
