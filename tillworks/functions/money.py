"""Exact decimal arithmetic for monetary amounts. Rounding to cents is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(38,2)"


def to_amount(value: Column) -> Column:
    """Cast a value to ``AMOUNT_TYPE``, replacing null with 0."""
    return F.coalesce(value.cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def line_total(price_col: str = "price", quantity: str = "quantity") -> Column:
    """Return price times quantity, or 0 if either is null."""
    return to_amount(F.col(price_col) * F.col(quantity))


def total_amount(amounts: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return to_amount(F.sum(amounts))


def round_to_cents(value: Column) -> Column:
    """Round a number to two decimal places and cast it to ``AMOUNT_TYPE``."""
    return F.round(value, 2).cast(AMOUNT_TYPE)


def average_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, or null if ``count`` is 0.

    Decimal division rounds to six places, so rounding again to cents could turn 0.0049996 into
    0.01. Rounding based on the remainder avoids this double rounding.
    """
    cents = (F.abs(total) * 100).cast("decimal(38,0)")
    remainder = F.try_mod(cents, count)
    quotient = F.try_divide(cents - remainder, count) + (remainder * 2 >= count).cast(
        "int"
    )
    return (F.when(total < 0, -quotient).otherwise(quotient) * Decimal("0.01")).cast(
        AMOUNT_TYPE
    )


def price_label(price: Column) -> Column:
    """Format a price for display, e.g. '$12.50'. A null price is formatted as '$'."""
    return F.concat_ws("", F.lit("$"), price.cast(PRICE_TYPE).cast("string"))
