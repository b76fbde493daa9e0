"""Jobs that compute approximate results from sketches, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.text import email_key, is_blank
from tillworks.operators import sketches
from tillworks.operators.carts import compute_cart_subtotals, add_shipping_choice
from tillworks.operators.forms import is_op
from tillworks.sources.snapshots import publishing
from tillworks.sources.tables import Source, read_table, read_tables


def approx_visitor_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct sessions per page by day, week and overall, from stored daily sketches.

    Later runs merge into the target's ``visitor_sketches``, so they need only the new requests.
    """
    requests = read_table(spark, source, "requests")
    with publishing(spark, target) as snapshot:
        existing = (
            snapshot.read("visitor_sketches")
            if "visitor_sketches" in snapshot
            else None
        )
        daily_sketches = snapshot.write(
            "visitor_sketches",
            sketches.build_daily_visitor_sketches(requests, existing),
        )
    return sketches.estimate_visitor_counts(daily_sketches)


def approx_cart_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate cart value quantiles by shipping choice, to evaluate the flat shipping fee."""
    subtotals = compute_cart_subtotals(
        *read_tables(spark, source, "saved_carts", "products")
    )
    shipping_choices = read_table(spark, source, "shipping_choices")
    return sketches.estimate_subtotal_quantiles(
        add_shipping_choice(subtotals, shipping_choices)
    )


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the sessions and product IDs that dominate raw traffic, for rate limits and caching."""
    return sketches.find_hot_keys(read_table(spark, source, "requests"))


def approx_taken_emails(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Pre-screen sign-ups against a published Bloom filter of registered emails.

    The filter stores no email addresses.
    """
    events, users = read_tables(spark, source, "account_events", "users")
    email_filter = sketches.EmailFilter.of(users)
    with publishing(spark, target) as snapshot:
        snapshot.write("email_filter", email_filter.words)
        snapshot.marks["word_count"] = email_filter.word_count
    stored_filter = sketches.EmailFilter(
        snapshot.read("email_filter"), snapshot.marks["word_count"]
    )
    signups = events.where(is_op("signup") & ~is_blank("email"))
    return stored_filter.test(
        signups.select("seq", email_key().alias("email_key")).distinct()
    )
