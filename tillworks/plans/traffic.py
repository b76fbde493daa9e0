"""Jobs for web traffic analytics and log data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import traffic
from tillworks.sources.schemas import LOG_KEYS
from tillworks.sources.tables import Source, read_table, read_tables


def shop_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize requests into visits, with their length, entry page and exit page."""
    return traffic.sessionize_visits(read_table(spark, source, "requests"))


def daily_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily sessions at each funnel stage: visit, product view, add-to-cart and order."""
    return traffic.compute_daily_funnel(read_table(spark, source, "requests"))


def page_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count page-to-page transitions, including entries and exits."""
    return traffic.count_page_transitions(read_table(spark, source, "requests"))


def product_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the view-to-cart conversion rate for each product."""
    return traffic.compute_product_conversion(
        *read_tables(spark, source, "requests", "products")
    )


def product_browse_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score products by PageRank on the browsing graph, as an alternative listing order."""
    return traffic.compute_product_page_rank(
        *read_tables(spark, source, "requests", "products")
    )


def visitor_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention rates for each daily cohort of new sessions."""
    return traffic.compute_visitor_retention(read_table(spark, source, "requests"))


def suspicious_sessions(
    spark: SparkSession, source: Source, *, flood_rate: int = traffic.FLOOD_THRESHOLD
) -> DataFrame:
    """Find sessions that send request floods, path traversal probes or injection probes."""
    return traffic.find_suspicious_sessions(
        read_table(spark, source, "requests"), flood_rate
    )


def log_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate and late-arriving rows per log and day, to tune streaming watermarks."""
    return traffic.build_delivery_report(
        {name: read_table(spark, source, name) for name in LOG_KEYS}
    )
