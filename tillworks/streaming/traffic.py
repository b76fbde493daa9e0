"""Streaming jobs for page traffic, trending products, visits and view-to-add attribution.

State for exact distinct session counts is stored as one row per session and time bucket rather
than one set per bucket, which avoids data skew on popular pages and products.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.requests import is_page_request, routed_page
from tillworks.functions.times import DAY, shift_timestamp, time_bucket_start
from tillworks.operators.carts import filter_positive_adds
from tillworks.operators.catalog import filter_listed_products
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.replay import EVENT_ORDER
from tillworks.operators.spells import aggregate_time_buckets, merge_activity_windows
from tillworks.operators.traffic import (
    ATTRIBUTION_WINDOW,
    VISIT_TIMEOUT,
    extract_product_interactions,
    attribute_adds_to_views,
)
from tillworks.sources.snapshots import SnapshotWriter
from tillworks.sources.tables import read_table
from tillworks.streaming.live_tables import (
    LiveTable,
    get_days_from_earliest,
    get_epoch_days,
    get_time_bounds,
)
from tillworks.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_stream,
    run_stream,
)

PAGE_TRAFFIC = LiveTable("page_traffic", ["hour_start", "page"], dated_by="hour_start")
TRENDING = LiveTable("trending", ["window_start", "place"])
VISITS = LiveTable(
    "visits", ["session_id", "ended_at"], "ended_at", sorted_by="session_id"
)
MATCHED_ADDS = LiveTable("matched_adds", ["seq"])

_SESSION_HOURS = LiveTable(
    "session_hours", dated_by="hour_start", sorted_by="session_id"
)
_SESSION_ADDS = LiveTable("session_adds", dated_by="step_start", sorted_by="step_start")
_TOUCHES = LiveTable("touches", dated_by="ts", sorted_by="session_id")

TREND_WINDOW = DAY
TREND_STEP = timedelta(hours=6)


def stream_page_traffic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain hourly request and distinct session counts per page."""
    requests_df = read_stream(spark, source, "requests", options)
    page_requests_df = requests_df.select(
        "seq", "ts", "session_id", routed_page().alias("page")
    )
    hour_start = time_bucket_start("ts", timedelta(hours=1)).alias("hour_start")

    def process_batch(batch_df: DataFrame, snapshot: SnapshotWriter) -> None:
        hits_df = batch_df.select(hour_start, "page", "session_id")
        new_sessions_df = _SESSION_HOURS.add_unseen(
            snapshot, hits_df, "page", "session_id"
        )
        days = get_epoch_days(hits_df, "hour_start")
        partial_counts_df = union_by_name(
            hits_df.withColumn("request_count", F.lit(1)),
            new_sessions_df.withColumn("sessions", F.lit(1)),
            PAGE_TRAFFIC.matching(
                snapshot, hits_df.select(*PAGE_TRAFFIC.key), days=days
            ),
        )
        sum_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("request_count", "sessions")
        )
        PAGE_TRAFFIC.add(
            snapshot, partial_counts_df.groupBy(*PAGE_TRAFFIC.key).agg(*sum_exprs)
        )

    return PAGE_TRAFFIC.read(
        run_stream(page_requests_df, process_batch, target, options, once_per=["seq"])
    )


def stream_trending_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    places: int = 4,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the top products by distinct sessions that added them, per sliding window.

    Windows are one day long and slide every six hours. State is stored per six-hour bucket
    rather than per window, which reduces it to a quarter of the size.
    """
    products_df = read_table(spark, source, "products")
    adds_df = filter_positive_adds(read_stream(spark, source, "cart_events", options))
    step_start = time_bucket_start("ts", TREND_STEP).alias("step_start")
    window_starts = [
        shift_timestamp("step_start", -n * TREND_STEP)
        for n in range(TREND_WINDOW // TREND_STEP)
    ]
    window_start = F.explode(F.array(*window_starts)).alias("window_start")

    def process_batch(batch_df: DataFrame, snapshot: SnapshotWriter) -> None:
        grouped_adds = filter_listed_products(batch_df, products_df).groupBy(
            step_start, "product_id", "session_id"
        )
        _SESSION_ADDS.add(snapshot, grouped_adds.agg(F.sum("quantity").alias("units")))
        affected_steps_df = batch_df.select(step_start).distinct()
        days = get_epoch_days(
            affected_steps_df, "step_start", margin=TREND_WINDOW - TREND_STEP
        )
        windowed_adds_df = _SESSION_ADDS.read(snapshot, days=days).select(
            "*", window_start
        )
        counts_df = (
            lookup_join(
                windowed_adds_df,
                affected_steps_df.select(window_start).distinct(),
                "window_start",
                "semi",
            )
            .groupBy("window_start", "product_id")
            .agg(
                F.count_distinct("session_id").alias("sessions"),
                F.sum("units").alias("units"),
            )
        )
        order_by = [F.desc("sessions"), F.desc("units"), "product_id"]
        top_products_df = top_n_per_group(counts_df, ["window_start"], order_by, places)
        TRENDING.add(
            snapshot,
            top_products_df.select(*TRENDING.key, "product_id", "sessions", "units"),
        )

    return TRENDING.read(
        run_stream(adds_df, process_batch, target, options, once_per=EVENT_ORDER)
    )


def stream_visits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sessionize requests into ``visits``, including open ones. A late request can merge two visits."""
    requests_df = read_stream(spark, source, "requests", options).select(
        "seq",
        "ts",
        "session_id",
        is_page_request("cart").alias("on_cart"),
        is_page_request("placeorder").alias("confirmed"),
    )
    any_confirmed = F.bool_or("confirmed").alias("confirmed")

    def process_batch(batch_df: DataFrame, snapshot: SnapshotWriter) -> None:
        count_exprs = F.count("*").alias("request_count"), F.count_if("on_cart").alias(
            "cart_requests"
        )
        buckets_df = aggregate_time_buckets(
            batch_df, VISIT_TIMEOUT, *count_exprs, any_confirmed
        )
        lower_bound, _ = get_time_bounds(batch_df, "ts", margin=VISIT_TIMEOUT)
        session_ids_df = batch_df.select("session_id")
        days = get_days_from_earliest(
            get_epoch_days(batch_df, "ts", margin=VISIT_TIMEOUT)
        )
        candidate_visits_df = VISITS.matching(
            snapshot, session_ids_df, F.col("ended_at") >= lower_bound, days
        )
        sum_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("request_count", "cart_requests")
        )
        merged_df = merge_activity_windows(
            union_by_name(buckets_df, candidate_visits_df),
            VISIT_TIMEOUT,
            *sum_exprs,
            any_confirmed,
        )
        VISITS.replace(snapshot, candidate_visits_df, merged_df.drop("spell_no"))

    return VISITS.read(
        run_stream(requests_df, process_batch, target, options, once_per=["seq"])
    )


def stream_view_to_add(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Attribute each cart add to its preceding product view, updating it if a closer view arrives late."""
    interactions_df = extract_product_interactions(
        read_stream(spark, source, "requests", options)
    )

    def process_batch(batch_df: DataFrame, snapshot: SnapshotWriter) -> None:
        lower_bound, upper_bound = get_time_bounds(
            batch_df, "ts", margin=ATTRIBUTION_WINDOW
        )
        join_keys_df = batch_df.select("session_id", "raw_product_id")
        days = get_epoch_days(batch_df, "ts", margin=ATTRIBUTION_WINDOW)
        days = range(min(days, default=0), max(days, default=0) + 1)
        history_df = _TOUCHES.matching(
            snapshot, join_keys_df, F.col("ts").between(lower_bound, upper_bound), days
        )
        # Skip adds that predate this batch: their attribution cannot change, and their views may
        # fall outside the loaded time range.
        should_reprocess = F.col("is_view") | (
            F.col("ts") >= shift_timestamp(lower_bound, ATTRIBUTION_WINDOW)
        )
        MATCHED_ADDS.add(
            snapshot,
            attribute_adds_to_views(
                union_by_name(batch_df, history_df).where(should_reprocess)
            ),
        )
        _TOUCHES.add(snapshot, batch_df)

    return MATCHED_ADDS.read(
        run_stream(interactions_df, process_batch, target, options, once_per=["seq"])
    )
