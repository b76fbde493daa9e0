"""Detect abandoned and expired carts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import line_total
from tillworks.functions.times import DAY, shift_timestamp, time_bucket_index
from tillworks.operators.carts import cart_metric_aggs
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.replay import (
    derive_cart_actions,
    is_action,
    compute_final_lines,
    position,
    replay_carts,
    surviving_actions,
)
from tillworks.operators.spells import aggregate_time_buckets, merge_activity_windows


def find_abandoned_carts(
    events: DataFrame, products: DataFrame, idle_timeout: timedelta = DAY
) -> DataFrame:
    """Find non-empty carts with no checkout since their last add that are idle at the log's end."""
    max_event_ts = events.agg(F.max("ts")).scalar()
    last_add, last_checkout = (
        F.max(F.when(is_action(op), position())) for op in ("add", "checkout")
    )
    idle_sessions = (
        derive_cart_actions(events, products)
        .groupBy("session_id")
        .agg(
            F.max("ts").alias("last_seen"),
            F.coalesce(last_checkout > last_add, F.lit(False)).alias("ordered"),
        )
        .where(
            ~F.col("ordered")
            & (shift_timestamp("last_seen", idle_timeout) <= max_event_ts)
        )
    )
    lines = with_product(replay_carts(events, products), products, "price")
    line_total_desc = F.struct((-line_total()).alias("behind"), "product_id")
    return (
        lines.groupBy("session_id")
        .agg(
            *cart_metric_aggs(),
            F.sum("quantity").alias("units"),
            F.min_by("product_id", line_total_desc).alias("top_product_id"),
        )
        .join(idle_sessions, "session_id")
        .select(
            "session_id",
            "last_seen",
            "item_count",
            "units",
            "subtotal",
            "top_product_id",
        )
    )


def build_cart_activity_windows(
    events: DataFrame,
    existing_windows: DataFrame | None = None,
    idle_timeout: timedelta = DAY,
) -> DataFrame:
    """Build each session's activity windows and expiry times, merging in ``existing_windows``."""
    buckets = aggregate_time_buckets(
        events, idle_timeout, F.bool_or(F.col("op") == "checkout").alias("had_checkout")
    )
    windows = merge_activity_windows(
        union_by_name(buckets, existing_windows),
        idle_timeout,
        F.max("had_checkout").alias("had_checkout"),
    )
    return windows.drop("spell_no").withColumn(
        "expired_at", shift_timestamp("ended_at", idle_timeout)
    )


def get_carts_at_expiry(
    windows: DataFrame,
    events: DataFrame,
    products: DataFrame,
    idle_timeout: timedelta = DAY,
) -> DataFrame:
    """Summarise the cart at the end of each activity window, if non-empty. Windows start empty."""
    buckets = F.sequence(
        time_bucket_index("started_at", idle_timeout),
        time_bucket_index("ended_at", idle_timeout),
    )
    window_columns = ["expired_at", "had_checkout"]
    window_buckets = windows.select(
        "session_id", *window_columns, F.explode(buckets).alias("slot")
    )
    actions = derive_cart_actions(events, products).withColumn(
        "slot", time_bucket_index("ts", idle_timeout)
    )
    windowed_actions = lookup_join(
        actions, window_buckets, ["session_id", "slot"], "inner"
    ).drop("slot", "ts")
    effective_actions = surviving_actions(
        windowed_actions, within=["expired_at"], like=events
    )
    return (
        compute_final_lines(effective_actions, *window_columns, "price")
        .groupBy("session_id", *window_columns)
        .agg(*cart_metric_aggs())
        .select("session_id", "expired_at", "item_count", "subtotal", "had_checkout")
    )
