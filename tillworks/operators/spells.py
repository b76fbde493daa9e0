"""Split each session into activity windows separated by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import to_micros, micros_between, time_bucket_index


def aggregate_time_buckets(
    df: DataFrame, gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each session's rows per time bucket (``slot``), with ``started_at`` and ``ended_at``.

    Buckets are ``gap`` wide, so a bucket never spans two activity windows. This reduces even a
    very busy session to one row per bucket before it is sorted.
    """
    return df.groupBy("session_id", time_bucket_index("ts", gap).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *agg_exprs
    )


def merge_activity_windows(
    intervals_df: DataFrame, gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge each session's intervals into activity windows, split by inactivity longer than ``gap``.

    Intervals may overlap, so existing windows can be merged again with late-arriving buckets.
    ``spell_no`` numbers a session's windows from 1.
    """
    window_spec = Window.partitionBy("session_id").orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = micros_between(active_until, "started_at") <= to_micros(gap)
    return (
        intervals_df.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("spell_no", F.sum("opens").over(window_spec))
        .groupBy("session_id", "spell_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *agg_exprs
        )
    )
