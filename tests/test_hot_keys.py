"""Tests that shared operators return exact results under skew and split hot keys across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, at, settings, values
from tillworks.operators.joins import ROWS_PER_TASK_CONF, lookup_join
from tillworks.operators.ranking import add_row_numbers
from tillworks.operators.timeline import (
    Timeline,
    as_of_join,
    add_rolling_count,
    running_max,
    last_non_null,
    running_count,
    total,
)
from tillworks.plans.orders import repeated_orders
from tillworks.plans.orders_sql import REPEATED_ORDERS


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold{rng.randrange(30)}"]),
            "part": rng.choice([1, 2, None]),
            "tie": rng.randrange(40),
            "n": n,
            "value": rng.choice([None, None, rng.randrange(-9, 9)]),
        }
        for n in range(600)
    ]


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_sliced_running_aggregates_match_sequential_scan(
    spark, sliced, skewed, backwards, inclusive
):
    timeline = Timeline.of(
        table(spark, skewed + skewed[:50]), ["key"], ["tie", "n"], distinct=True
    )
    assert values(timeline.hot.select("key").distinct(), "key") == [None, "hot"]
    aggregated = timeline.running(
        within=["part"],
        backwards=backwards,
        summed=total("value", inclusive),
        highest=running_max("value", inclusive),
        closest=last_non_null("value", inclusive),
    )

    expected, history = {}, {}
    for row in sorted(
        skewed, key=lambda row: (row["tie"], row["n"]), reverse=backwards
    ):
        before = history.get((row["key"], row["part"]), [])
        after = history[row["key"], row["part"]] = before + [row["value"]] * (
            row["value"] is not None
        )
        frame = after if inclusive else before
        expected[row["n"]] = sum(frame), max(frame, default=None), ([None] + frame)[-1]
    actual = values(aggregated.rows(), "summed", "highest", "closest", by="n")
    assert actual == [expected[n] for n in sorted(expected)]


def test_hot_key_is_split_into_balanced_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    df = spark.range(300_000).select(
        key.alias("key"), (F.col("id") * F.col("id")).alias("seq")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        timeline = Timeline.of(df, ["key"], ["seq"]).running(position=running_count())
    slice_sizes = values(timeline.hot.groupBy("_slice").count(), "count")
    assert sum(slice_sizes) == 100_000
    assert max(slice_sizes) < 300_000 / 24 / 2
    assert timeline.hot.where(
        F.pow((F.col("position") - 1) * 3, 2) != F.col("seq")
    ).isEmpty()


def test_partition_size_stays_bounded_when_input_outgrows_shuffle_partitions(spark):
    key = F.when(F.col("id") % 10 == 0, -1).otherwise(F.col("id") % 5_000)
    df = spark.range(200_000).withColumn("key", key)
    with settings(spark, {ROWS_PER_TASK_CONF: "10000"}):
        timeline = Timeline.of(df, ["key"], ["id"]).running(position=running_count())
        partition_sizes = values(
            timeline.ordinary.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (sum(partition_sizes), timeline.hot.count()) == (180_000, 20_000)
    assert max(partition_sizes) < 12_000


def test_repeated_orders_match_sql_with_small_partitions(spark, data_dir, sliced):
    source = str(data_dir / "sf0.01")
    with settings(spark, {ROWS_PER_TASK_CONF: "400"}):
        assert_matches_sql(
            repeated_orders(spark, source), source, REPEATED_ORDERS, min_rows=100
        )


def test_slicing_is_skipped_without_hot_keys(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 1_000)
    assert Timeline.of(df, ["key"], ["id"]).hot is None


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_latest_change(spark, sliced, skewed, strict):
    changes = [row for row in skewed if row["value"] is not None]
    left_df = table(spark, skewed).select("key", "tie", F.col("n").alias("id"))
    joined_df = as_of_join(
        left_df,
        table(spark, changes),
        ["key"],
        "tie",
        "value",
        ties=["n"],
        strict=strict,
    )

    def get_latest_value(row):
        candidates = [
            c
            for c in changes
            if c["key"] == row["key"] and c["tie"] <= row["tie"] - strict
        ]
        return (
            max(candidates, key=lambda c: (c["tie"], c["n"]))["value"]
            if candidates
            else None
        )

    assert values(joined_df, "value", by="id") == [
        get_latest_value(row) for row in skewed
    ]


def test_rolling_count_window_bounds_are_inclusive(spark, sliced, skewed):
    timestamped_rows = [row | {"ts": at(microseconds=row["tie"])} for row in skewed]
    counts_df = add_rolling_count(
        table(spark, timestamped_rows),
        ["key"],
        "recent",
        min_age=1,
        max_age=5,
        counted=F.col("part") == 1,
    )
    matching_events = [(row["key"], row["tie"]) for row in skewed if row["part"] == 1]
    assert values(counts_df, "recent", by="n") == [
        sum(
            key == row["key"] and 1 <= row["tie"] - tie <= 5
            for key, tie in matching_events
        )
        for row in skewed
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(5_000).withColumn("tie", F.col("id") % 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, [F.desc("tie"), "id"], "number", start=2**40)
    expected_ids = [*range(1, 5_000, 2), *range(0, 5_000, 2)]
    assert values(numbered_df, "number", "id") == list(enumerate(expected_ids, 2**40))


def test_lookup_join_against_aggregate_uses_skew_join(spark):
    df = spark.range(400_000, numPartitions=16).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("noise"),
    )
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(spark, cluster_like_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("noise"), F.max("count").alias("size")
        )
        assert max(aggregated_df.toArrow()["size"].to_pylist()) == 200_000
        assert (
            "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()
        )
