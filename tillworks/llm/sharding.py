"""Assign records to weighted shards by rendezvous hashing, using only DataFrame functions.

Each shard gets a weighted hash score for the record's key, and the lowest score wins
(Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005). Adding a shard therefore
moves keys only to the new shard, and setting a shard's weight to 0 moves only that shard's keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.steps import draw

# Slots are numbered in parallel, per range bucket. This bounds the broadcast table of offsets.
_MAX_RANGE_BUCKETS = 2**18


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for a key. Keys are distributed in proportion to ``weights``.

    Null is treated like any other key, and ties go to the lower shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len(weights) > _MAX_RANGE_BUCKETS:
        raise ValueError(f"there can be at most {_MAX_RANGE_BUCKETS} shards")

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (weight / F.log(draw(key, shard))).alias("bid"), shard.alias("shard")
        )

    return F.array_min(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    row_id: str | None = None,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` (position within the shard) columns.

    Slots are contiguous from 0, in a pseudorandom order determined by ``row_id``. No task sorts an
    entire shard. ``row_id`` defaults to ``key`` and should be set when the key identifies a group,
    such as a source. Rows with duplicate or null ids are all kept, in arbitrary relative order.
    """
    row_id = row_id or key
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_shard = math.ceil(
        min(16 * num_partitions, _MAX_RANGE_BUCKETS) / len(weights)
    )
    record = F.struct(
        *(records[f"`{name}`"] for name in records.drop("shard", "slot").columns)
    )
    bucketed = records.select(
        record.alias("record"),
        F.col(row_id).alias("id"),
        shard_for_key(key, weights).alias("shard"),
        F.floor(draw(row_id) * buckets_per_shard).alias("stretch"),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    bucket_sizes = bucketed.groupBy("shard", "stretch").count()
    offsets = bucket_sizes.select(
        "shard", "stretch", (running_total - F.col("count")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy(draw("id"), "id")
    )
    return (
        bucketed.withColumn("place", row_number)
        .join(F.broadcast(offsets), ["shard", "stretch"])
        .select(
            "record.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
        )
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write records to a new directory as Parquet, partitioned by ``shard``, sorted by ``slot``."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)
