"""Join, union and partitioning helpers for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of rows per task for stages that hold their rows in memory.
ROWS_PER_TASK_CONF = "spark.tillworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. However, it skips skew handling when one side is already
    partitioned by the join keys (as after any aggregation on them) or when a downstream stage
    reuses the join's partitioning. Adding a hash of the keys as an extra join key prevents both.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    hashed_rows = rows.withColumn("_route", key_hash)
    hashed_lookup = lookup_df.withColumn("_route", key_hash)
    return hashed_rows.join(hashed_lookup, [*keys, "_route"], how).drop("_route")


def estimate_num_tasks(spark: SparkSession, size: float) -> int:
    """Estimate the number of tasks needed to hold ``size`` rows in memory.

    AQE cannot determine this: it sizes partitions by compressed bytes and never adds partitions.
    """
    return max(
        1,
        math.ceil(
            size / int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
        ),
    )


def estimate_num_partitions(spark: SparkSession, size: float) -> int:
    """Return the session's shuffle partition count, or more if ``size`` rows need more tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_num_tasks(spark, size),
    )


def spread(rows: DataFrame, *keys: str, size: float = 0) -> DataFrame:
    """Repartition rows across all shuffle partitions before a fan-out, even if the input is small.

    ``size`` is the expected row count after the fan-out, and raises the partition count if needed.
    """
    return rows.repartition(estimate_num_partitions(rows.sparkSession, size), *keys)


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with nulls."""
    result, *remaining = (df for df in dfs if df is not None)
    for other in remaining:
        result = result.unionByName(other, allowMissingColumns=True)
    return result
