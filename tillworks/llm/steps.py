"""Materialize and clean up the large intermediate tables of corpus jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import estimate_num_partitions
from tillworks.sources.folders import (
    discarding_steps,
    materialize,
    materialize_in_buckets,
)

BROADCAST_BYTES = 16 * 2**20

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writes, and the config value from before the first one began.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def stored(rows: DataFrame, outlive_block: bool = False) -> DataFrame:
    """Materialize a DataFrame to the shared directory and delete its shuffle files.

    Spark would otherwise keep the shuffle files until the plan is garbage collected.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, outlive_block=outlive_block)


def materialize_bucketed(
    rows: DataFrame, key: str, buckets: int, outlive_block: bool = False
) -> DataFrame:
    """Like ``stored``, but bucketed by ``key`` so that grouping by it does not shuffle large rows.

    Uses at least as many buckets as shuffle partitions, so tasks are no larger than shuffle tasks.
    """
    buckets = max(buckets, estimate_num_partitions(rows.sparkSession, 0))
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize_in_buckets(rows, key, buckets, outlive_block=outlive_block)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    with discarding_steps(spark):
        return stored(compute(), outlive_block=True)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most ``BROADCAST_BYTES``."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def with_struct_fields(rows: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns of the same names."""
    temp_col = field_names[0]
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return rows.withColumn(temp_col, struct).withColumns(fields)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. Threads share a session, so the last to exit restores the config."""
    with _active_writes_lock:
        ref_count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_FREE_SHUFFLES),
        )
        spark.conf.set(_FREE_SHUFFLES, "true")
        _active_writes[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, original_value = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_FREE_SHUFFLES, original_value)
