"""Rank rows without sorting a whole table or a large group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.sources.folders import materialize


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered from 1. They must fit in one task."""
    keyed_row = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(keyed_row))["row"].alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select("row.*", (F.col("index") + 1).cast("bigint").alias(output_col))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each map task
    emits at most ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only one offset per partition
    is collected and broadcast.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_tag": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_tag"), F.count("*")).collect()
    )
    offsets = []
    for partition_id, first_row_id, row_count in partition_stats:
        offsets.append(
            {"_range": partition_id, "_first_tag": first_row_id, "_first_number": start}
        )
        start += row_count
    schema = pa.schema(
        {column: pa.int64() for column in ("_range", "_first_tag", "_first_number")}
    )
    offsets = df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
    row_number = F.col("_tag") - F.col("_first_tag") + F.col("_first_number")
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )
