"""Skew-tolerant running aggregates, forward fills and as-of joins per key.

A window partitioned by session or product sorts all of a key's rows in one task, and a bot, a
kiosk or a best seller can account for a third of a log. A ``Timeline`` uses a plain window for
non-skewed keys. It range-partitions each hot key into consecutive slices, aggregates every slice,
and seeds each slice with the aggregates of the preceding ones. Both paths give the same results.

Hot keys and their slice boundaries are estimated from a sample, as in range partitioning. The
sample only affects partitioning, never which rows are included.

A task buffers its rows once per window ordering. The number of tasks therefore scales with the
row count, and a key is considered hot if it would exceed the capacity of one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import (
    estimate_num_partitions,
    spread,
    union_by_name,
    estimate_num_tasks,
)
from tillworks.sources.folders import materialize

# A key is hot if its row count exceeds both this value and the average shuffle partition size.
MIN_HOT_KEY_ROWS_CONF = "spark.tillworks.minHotKeyRows"
DEFAULT_MIN_HOT_KEY_ROWS = 10_000

_SAMPLES_PER_PARTITION = 400
_SLICES_PER_PARTITION = 4
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows, including or excluding the current row.

    ``combine`` is an aggregate function that can also merge its own partial results. If it is
    None, the nearest non-null value is used. ``start`` is the default until a value is seen.
    """

    value: Column | str
    combine: Callable[[Column | str], Column] | None
    inclusive: bool = True
    start: int | None = None


def total(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Return a running sum that starts from 0."""
    return RunningAggregate(value, F.sum, inclusive, start=0)


def running_count(
    condition: Column | bool = True, inclusive: bool = True
) -> RunningAggregate:
    """Return a running count of all rows, or of those matching ``condition``."""
    return total(F.lit(condition).cast("bigint"), inclusive)


def running_min(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(value, F.min, inclusive)


def running_max(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, inclusive)


def last_non_null(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Return a forward fill of non-null values, or a backward fill when run ``backwards``."""
    return RunningAggregate(value, None, inclusive)


@dataclass(frozen=True)
class SkewProfile:
    """A table's row count and hot-key slice boundaries. Reusable across timelines."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.Table | None
    size: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewProfile:
        """Count the rows and sample them, unless there are too few for any key to be hot."""
        row_count = df.count()
        return cls(
            tuple(keys),
            tuple(order),
            _compute_hot_key_boundaries(df, row_count, keys, order),
            row_count,
        )

    def line_up(self, df: DataFrame) -> Timeline:
        """Build a timeline from ``df``, whose key and order types must match the profiled ones."""
        hot_df = None
        if self.cuts:
            df, hot_df = _split_hot_keys(df, self.keys, self.order, self.cuts)
        spark = df.sparkSession
        # Adaptive query execution may coalesce a small table's partitions, down to one per core.
        min_partitions = min(
            spark.sparkContext.defaultParallelism, estimate_num_partitions(spark, 0)
        )
        if estimate_num_tasks(spark, self.size) <= min_partitions:
            return Timeline(self.keys, self.order, df.repartition(*self.keys), hot_df)
        return Timeline(
            self.keys, self.order, spread(df, *self.keys, size=self.size), hot_df
        )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by ``order``, ascending."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    # Hot-key rows materialized by the last ``running`` call. Reset by any later transformation.
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        distinct: bool = False,
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``, deduplicating its rows if ``distinct`` is set.

        Hot keys are detected eagerly. If ``df`` is expensive to compute, pass as ``like`` a
        cheaper table with the same key and order columns, such as the log it is derived from.
        """
        profile_df = df if like is None else like
        columns = [
            F.col(name).cast(df.schema[name].dataType) for name in (*keys, *order)
        ]
        timeline = SkewProfile.measure(
            profile_df.select(*columns), keys, order
        ).line_up(df)
        return (
            timeline.transform(lambda part_df: part_df.distinct())
            if distinct
            else timeline
        )

    def running(
        self,
        *,
        within: Sequence[str] = (),
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> Timeline:
        """Add a column for each running aggregate, partitioned by the keys and ``within``."""
        materialized_df = None if self.hot is None else materialize(self.hot)
        timeline = replace(self, hot=materialized_df, stored=materialized_df)
        return timeline.alongside(within=within, backwards=backwards, **aggregates)

    def alongside(
        self,
        *,
        within: Sequence[str] = (),
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> Timeline:
        """Add running aggregates without materializing the hot-key rows again.

        Must directly follow a ``running`` call and must not depend on that call's results.
        """
        keys = [*self.keys, *within]
        non_skewed_df = self.ordinary.withColumns(
            _build_window_exprs(aggregates, keys, self.order, backwards)
        )
        if self.hot is None:
            return replace(self, ordinary=non_skewed_df)
        hot_df = _accumulate_across_slices(
            self.hot, self.stored, aggregates, keys, self.order, backwards
        )
        return replace(self, ordinary=non_skewed_df, hot=hot_df)

    def derive(self, **columns: Column) -> Timeline:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def drop(self, *columns: str) -> Timeline:
        """Drop the given columns."""
        return self.transform(lambda df: df.drop(*columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must pass through any columns it does not use."""
        hot_df = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot_df, stored=None)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_SLICE_COL))


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    ties: Sequence[str] = (),
    strict: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest change at or before ``time_col``.

    If ``strict`` is set, only strictly earlier changes match. ``ties`` lists tie-breaker columns
    for changes with equal ``time_col``. Both inputs are deduplicated and unioned into one
    timeline, so a row never matches more than one change.
    """
    row_priority, change_priority = (0, 1) if strict else (1, 0)
    combined_df = union_by_name(
        df.withColumn("_turn", F.lit(row_priority)),
        changes_df.select(
            *keys, time_col, value_col, *ties, F.lit(change_priority).alias("_turn")
        ),
    )
    if like is not None:
        like = like.withColumns({name: F.lit(None) for name in ("_turn", *ties)})
    timeline = Timeline.of(
        combined_df, keys, [time_col, "_turn", *ties], distinct=True, like=like
    )
    filled_df = timeline.running(**{value_col: last_non_null(value_col)}).rows()
    return filled_df.where(F.col("_turn") == row_priority).select(
        *df.columns, value_col
    )


def add_rolling_count(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    *,
    max_age: int,
    min_age: int = 0,
    counted: Column | bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a per-key count of the rows matching ``counted`` in a trailing window over ``ts``.

    ``min_age`` and ``max_age`` are inclusive bounds in microseconds. A matching row increments a
    running total when it enters the window and decrements it when it leaves, so the cost stays
    linear however dense a burst is.
    """

    def make_event(offset_micros: int, delta: int) -> Column:
        return F.struct(
            (F.unix_micros("ts") + offset_micros).alias("_at"),
            F.lit(delta).alias("_step"),
        )

    query_event = make_event(0, 0)
    events = F.when(
        F.lit(counted),
        F.array(query_event, make_event(min_age, 1), make_event(max_age + 1, -1)),
    )
    events_df = df.select("*", F.inline(events.otherwise(F.array(query_event))))
    events_df = events_df.withColumn("_reads", F.col("_step") == 0)
    like = (df if like is None else like).withColumns(
        {"_at": F.unix_micros("ts"), "_reads": F.lit(True)}
    )
    timeline = Timeline.of(events_df, keys, ["_at", "_reads"], like=like)
    counts_df = timeline.running(**{output_col: total("_step")}).rows()
    return counts_df.where("_reads").select(*df.columns, output_col)


def _compute_hot_key_boundaries(
    df: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return each hot key's hash and sorted slice boundaries, or None if no key can be hot.

    The sample size and the number of boundaries grow only with the number of partitions: there
    are about ``_SLICES_PER_PARTITION`` boundaries per partition across all keys.
    """
    spark = df.sparkSession
    hot_key_threshold = max(
        int(spark.conf.get(MIN_HOT_KEY_ROWS_CONF, str(DEFAULT_MIN_HOT_KEY_ROWS))),
        row_count // estimate_num_partitions(spark, row_count),
        1,
    )
    if row_count <= hot_key_threshold:
        return None
    sample_threshold = min(hot_key_threshold, _SAMPLES_PER_PARTITION)
    sample_df = df.sample(sample_threshold / hot_key_threshold, seed=0).select(
        F.xxhash64(*keys).alias("_key_hash"), F.struct(*order).alias("position")
    )
    key_window = Window.partitionBy("_key_hash").orderBy("position")
    return (
        sample_df.withColumn("rank", F.row_number().over(key_window))
        .where(F.col("rank") % max(1, sample_threshold // _SLICES_PER_PARTITION) == 0)
        .groupBy("_key_hash")
        .agg(
            F.sort_array(F.collect_set("position")).alias("_cuts"),
            F.max("rank").alias("samples"),
        )
        .where(F.col("samples") >= sample_threshold)
        .drop("samples")
        .toArrow()
    )


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows and hot-key rows, adding a slice index to the latter."""
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(boundaries))
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    # Unlike the inner join, the semi join is pushed down below the upstream shuffles.
    hot_df = (
        df.join(hot_keys_df, is_hot, "semi")
        .join(hot_keys_df, is_hot)
        .withColumn(_SLICE_COL, F.lit(0))
    )
    # Binary search for the number of boundaries at or before the row, one bit at a time.
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col(_SLICE_COL) + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate_slice - 1) <= F.struct(*order)
        hot_df = hot_df.withColumn(
            _SLICE_COL,
            F.when(reaches_boundary, candidate_slice).otherwise(F.col(_SLICE_COL)),
        )
    return df.join(hot_keys_df, is_hot, "anti"), hot_df.drop("_key_hash", "_cuts")


def _build_window_exprs(
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    backwards: bool,
) -> dict[str, Column]:
    """Build a window expression per aggregate. Frames are expanding, so each takes one pass."""
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )
    columns = {}
    for name, agg in aggregates.items():
        expr = (
            agg.combine(agg.value)
            if agg.combine
            else F.last(agg.value, ignorenulls=True)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        expr = expr.over(frame)
        columns[name] = (
            expr if agg.start is None else F.coalesce(expr, F.lit(agg.start))
        )
    return columns


def _accumulate_across_slices(
    df: DataFrame,
    materialized_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    backwards: bool,
) -> DataFrame:
    """Compute running aggregates per slice, seeded by a carry-in row for all preceding slices.

    Per-slice aggregates are computed from ``materialized_df``, a cheap-to-read copy of the rows.
    """
    input_cols = {name: _to_column(agg.value) for name, agg in aggregates.items()}
    df = df.withColumns(input_cols)
    materialized_df = materialized_df.withColumns(input_cols)
    aggregates = {name: replace(agg, value=name) for name, agg in aggregates.items()}

    def aggregate_slice(name: str) -> Column:
        if combine := aggregates[name].combine:
            return combine(name)
        position = F.when(F.col(name).isNotNull(), F.struct(*order))
        return (F.min_by if backwards else F.max_by)(name, position)

    partials_df = materialized_df.groupBy(*keys, _SLICE_COL).agg(
        *(aggregate_slice(name).alias(name) for name in aggregates)
    )
    prefix_aggs = {
        name: replace(agg, inclusive=False) for name, agg in aggregates.items()
    }
    prefix_aggs["_slices_before"] = running_count(inclusive=False)
    carry_df = partials_df.withColumns(
        _build_window_exprs(prefix_aggs, keys, [_SLICE_COL], backwards)
    )
    carry_df = carry_df.where(F.col("_slices_before") > 0).drop("_slices_before")
    combined_df = union_by_name(
        df.withColumn("_carry", F.lit(0)),
        carry_df.withColumn("_carry", F.lit(1 if backwards else -1)),
    )
    result_df = combined_df.withColumns(
        _build_window_exprs(
            aggregates, [*keys, _SLICE_COL], ["_carry", *order], backwards
        )
    )
    return result_df.where(F.col("_carry") == 0).drop("_carry")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
