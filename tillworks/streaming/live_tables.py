"""Incrementally maintained tables that read and write only the data each micro-batch affects.

Tables queried by time are partitioned by day. Tables queried by key are sorted by that key and
written with small Parquet pages, so the reader can skip pages that contain none of a batch's keys.
"""

from collections import defaultdict
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import (
    DAY,
    timestamp_literal,
    shift_timestamp,
    time_bucket_index,
    utc_day,
)
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.sources.folders import SMALL_PAGE_OPTIONS, materialize
from tillworks.sources.snapshots import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    SnapshotWriter,
    Snapshot,
    get_latest_changes,
)

# Tiered compaction: every 8th write to a day partition or unpartitioned table compacts the last 8
# writes into one folder, every 64th the last 64, and so on. Read and write amplification both grow
# only logarithmically, and partitions that no longer receive data are not rewritten.
FOLD_EVERY = 8
# Maximum number of keys pushed down as an IN filter. Above this, a min/max range filter is used.
MAX_NAMED_KEYS = 1_000

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class LiveTable:
    """A table in a stream's target. If it has a ``key``, writes are upserts.

    ``dated_by`` is the timestamp column from which the ``day`` partition is derived. Rows with the
    same key must have the same value in it.
    """

    name: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    sorted_by: str | None = None

    def read(
        self,
        snapshot: Snapshot,
        lookup_keys: DataFrame | None = None,
        where: Column | None = None,
        days: Container[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``lookup_keys``, ``where`` and ``days``.

        Filters apply before versions are merged, so on a keyed table they may use only key columns.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            if where is not None:
                rows = rows.where(where)
            return (
                rows
                if lookup_keys is None
                else _filter_by_keys(rows, lookup_keys, self.sorted_by)
            )

        folders = snapshot.folders(self.name)
        if days is not None:
            folders = [folder for folder in folders if _parse_epoch_day(folder) in days]
        rows = snapshot.read(self.name, apply_filters, folders)
        return rows.drop("day") if self.dated_by else rows

    def matching(self, snapshot: Snapshot, *args, **kwargs) -> DataFrame | None:
        """Materialize the result of ``read``, or return None if the table does not exist yet."""
        if self.name not in snapshot:
            return None
        return materialize(self.read(snapshot, *args, **kwargs))

    def add(self, snapshot: SnapshotWriter, rows: DataFrame) -> None:
        """Append rows, or upsert them if the table has a key. Write a table only once per batch."""
        self._write(
            snapshot,
            rows.withColumn(DELETED_COLUMN, F.lit(False)) if self.key else rows,
        )

    def add_unseen(
        self, snapshot: SnapshotWriter, rows: DataFrame, *key_columns: str
    ) -> DataFrame:
        """Deduplicate against this day-partitioned table: record new keys and return their rows.

        Duplicates share a timestamp, so only the rows' own partitions are read, even for late data.
        """
        dedup_columns = [*key_columns, self.dated_by]
        new_rows = rows.dropDuplicates(dedup_columns)
        if self.name in snapshot:
            existing_keys = self.read(
                snapshot,
                rows.select(*dedup_columns),
                days=get_epoch_days(rows, self.dated_by),
            )
            new_rows = new_rows.join(existing_keys, dedup_columns, "anti")
        new_rows = materialize(new_rows.select(*rows.columns))
        self.add(snapshot, new_rows.select(*dedup_columns))
        return new_rows

    def replace(
        self, snapshot: SnapshotWriter, before: DataFrame | None, after: DataFrame
    ) -> None:
        """Replace the ``before`` rows with ``after``, writing only changed rows and tombstones."""
        if before is None:
            self.add(snapshot, after)
            return
        upserts = after.subtract(before.select(*after.columns)).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        deletes = before.select(*self.key).join(after, list(self.key), "anti")
        self._write(
            snapshot,
            union_by_name(upserts, deletes.withColumn(DELETED_COLUMN, F.lit(True))),
        )

    def _write(self, snapshot: SnapshotWriter, changes: DataFrame) -> None:
        write_counts = snapshot.marks.setdefault("writes", {}).setdefault(self.name, {})
        folders_by_partition = defaultdict(list)
        retained = []
        to_compact = []
        for folder in snapshot.folders(self.name):
            folders_by_partition[_parse_partition(folder)].append(folder)
        for partition, folders in folders_by_partition.items():
            num_retained = max(
                0,
                len(folders)
                - _count_folders_to_compact(write_counts.get(partition, 0) + 1),
            )
            retained += folders[:num_retained]
            to_compact += folders[num_retained:]

        if self.dated_by:
            changes = changes.withColumn("day", utc_day(self.dated_by))
        if to_compact:
            existing_rows = snapshot.read_folders(self.name, to_compact)
            changes = union_by_name(
                changes.withColumn(VERSION_COLUMN, F.lit(snapshot.version)),
                existing_rows,
            )
            changes = (
                get_latest_changes(changes, self.key) if self.key else changes
            ).drop(VERSION_COLUMN)
        if self.key and not retained:
            # No older folders remain, so tombstones can be dropped.
            changes = changes.where(~F.col(DELETED_COLUMN))
        if self.sorted_by and not self.dated_by and (to_compact or not retained):
            # Range-partition long-lived folders so each key is in one file and lookups skip others.
            changes = changes.repartitionByRange(self.sorted_by, *self.key)
        partition_by = "day" if self.dated_by else None
        snapshot.write_after(
            self.name, retained, changes, partition_by, self.key, self.sorted_by
        )
        written_partitions = (
            snapshot.list_partitions(self.name) if self.dated_by else [""]
        )
        for partition in {*map(_parse_partition, to_compact), *written_partitions}:
            write_counts[partition] = write_counts.get(partition, 0) + 1


class StaticTable:
    """A lookup table that is static while a stream runs, and from which a batch needs few keys.

    On the second lookup it is sorted by its key and materialized to avoid further recomputation.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows, self._key, self._uses = rows, key, 0

    def matching(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the table rows whose key matches a ``key`` value in ``rows``."""
        self._uses += 1
        if self._uses == 2:
            sorted_rows = self._rows.orderBy(self._key)
            self._rows = materialize(
                sorted_rows, options=SMALL_PAGE_OPTIONS, outlive_block=True
            )
        lookup_keys = rows.select(key).toDF(self._key)
        return _filter_by_keys(
            self._rows, lookup_keys, self._key if self._uses > 1 else None
        )


def get_time_bounds(
    rows: DataFrame, name: str, margin: timedelta = timedelta(0)
) -> tuple[Column, Column]:
    """Return a column's min and max timestamps as literals, each extended by ``margin``."""
    min_ts, max_ts = rows.agg(
        F.unix_micros(F.min(name)), F.unix_micros(F.max(name))
    ).first()
    return shift_timestamp(timestamp_literal(min_ts), -margin), shift_timestamp(
        timestamp_literal(max_ts), margin
    )


def get_epoch_days(
    rows: DataFrame,
    start: str,
    end: str | None = None,
    margin: timedelta = timedelta(0),
) -> set[int]:
    """Return the epoch days within ``margin`` of any row's timestamp or time range."""
    bounds = shift_timestamp(start, -margin), shift_timestamp(end or start, margin)
    days = F.explode(F.sequence(*(time_bucket_index(bound, DAY) for bound in bounds)))
    return {day for (day,) in rows.select(days).distinct().collect()}


def get_days_from_earliest(days: set[int]) -> range:
    """Return the range of all epoch days from the earliest of ``days`` onward."""
    max_day = (date.max - _EPOCH).days
    return range(min(days, default=max_day), max_day)


def _filter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, sorted_by: str | None
) -> DataFrame:
    """Semi-join to ``lookup_keys``, pushing down a filter on ``sorted_by`` for data skipping."""
    if sorted_by in lookup_keys.columns:
        sort_keys = lookup_keys.select(sorted_by).dropna()
        key_values = [
            key for (key,) in sort_keys.distinct().limit(MAX_NAMED_KEYS + 1).collect()
        ]
        if len(key_values) <= MAX_NAMED_KEYS:
            rows = rows.where(F.col(sorted_by).isin(key_values))
        else:
            min_key, max_key = sort_keys.agg(F.min(sorted_by), F.max(sorted_by)).first()
            rows = rows.where(F.col(sorted_by).between(min_key, max_key))
    return lookup_join(
        rows, lookup_keys.distinct(), lookup_keys.columns, "semi"
    ).select(*rows.columns)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_epoch_day(folder: str) -> int:
    return (date.fromisoformat(folder.rpartition("=")[2]) - _EPOCH).days


def _count_folders_to_compact(write_number: int) -> int:
    if write_number % FOLD_EVERY:
        return 0
    return FOLD_EVERY - 1 + _count_folders_to_compact(write_number // FOLD_EVERY)
