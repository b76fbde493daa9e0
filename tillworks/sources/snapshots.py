"""Atomically publish a job's tables as versioned snapshots of a target directory.

    <target>/<table>/version=<n>/    immutable Parquet data files
    <target>/_snapshots/<n>.json     manifest: each table's folders and the job state (``marks``)

The manifest is written last, so an interrupted run publishes nothing, and readers see all of a
run's tables or none. Nothing is overwritten or deleted, so earlier snapshots stay readable and a
job can read the current snapshot while writing the next. A target supports one writer at a time.

Keyed tables are merge-on-read: for each key, the row with the highest version is returned, unless
it is a tombstone (marked ``deleted``).
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.folders import SMALL_PAGE_OPTIONS, Folder, new_temp_path

VERSION_COLUMN = "version"
DELETED_COLUMN = "deleted"


@dataclass
class Snapshot:
    """One version of a target: its tables and job state (``marks``), such as log offsets."""

    spark: SparkSession
    target: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self,
        name: str,
        pre_filter: Callable[[DataFrame], DataFrame] | None = None,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table as of this snapshot, optionally restricted to the given ``folders``.

        ``pre_filter`` is applied to the stored rows before versions are merged.
        """
        if name not in self:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.target}"
            )
        folders = self.folders(name) if folders is None else folders
        key = self.tables[name]["key"]
        df = self.read_folders(name, folders)
        if pre_filter:
            df = pre_filter(df)
        if key:
            df = get_latest_changes(df, key) if len(folders) > 1 else df
            df = df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        return df.drop(VERSION_COLUMN)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first, relative to the table root."""
        return self.tables[name]["folders"] if name in self else []

    def path(self, name: str) -> str:
        """Return the Parquet path of a single-folder table, for use by downstream jobs."""
        (folder,) = self.folders(name)
        return f"{self.target}/{name}/{folder}"

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, including the ``version`` that wrote each row."""
        schema = StructType.fromJson(self.tables[name]["schema"]).add(
            VERSION_COLUMN, "long"
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        root = f"{self.target}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            *schema.names
        )


class SnapshotWriter(Snapshot):
    """An uncommitted snapshot, initialized with the tables of the previous one.

    Write methods return the written rows read back from storage, to avoid recomputation downstream.
    """

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an entire table."""
        return self.write_after(name, [], df, partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table."""
        return self.write_after(name, self.folders(name), df, partition_by)

    def append_new(self, name: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Append only the rows whose ``key_columns`` values are not already in the table."""
        if name in self:
            existing_keys = self.read(name).select(*key_columns)
            df = df.join(existing_keys, list(key_columns), "anti").select(*df.columns)
        return self.append(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, emptied: Collection[Any] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, keeping all others not in ``emptied``."""
        previous_folders = self.folders(name)
        written_df = self.write(name, df, partition_by)
        replaced = {
            *self.list_partitions(name),
            *(f"{partition_by}={value}" for value in emptied),
        }
        retained = [
            folder
            for folder in previous_folders
            if folder.partition("/")[2] not in replaced
        ]
        self.tables[name]["folders"][:0] = retained
        return written_df

    def list_partitions(self, name: str) -> list[str]:
        """Register each newly written partition as its own folder and return their names."""
        *previous_folders, new_folder = self.folders(name)
        names = Folder(self.spark, self.new_path(name)).names()
        partitions = sorted(entry for entry in names if "=" in entry)
        self.tables[name]["folders"] = previous_folders + [
            f"{new_folder}/{entry}" for entry in partitions
        ]
        return partitions

    def write_after(
        self,
        name: str,
        retained_folders: Sequence[str],
        df: DataFrame,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` to a new folder and set the table to ``retained_folders`` plus that one."""
        folder = f"{VERSION_COLUMN}={self.version}"
        partition_columns = [partition_by] if partition_by else []
        if partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", partition_by)
        writer = df.write
        if sorted_by:
            sorted_df = df.sortWithinPartitions(*partition_columns, sorted_by)
            writer = sorted_df.write.options(**SMALL_PAGE_OPTIONS)
        writer.parquet(self.new_path(name), partitionBy=partition_by)
        schema = df.schema.jsonValue()
        self.tables[name] = {
            "folders": [*retained_folders, folder],
            "key": list(key),
            "schema": schema,
        }
        return self.read_folders(name, [folder]).drop(VERSION_COLUMN)

    def new_path(self, name: str) -> str:
        """Return this version's output path for a table or another artifact, such as a model."""
        return f"{self.target}/{name}/{VERSION_COLUMN}={self.version}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key."""
    row_num = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc(VERSION_COLUMN))
    )
    return changes.withColumn("_age", row_num).where(F.col("_age") == 1).drop("_age")


def list_published_versions(spark: SparkSession, target: str) -> list[int]:
    """List a target's published versions in ascending order. Interrupted runs leave gaps."""
    names = _get_manifest_folder(spark, target).names()
    return sorted(
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    )


def open_snapshot(
    spark: SparkSession, target: str, version: int | None = None
) -> Snapshot:
    """Load the given snapshot version, or by default the latest (empty if none is published)."""
    version = version or max(list_published_versions(spark, target), default=0)
    if not version:
        return Snapshot(spark, target)
    manifest = json.loads(
        _get_manifest_folder(spark, target).read_text(f"{version}.json")
    )
    return Snapshot(spark, target, version, manifest["tables"], manifest["marks"])


@contextmanager
def publishing(spark: SparkSession, target: str | None) -> Iterator[SnapshotWriter]:
    """Yield a writer for a target's next snapshot, and commit it if the block succeeds.

    If no target is given, a new temporary directory on the cluster's shared storage is used.
    """
    target = str(target or new_temp_path(spark, "output"))
    manifest_folder = _get_manifest_folder(spark, target)
    stems = (name.partition(".")[0] for name in manifest_folder.names())
    version = 1 + max((int(stem) for stem in stems if stem.isdigit()), default=0)
    # Reserve the version so that the next run does not reuse its folders if this run fails.
    manifest_folder.create_text(f"{version}.claim", "")
    latest = open_snapshot(spark, target)
    writer = SnapshotWriter(spark, target, version, latest.tables, latest.marks)
    yield writer
    if max(list_published_versions(spark, target), default=0) != latest.version:
        raise RuntimeError(f"another run has published to {target} meanwhile")
    manifest = json.dumps({"tables": writer.tables, "marks": writer.marks}, indent=1)
    manifest_folder.create_text(f"{version}.draft", manifest)
    manifest_folder.rename(f"{version}.draft", f"{version}.json")


def write_table(
    df: DataFrame, target: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite one table in a new snapshot and return the table read back from storage."""
    with publishing(df.sparkSession, target) as snapshot:
        return snapshot.write(name, df, partition_by)


def _get_manifest_folder(spark: SparkSession, target: str) -> Folder:
    return Folder(spark, f"{target}/_snapshots")
