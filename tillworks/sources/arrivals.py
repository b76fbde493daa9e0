"""Incremental ingestion of log files that have not yet been loaded into a target.

The target tracks processed files in a ledger table. A modified file is treated as new, so jobs
must handle reprocessed rows idempotently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import timestamp_literal
from tillworks.operators.joins import lookup_join
from tillworks.sources.database import Database
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.snapshots import SnapshotWriter, Snapshot
from tillworks.sources.tables import (
    Source,
    conform_to_schema,
    read_table,
    get_table_path,
)


class PendingFiles:
    """Log files that have not yet been loaded into a snapshot table.

    Each keyword argument maps a log name to its path, or to None to read it from ``source``.
    A log stored in a database has no files to track, so it is read in full on every run.
    """

    def __init__(
        self, snapshot: Snapshot, table: str, source: Source, **log_paths: str | None
    ):
        self._spark = snapshot.spark
        self._source = source
        self._ledger = f"{table}_files"
        self._resumed = self._ledger in snapshot
        self._paths = {
            name: path or get_table_path(source, name)
            for name, path in log_paths.items()
            if path or not isinstance(source, Database)
        }
        self._files = None
        if self._paths:
            listing_df = self._spark.read.load(list(self._paths.values()), "binaryFile")
            key_cols = ["file_path", "file_size", "file_modification_time"]
            self._files = listing_df.select(
                *(f"_metadata.{field}" for field in key_cols)
            )
            if self._resumed:
                self._files = self._files.join(
                    snapshot.read(self._ledger), key_cols, "anti"
                )

    def exist(self) -> bool:
        """Return True if there may be rows that have not been loaded."""
        return self._files is None or not self._files.isEmpty()

    def rows(self, log_name: str) -> DataFrame:
        """Read a log's rows from the pending files, adding a ``file_id`` hash of the file path."""
        if log_name not in self._paths:
            return read_table(self._spark, self._source, log_name).withColumn(
                "file_id", F.lit(0)
            )
        raw_df = self._spark.read.parquet(self._paths[log_name])
        metadata = raw_df.metadataColumn("_metadata")
        log_df = conform_to_schema(raw_df, SCHEMAS[log_name], self._paths[log_name])
        if not self._resumed:
            return log_df.withColumn("file_id", F.xxhash64(metadata["file_path"]))
        # Spark prunes files by modification time, which avoids passing it a list of paths.
        min_mtime = self._files.agg(
            F.unix_micros(F.min("file_modification_time"))
        ).first()[0]
        recent_df = log_df.where(
            metadata["file_modification_time"] >= timestamp_literal(min_mtime)
        )
        recent_df = recent_df.withColumn("file_id", F.xxhash64(metadata["file_path"]))
        pending_ids_df = self._files.select(F.xxhash64("file_path").alias("file_id"))
        return lookup_join(recent_df, pending_ids_df, "file_id", "semi").select(
            *recent_df.columns
        )

    def record(self, writer: SnapshotWriter) -> None:
        """Mark the pending files as processed by appending them to the ledger table."""
        if self._files is not None:
            writer.append(self._ledger, self._files)
