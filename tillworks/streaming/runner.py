"""Structured Streaming helpers for reading source tables and applying micro-batches exactly once."""

import threading
from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import (
    Folder,
    discarding_steps,
    materialize,
    new_temp_path,
)
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.snapshots import (
    SnapshotWriter,
    Snapshot,
    create_empty_df,
    open_snapshot,
    publishing,
)
from tillworks.sources.tables import read_table, get_table_path
from tillworks.streaming.live_tables import LiveTable


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and micro-batch size settings for a streaming job.

    Attributes:
        bytes_per_batch: Approximate maximum input size of a micro-batch, in bytes.
        files_per_batch: Maximum number of files per micro-batch. Overrides ``bytes_per_batch``.
        every: Processing-time trigger interval, such as '1 minute'. If set, the query runs until
            stopped; otherwise it processes the available data and exits.
    """

    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()

_DELIVERED_TABLE = LiveTable("delivered", dated_by="ts", sorted_by="seq")

# PySpark initializes its callbacks on the first ``foreachBatch`` call, which is not thread-safe.
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, source: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read a source table's Parquet files as a streaming DataFrame with its declared schema."""
    path = get_table_path(source, table_name)
    schema = SCHEMAS[table_name]
    try:
        # Validate the schema with the batch reader; a stream would read missing columns as nulls.
        read_table(spark, source, table_name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", options.bytes_per_batch)
    if Folder(spark, path).exists():
        return reader.parquet(path)
    # The file source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(get_table_path(source, "{" + table_name + "}"))


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, SnapshotWriter], None],
    target: str | None,
    options: StreamOptions,
    once_per: Sequence[str] = (),
) -> Snapshot:
    """Publish one snapshot per micro-batch, written by ``process_batch``, and return the latest.

    ``process_batch`` receives the rows of each micro-batch, deduplicated across batches on the
    ``once_per`` columns if given. If the source has no files yet, it receives one empty batch.

    Each snapshot records its batch ID, so a batch that Spark replays after a restart is skipped.
    The Spark checkpoint is stored under the target so that the two stay in sync.
    """
    spark = stream_df.sparkSession
    target = str(target or new_temp_path(spark, "output"))

    @discarding_steps(spark)
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with publishing(spark, target) as snapshot:
            snapshot.marks["batch_id"] = batch_id
            # Reading the batch back in the job's own session restores adaptive query execution,
            # which is disabled for streaming queries.
            materialized_df = materialize(batch_df, spark)
            process_batch(
                (
                    _DELIVERED_TABLE.add_unseen(snapshot, materialized_df, *once_per)
                    if once_per
                    else materialized_df
                ),
                snapshot,
            )

    def publish_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > open_snapshot(spark, target).marks.get("batch_id", -1):
            publish_batch(batch_df, batch_id)

    with discarding_steps(spark):
        _run_foreach_batch(stream_df, publish_if_new, f"{target}/_stream", options)
        if "batch_id" not in open_snapshot(spark, target).marks:
            publish_batch(create_empty_df(spark, stream_df.schema), -1)
    return open_snapshot(spark, target)


def _run_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    options: StreamOptions,
) -> None:
    """Run a ``foreachBatch`` query until it terminates, propagating the caller's context variables."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.trigger(**trigger)
    handler_with_context = partial(copy_context().run, batch_handler)
    with _QUERY_START_LOCK:
        query = writer.foreachBatch(handler_with_context).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
