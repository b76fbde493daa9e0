"""Helpers for directories and intermediate results on the cluster's shared file system."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

# Parquet options for sorted tables, so that filters on the sort key can skip most pages.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}

# Checkpoint paths created in each active ``discarding_steps`` scope, innermost last.
_checkpoints_to_delete: ContextVar[tuple[list[str], ...]] = ContextVar(
    "steps_to_discard", default=()
)


class Folder:
    """A directory on any Hadoop file system, used for small non-tabular files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return True if the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Fetch the paths as one string to limit Py4J calls, as long-running streams create many.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def read_text(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the directory."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _remove(self) -> None:
        self._files.delete(self._path, True)

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then uses the session's own scratch
    folder, which Spark removes with all that is in it when the session stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillworks-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    options: Mapping[str, str] | None = None,
    outlive_block: bool = False,
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back, in ``spark`` if given.

    This truncates lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    downstream queries column pruning and accurate size statistics for join planning. With
    ``outlive_block``, cleanup is deferred from the innermost ``discarding_steps`` scope to its parent.
    """
    spark = spark or rows.sparkSession
    path = new_temp_path(spark, "step")
    rows.write.options(**options or {}).parquet(path)
    if scopes := _checkpoints_to_delete.get()[: -1 if outlive_block else None]:
        scopes[-1].append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(
    rows: DataFrame, bucket_col: str, num_buckets: int, *, outlive_block: bool = False
) -> DataFrame:
    """Like ``materialize``, but bucketed so joins and aggregations on ``bucket_col`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this suits a small number of large rows.
    """
    spark = rows.sparkSession
    table_name = f"tillworks_step_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = new_temp_path(spark, "step")
    rows.write.bucketBy(num_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=path
    )
    if scopes := _checkpoints_to_delete.get()[: -1 if outlive_block else None]:
        scopes[-1].append(path)
    try:
        return spark.table(table_name)
    finally:
        # Spark reads bucketing metadata only from the catalog. Dropping the external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoint directories that ``materialize`` created in this scope."""
    checkpoint_paths: list[str] = []
    token = _checkpoints_to_delete.set(
        (*_checkpoints_to_delete.get(), checkpoint_paths)
    )
    try:
        yield
    finally:
        _checkpoints_to_delete.reset(token)
        for path in checkpoint_paths:
            Folder(spark, path)._remove()
