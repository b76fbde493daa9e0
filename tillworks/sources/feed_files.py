"""Read catalog feed files from a directory into rows matching the ``catalog_feeds`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_JSON_FILE_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def read_catalog_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read ``*.json`` files recursively, one row per file, with the full contents in ``body``.

    ``feed_id`` is a hash of the file path, so it is stable across runs.
    """
    raw_df = spark.read.text(feed_dir, wholetext=True, **_JSON_FILE_OPTIONS)
    file_name = F.col("_metadata.file_path").alias("file_name")
    feeds_df = raw_df.select(
        file_name,
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
    # Spark lists zero-byte files but never scans them, so add them back with a null body.
    scanned_files_df = spark.read.load(
        feed_dir, "binaryFile", **_JSON_FILE_OPTIONS
    ).select(file_name)
    empty_files_df = _get_file_listing(raw_df).join(
        scanned_files_df, "file_name", "anti"
    )
    all_feeds_df = feeds_df.unionByName(empty_files_df, allowMissingColumns=True)
    return all_feeds_df.select(F.xxhash64("file_name").alias("feed_id"), "*")


def _get_file_listing(df: DataFrame) -> DataFrame:
    """Return the input files of ``df`` as a DataFrame, without copying them out of the JVM."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_name = F.regexp_replace("value", "^([^:]+):///", "$1:/").alias("file_name")
    return DataFrame(uris.toDF(), spark).select(file_name)
