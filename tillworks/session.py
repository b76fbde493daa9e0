"""SparkSession factory with configuration tuned for these jobs.

The configuration does not affect results: every job also runs in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Configuration applied before the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same stages, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Defaults that the cluster configuration or the caller can override.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 encoding has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Log replay is expensive per row, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use RocksDB because streaming state can outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, defaulting to the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
