"""Read corpus tables from a directory of ``<table>.parquet`` files or subdirectories."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import Folder
from tillworks.sources.tables import get_table_path

_SPLIT_BYTES = 4 * 2**20
_TASK_BYTES = 2**19


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(source, table_name))


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents, repartitioning if the files are too small to split across all cores."""
    documents = read_corpus_table(spark, source, "documents")
    size_bytes = Folder(spark, get_table_path(source, "documents")).size()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * _TASK_BYTES <= size_bytes < num_cores * _SPLIT_BYTES:
        return documents.repartition(min(num_cores, size_bytes // _TASK_BYTES))
    return documents
