"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "row",
        "key",
        "block",
        "shard",
        "slot",
        "count",
        "node",
        "spans",
        "term",
    ),
    *(
        "lang_pred",
        "sentences",
        "piece_ids",
        "draw",
        "length",
        "component_id",
        "copy",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows, **extra_columns: list) -> DataFrame:
    """Build a DataFrame from texts (numbered from 0) or (id, text) pairs, plus extra columns."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(3)


def labels(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(1)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdklmnst"
) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def words(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def supplied(data_dir, table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_dir / scale_factor / f"{table_name}.parquet").to_pylist()
