"""Corpus pipeline: filter, deduplicate, decontaminate, sanitise and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the source directory, which
contains the labels and the benchmark. All stages but the last preserve the input columns,
whatever their names. All process texts without truncation and return empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.jobs import MIN_QUALITY, train_quality_model, tokenize_documents
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.personal_data import (
    GENERALISE_THRESHOLD,
    compute_disclosure_scores,
    sanitise,
)
from tillworks.llm.quality import score_quality
from tillworks.llm.steps import materialize_result
from tillworks.llm.tables import read_corpus_table, read_texts


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows with a classifier trained on the source's labelled documents.

    Rows are scored on their text only. Null and empty texts get the positive class prior.
    """
    input_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = score_quality(input_df, train_quality_model(spark, sf_dir))
    return scored_df.where(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Null and empty texts match nothing and are kept. Repeated rows are deduplicated, and rows with
    null ids are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words belong to passages that match the benchmark.

    Rows are evaluated on their text only. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data, and the terms that disclose it, with placeholders in every row.

    ``n_chars`` is recomputed when the text changes. Rows with nothing to redact are unchanged.
    """
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    sanitised_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        n_chars = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        sanitised_row = sanitised_row.withField("n_chars", n_chars)
    output_row = F.when(F.size("spans") > 0, sanitised_row).otherwise(F.col("row"))
    disclosure_df = compute_disclosure_scores(docs, min_disclosure=GENERALISE_THRESHOLD)
    return (
        sanitise(input_df, disclosure_df)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    ``piece_ids`` is empty for an empty text and null for a null text.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", remove_personal_data),
    ("pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result to the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
