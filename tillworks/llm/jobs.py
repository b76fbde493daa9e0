"""Jobs that run each corpus operator over the full tables of a source directory.

Jobs that train a model hold out one fold of the documents, selected by a checksum of the id, and
flag those rows in the ``held_out`` column so that results can be evaluated on unseen data.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.decontamination import find_contamination, is_contaminated
from tillworks.llm.languages import fit_language_model, identify_languages
from tillworks.llm.near_duplicates import find_near_duplicate_groups
from tillworks.llm.neighbours import build_index, find_nearest_neighbours
from tillworks.llm.personal_data import (
    ENTITY_RULES,
    GENERALISE_THRESHOLD,
    compute_disclosure_scores,
    sanitise,
)
from tillworks.llm.pieces import Vocabulary, encode_texts
from tillworks.llm.pitman_yor import fit_pitman_yor, score_texts
from tillworks.llm.quality import QualityModel, fit_quality_model, score_quality
from tillworks.llm.sharding import assign_shards, shard_for_key
from tillworks.llm.tables import read_corpus_table, read_texts
from tillworks.llm.toxicity import fit_toxicity_model, score_toxicity

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, with a score from 0 to 1."""
    documents = read_texts(spark, source)
    held_out = in_fold(0, of=5)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a model trained on the labelled documents."""
    scored = score_quality(
        read_texts(spark, source), train_quality_model(spark, source)
    )
    return _select_predictions(scored, in_fold(0, of=5), MIN_QUALITY)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 20 == 0)
    return find_nearest_neighbours(queries, build_index(embeddings), k=20)


def document_perplexity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model trained on the corpus and a unigram baseline."""
    documents = read_texts(spark, source)
    held_out = in_fold(2, of=7)
    model = fit_pitman_yor(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Detect and redact PII in every document, along with the terms that disclose it.

    ``spans`` lists all detections, and ``base_sha256`` is a digest of the pattern-matched spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    documents = read_texts(spark, source).select("doc_id", "text")
    disclosure_scores = compute_disclosure_scores(
        documents, min_disclosure=GENERALISE_THRESHOLD
    )
    return sanitise(documents, disclosure_scores).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_RULES
        ),
        F.sha2(serialise_spans(filter_spans(*ENTITY_RULES)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
        "sanitised",
    )


def document_pieces(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize every document with BPE dropout and check that the round trip is lossless."""
    return tokenize_documents(read_texts(spark, source), model_file)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Train on the toxicity labels, then score every document and locate its toxic sentences."""
    documents = read_texts(spark, source)
    held_out = in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, _read_labels(spark, source, "toxic").where(~held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, MIN_TOXICITY, "sentences"
    )


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign documents to equally weighted shards by id, before and after adding one shard.

    ``size`` is in bytes and includes a separator. ``text_crc32`` lets readers verify the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", [1.0] * (shards + 1))
    return assign_shards(records, [1.0] * shards).withColumn(
        "grown_shard", shard_after_resize
    )


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in every document that fall in a 13-gram match with a benchmark item."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return find_contamination(read_texts(spark, source), benchmark, window=13).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_texts(spark, source), shingle_words=3, min_percent=90
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        document_quality,
        embedding_neighbours,
        document_perplexity,
        document_personal_data,
        document_pieces,
        document_toxicity,
        document_shards,
        document_contamination,
        document_near_duplicates,
    )
}


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality model on a source's labels, holding out one of five folds."""
    labels = _read_labels(spark, source, "quality").where(~in_fold(0, of=5))
    return fit_quality_model(read_corpus_table(spark, source, "documents"), labels)


def tokenize_documents(
    documents: DataFrame, model_file: str | None = None
) -> DataFrame:
    """Encode documents as piece ids. The default model is loaded from ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    n_pieces = F.size(F.coalesce("piece_ids", F.array())).cast("long")
    encoded = encode_texts(documents, Vocabulary(model_file))
    return encoded.select("doc_id", "piece_ids", n_pieces.alias("n_pieces"), "lossless")


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, source, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
