"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings, which are mean-pooled
per document and classified by a softmax layer (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Case and punctuation are preserved, since they often signal low quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import hash_to_buckets
from tillworks.llm.sampling import stratified_sample
from tillworks.llm.subwords import (
    iter_texts,
    iter_passages,
    extract_subwords,
    valid_utf8_text,
)
from tillworks.sources.folders import discarding_steps

BUCKET_BITS = 19

# Unicode has no whitespace characters above U+3000.
_IS_WORD_CHAR = np.array([not chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, the softmax layer and the class prior of label 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    prior: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 8,
    steps: int = 10_000,
    learning_rate: float = 0.2,
    max_rows: int = 3_000,
    max_chars: int = 8_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train with SGD on ``labels``, which has ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Training uses a sample bounded by ``max_rows`` and ``max_chars``. Other label values, null ids
    and texts without words are ignored, and rows are deduplicated. Unless both classes are present,
    the model predicts the class prior of label 1 for every text, or 0.5 if there are no labels.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    with discarding_steps(documents.sparkSession):
        sample = stratified_sample(documents, labels, max_rows, max_chars)
        rows = sample.rows.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
    examples = [
        (*_bag_of_features(text), label)
        for text, label in zip(iter_texts(rows["text"]), rows["label"].to_pylist())
        if not text.isspace()
    ]
    prior = sample.sizes.get(1, 0) / sum(sample.sizes.values()) if sample.sizes else 0.5
    rng = np.random.default_rng(seed)
    model = QualityModel(
        embeddings=np.zeros((2**BUCKET_BITS, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
        bias=np.log(np.array([1 - prior, prior], np.float32).clip(min=1e-12)),
        prior=prior,
    )
    if len({label for *_, label in examples}) == 2:
        epochs = [
            rng.permutation(len(examples)) for _ in range(0, steps, len(examples))
        ]
        for step, index in enumerate(np.concatenate(epochs)[:steps]):
            _sgd_step(model, *examples[index], rate=learning_rate * (1 - step / steps))
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, replacing any existing column of that name.

    Each row is scored independently on its full text, with no truncation or shuffle. A text that
    is null or has no words gets the class prior of label 1.
    """
    # Mean pooling and the output layer are both linear, so precompute each bucket's log-odds.
    weight_diff = model.output[:, 1] - model.output[:, 0]
    log_odds_bc = documents.sparkSession.sparkContext.broadcast(
        model.embeddings @ weight_diff
    )
    bias = float(model.bias[1] - model.bias[0])
    prior = model.prior

    def predict_proba(text: str) -> float:
        total, count = 0.0, 0
        for buckets in iter_feature_buckets(text):
            total = total + log_odds_bc.value[buckets].sum(dtype=float)
            count = count + len(buckets)
        return 0.5 + 0.5 * np.tanh((total / count + bias) / 2) if count else prior

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(predict_proba, iter_texts(texts)), pa.float64())

    # Mark the UDF nondeterministic so a downstream filter on the score does not evaluate it twice.
    return documents.withColumn("score", score.asNondeterministic()(valid_utf8_text()))


def iter_feature_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every feature in a text, one passage at a time.

    A word bigram is hashed as the difference of its word hashes. All immediate word repetitions
    therefore share a bucket, so they are detected even for words not seen in training.
    """
    for _, passage in iter_passages(text):
        words, *char_ngrams = (
            features.hashes for features in extract_subwords(passage, _IS_WORD_CHAR)
        )
        yield hash_to_buckets(
            np.concatenate([words, np.diff(words), *char_ngrams]), BUCKET_BITS
        )


def _bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [buckets.astype(np.int32) for buckets in iter_feature_buckets(text)]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / len(features)).astype(np.float32)


def _sgd_step(
    model: QualityModel,
    buckets: np.ndarray,
    weights: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """Update the model in place with one SGD step on a single document's cross-entropy loss."""
    vectors = model.embeddings.take(buckets, axis=0)
    doc_embedding = weights @ vectors
    logits = doc_embedding @ model.output + model.bias
    logit_grad = np.exp(logits - np.logaddexp(*logits))
    logit_grad[label] -= 1
    # Normalise so that the document embedding's step size is independent of document length.
    updates = np.outer(
        weights / (weights @ weights), rate * (model.output @ logit_grad)
    )
    model.embeddings[buckets] = vectors - updates
    model.output[:] -= rate * np.outer(doc_embedding, logit_grad)
