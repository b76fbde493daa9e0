"""Language identification with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that are present in both texts,
normalised so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2016). N-grams are hashed.
One ridge regression per language is solved in the span of a set of landmark texts (the Nyström
method), so training only aggregates small matrices and prediction needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import GOLDEN_RATIO_64, hash_to_buckets
from tillworks.llm.sampling import stratified_sample
from tillworks.llm.steps import with_struct_fields
from tillworks.llm.subwords import (
    MAX_PASSAGE_CHARS,
    to_code_points,
    iter_texts,
    valid_utf8_text,
)
from tillworks.sources.folders import discarding_steps

UNDETERMINED = "und"

_BATCH_ROWS = 16


@dataclass(frozen=True)
class NgramSpectrum:
    """Lower-cased character n-grams of length 1 to ``longest``, hashed to ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a binary n-gram feature row per text. Texts without letters get all zeros."""
        matrix = np.zeros((len(texts), 2**self.bits), np.float32)
        for row, text in zip(matrix, iter_texts(texts)):
            padded = f" {text.lower()} " if any(map(str.isalpha, text)) else ""
            for start in range(0, len(padded), MAX_PASSAGE_CHARS):
                code_points = ngram_hashes = to_code_points(
                    padded[start : start + MAX_PASSAGE_CHARS + self.longest]
                )
                for length in range(1, self.longest + 1):
                    row[hash_to_buckets(ngram_hashes, self.bits)] = 1
                    ngram_hashes = (
                        ngram_hashes[:-1] * GOLDEN_RATIO_64 + code_points[length:]
                    )
        return matrix

    def products(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised feature rows by ``weights``."""
        weights_with_ones = np.column_stack(
            [weights, np.ones(len(weights), np.float32)]
        )
        products = np.empty((len(texts), weights_with_ones.shape[1]))
        for start in range(0, len(texts), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            products[batch] = self.presence(texts[batch]) @ weights_with_ones
        return products[:, :-1] / np.sqrt(products[:, -1:].clip(min=1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``weights`` is the product of the normalised landmark features and their regression
    coefficients. Precomputing it reduces the kernel expansion to a single matrix product.
    """

    spectrum: NgramSpectrum
    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    spectrum: NgramSpectrum = NgramSpectrum(),
    landmarks: int = 192,
    ridge: float = 0.01,
    max_rows: int = 4_000,
    max_chars: int = 32_000_000,
) -> LanguageModel:
    """Learn to predict ``lang`` from ``text`` on a sample capped by ``max_rows`` and ``max_chars``.

    Landmarks are split evenly across languages, with at least one each. Rows with a null id, a
    null language or an empty text are ignored, and duplicate rows count once.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    with discarding_steps(documents.sparkSession):
        sample = stratified_sample(documents, labels, max_rows, max_chars)
        languages = sorted(sample.sizes)
        if not languages:
            return LanguageModel(
                spectrum, [UNDETERMINED], np.zeros((2**spectrum.bits, 1), "f4")
            )
        landmark_rows = (
            sample.first(max(landmarks // len(languages), 1)).toArrow().sort_by("draw")
        )
        landmark_features = spectrum.presence(landmark_rows["text"])
        moments = _kernel_moments(sample.rows, spectrum, landmark_features, languages)

    norms = np.sqrt(landmark_features.sum(axis=1, dtype=float).clip(min=1))
    landmark_kernel = (landmark_features @ landmark_features.T) / np.outer(norms, norms)
    gram, targets = np.hsplit(moments, [len(landmark_features)])
    # Least squares also handles the singular system caused by duplicate landmarks.
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, targets, rcond=1e-12
    )[0]
    weights = landmark_features.T @ (coefficients / norms[:, None]).astype(np.float32)
    # Quantise the weights so that every sum is exact and a text's score is independent of its batch.
    step_size = np.exp2(np.ceil(np.log2(np.abs(weights).sum(axis=0) + 1)) - 23)
    return LanguageModel(spectrum, languages, np.round(weights / step_size) * step_size)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

    Each row is scored independently on its full text, without truncation. A text that is null, has
    no letters or shares no n-gram with a landmark gets 'und' and 0, as do all texts if the model
    had no training data. Ties are broken alphabetically by language. Existing columns with these
    two names are replaced, and all others are preserved.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    spectrum = model.spectrum
    labels = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = spectrum.products(texts, broadcast_weights.value)
        label_indices = np.where(
            scores.any(axis=1), scores.argmax(axis=1), len(labels) - 1
        )
        columns = [labels.take(label_indices), pa.array(scores.max(axis=1).clip(0, 1))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(
        documents, predict(valid_utf8_text()), "lang_pred", "score"
    )


def _kernel_moments(
    examples: DataFrame,
    spectrum: NgramSpectrum,
    landmark_features: np.ndarray,
    languages: list[str],
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the example-by-landmark kernel ``K`` and one-hot labels ``Y``."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(
        np.packbits(landmark_features.T > 0, axis=0)
    )

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_columns = np.unpackbits(broadcast_features.value, axis=0)
        norms = np.sqrt(landmark_columns.sum(axis=0).clip(min=1))
        for batch in batches:
            kernels = spectrum.products(batch["text"], landmark_columns) / norms
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            moments = (kernels.T @ np.hstack([kernels, targets])).ravel()
            yield pa.record_batch({"cell": np.arange(len(moments)), "moment": moments})

    partial_moments = examples.mapInArrow(
        compute_partial_moments, "cell long, moment double"
    )
    totals = (
        partial_moments.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["moment"].to_numpy().reshape(len(landmark_features), -1)
