"""Detect toxic sentences using only document-level labels (multiple-instance learning).

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its cues,
and the scores are combined by noisy-or (Viola, Platt and Zhang, "Multiple Instance Boosting for
Object Detection", 2005). Cues are the word and character n-gram features most associated with the
label. A sentence with no cues or a negligible score is treated as clean, so that length alone
never makes a document toxic.

Each training step applies sentence-level dropout. Otherwise the model would overfit to the few
cues that explain the training examples, and miss documents that contain only the others.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import hash_to_buckets, segment_ids, segment_starts
from tillworks.llm.sampling import LabelledSample, stratified_sample
from tillworks.llm.steps import with_struct_fields
from tillworks.llm.subwords import (
    iter_texts,
    iter_passages,
    extract_subwords,
    valid_utf8_text,
)
from tillworks.llm.words import iter_text_blocks
from tillworks.sources.folders import discarding_steps

NEGLIGIBLE_WEIGHT = 0.03

_SENTENCE_PATTERN = re.compile(r"[^\s.!?。][^.!?。\n]*[.!?。]*")
# All code points from the first hiragana character (U+3041) upward are treated as word characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(0x3042)])
_MAX_STEM_LENGTH = 9
_FILTER_BITS = 18
_TRAINING_STEPS = 200
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})


class CueSet:
    """A set of hashed words and n-grams to match against texts."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._likely = np.zeros(2**_FILTER_BITS, bool)
        self._likely[hash_to_buckets(hashes, _FILTER_BITS)] = True

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans of sentences with cues, and each match's sentence index and cue index.

        A cue counts at most twice per sentence, so that repetition cannot inflate a weak cue.
        """
        matches = [np.empty((2, 0), int)]
        for hashes, offsets in _iter_features(text):
            candidates = np.flatnonzero(
                self._likely[hash_to_buckets(hashes, _FILTER_BITS)]
            )
            cue_ids = np.searchsorted(self.hashes[:-1], hashes[candidates])
            matches.append(
                np.array([offsets[candidates], cue_ids])[
                    :, self.hashes[cue_ids] == hashes[candidates]
                ]
            )
        offsets, cue_ids = np.hstack(matches)
        if not len(cue_ids):
            return np.empty((0, 2), int), offsets, cue_ids
        spans = np.array([match.span() for match in _SENTENCE_PATTERN.finditer(text)])
        sentence_ids = np.searchsorted(spans[:, 0], offsets, side="right") - 1
        matched_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
        match_keys = np.sort(sentence_ids * len(self.hashes) + cue_ids)
        match_keys = np.delete(
            match_keys, np.flatnonzero(match_keys[2:] == match_keys[:-2])
        )
        return spans[matched_sentences], *np.divmod(match_keys, len(self.hashes))


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model: cue weights, a sentence bias, and ``leak``, the score when no cue matches."""

    cues: CueSet
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, text: str, threshold: float) -> dict:
        """Return the text's ``score`` and the ``sentences`` that score at least ``threshold``."""
        spans, sentence_ids, cue_ids = self.cues.find(text)
        if not len(spans):
            return {"score": self.leak, "sentences": []}
        scores = _sigmoid(self.bias + np.bincount(sentence_ids, self.weights[cue_ids]))
        scores[scores < NEGLIGIBLE_WEIGHT] = 0
        flagged = [
            (*span, p) for span, p in zip(spans.tolist(), scores) if p >= threshold
        ]
        return {
            "score": 1 - (1 - self.leak) * np.prod(1 - scores),
            "sentences": flagged,
        }


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_cues: int = 1_000,
    l2_penalty: float = 0.01,
    dropout: float = 0.5,
    max_rows: int = 6_000,
    max_chars: int = 24_000_000,
) -> ToxicityModel:
    """Fit a model to ``labels``, with columns ``doc_id`` and ``label`` (1 = toxic, 0 = clean).

    Trains on a sample bounded by ``max_rows`` and ``max_chars``. ``l2_penalty`` applies to the cue
    with the highest G statistic and is scaled up for weaker cues. Other label values, null ids and
    empty texts are ignored, and duplicate rows count once. Unless both classes are present, the
    model predicts a constant: 1 if all examples are toxic, otherwise 0.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    with discarding_steps(documents.sparkSession):
        sample = stratified_sample(documents, labels, max_rows, max_chars)
        if len(sample.sizes) < 2:
            return ToxicityModel(
                CueSet(np.empty(0, "u8")), np.empty(0), 0, float(1 in sample.sizes)
            )
        hashes, g_statistics = _select_cues(sample, max_cues)
        bags = _build_sentence_bags(sample.rows, CueSet(hashes))
    penalties = l2_penalty * (g_statistics.max(initial=0) / g_statistics) ** 2
    class_weights = np.array(
        [sample.sizes[label] / len(sample.draws[label]) for label in (0, 1)]
    )
    weights, bias, leak = _fit_noisy_or(
        bags, class_weights / class_weights.min(), penalties, dropout
    )
    return ToxicityModel(CueSet(hashes[weights > 0]), weights[weights > 0], bias, leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` column and the ``sentences`` column of flagged sentences.

    Each sentence has its own ``score``, plus a ``start`` and an exclusive ``end`` in code points.
    Rows are scored independently on their full text, with no truncation and no shuffle. A null or
    empty text gets the model's leak as its score, and no sentences.
    """
    result_type = pa.struct({"score": pa.float64(), "sentences": pa.list_(_SPAN_TYPE)})

    @F.arrow_udf(
        "score double, sentences array<struct<start: int, end: int, score: double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.judge(text, sentence_threshold) for text in iter_texts(texts)],
            result_type,
        )

    return with_struct_fields(
        documents, score_texts(valid_utf8_text()), "score", "sentences"
    )


def _iter_features(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and offsets of a text's lower-cased subwords, one passage at a time."""
    for start, passage in iter_passages(text):
        # U+0130 is the only letter that gets longer when lower-cased, which would shift offsets.
        lowered = passage.replace("İ", "i").lower()
        hashes, offsets = zip(
            *extract_subwords(lowered, _IS_WORD_CHAR, _MAX_STEM_LENGTH)
        )
        yield np.concatenate(hashes), np.concatenate(offsets) + start


def _select_cues(
    sample: LabelledSample, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes most associated with toxicity, and their G statistics."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2**20):
            doc_features = [
                pc.unique(
                    pa.chunked_array(
                        [hashes.view("i8") for hashes, _ in _iter_features(text)]
                    )
                )
                for text in iter_texts(block["text"])
            ]
            labels = np.repeat(
                block["label"].to_numpy(), [len(features) for features in doc_features]
            )
            feature_labels = pa.table(
                {"feature": pa.concat_arrays(doc_features), "label": labels}
            )
            grouped = feature_labels.group_by("feature", use_threads=False)
            yield from grouped.aggregate(
                [("label", "sum"), ("label", "count")]
            ).to_batches()

    def log_likelihood(toxic: Column, total: Column) -> Column:
        """Return the Bernoulli log-likelihood of a group's labels at its observed toxic rate."""
        terms = (
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (toxic, total - toxic)
        )
        return sum(terms)

    num_toxic = F.lit(len(sample.draws[1]))
    num_docs = F.lit(sum(map(len, sample.draws.values())))
    toxic, total = F.col("toxic"), F.col("total")
    split_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        num_toxic - toxic, num_docs - total
    )
    top_features = (
        sample.rows.mapInArrow(
            count_features, "feature long, label_sum long, label_count long"
        )
        .groupBy("feature")
        .agg(F.sum("label_sum").alias("toxic"), F.sum("label_count").alias("total"))
        .where(toxic * num_docs > total * num_toxic)
        .select(
            "feature",
            (2 * (split_log_likelihood - log_likelihood(num_toxic, num_docs))).alias(
                "evidence"
            ),
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(hashes), top_features["evidence"].to_numpy()[
        np.argsort(hashes)
    ].clip(min=1e-9)


def _build_sentence_bags(examples: DataFrame, cues: CueSet) -> pa.Table:
    """Collect each example's ``label``, ``size`` (number of sentences with cues) and matches."""
    index_list_type = pa.list_(pa.int32())
    bag_type = pa.struct(
        {"size": pa.int64(), "sentences": index_list_type, "cues": index_list_type}
    )

    @F.arrow_udf("size long, sentences array<int>, cues array<int>")
    def build_bags(texts: pa.Array) -> pa.Array:
        matches = map(cues.find, iter_texts(texts))
        return pa.array(
            [(len(spans), *indices) for spans, *indices in matches], bag_type
        )

    bags = with_struct_fields(
        examples, build_bags("text"), "size", "sentences", "cues"
    ).drop("text")
    return bags.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])


def _fit_noisy_or(
    bags: pa.Table, class_weights: np.ndarray, penalties: np.ndarray, dropout: float
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, the bias and the leak by projected Adam on the likelihood."""
    labels = bags["label"].to_numpy()
    sizes = bags["size"].to_numpy()
    sentence_ids, cue_ids = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentences", "cues")
    )
    sentence_ids = sentence_ids + np.repeat(
        segment_starts(sizes), pc.list_value_length(bags["cues"])
    )
    bag_ids = segment_ids(sizes)
    rng = np.random.default_rng(0)

    params = np.concatenate([np.zeros(len(penalties)), [-6.0, -4.0]])
    weights = params[:-2]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        bias, leak_logit = params[-2:]
        logits = bias + np.bincount(sentence_ids, weights[cue_ids], len(bag_ids))
        logits[rng.random(len(logits)) < dropout] = -np.inf
        # A document is clean with probability exp(-hazard).
        hazards = np.logaddexp(0, leak_logit) + np.bincount(
            bag_ids, np.logaddexp(0, logits), len(sizes)
        )
        grad_hazards = np.where(labels, -1 / np.expm1(hazards.clip(1e-12, 50)), 1.0)
        grad_hazards *= class_weights[labels]
        grad_logits = grad_hazards[bag_ids] * _sigmoid(logits)
        grad_weights = (
            np.bincount(cue_ids, grad_logits[sentence_ids], len(weights))
            + penalties * weights
        )
        gradient = np.append(
            grad_weights, [grad_logits.sum(), grad_hazards.sum() * _sigmoid(leak_logit)]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 0.01)
        )
        weights.clip(min=0, out=weights)
    return weights, float(params[-2]), float(_sigmoid(params[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
