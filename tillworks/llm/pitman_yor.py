"""A hierarchical Pitman-Yor word-level language model over a full corpus (Teh, 2006).

In Chinese restaurant process (CRP) terms, each context is a restaurant and each word that follows
it is a dish. Every table contributes a customer to the parent restaurant, whose context is one word
shorter. The root's base distribution is uniform over the vocabulary plus one unknown word. Each
text ends with an end token, which also serves as its initial context.

A Gibbs sweep resamples one n-gram length at a time, longest first. All dishes of that length are
resampled in parallel, conditioned on the seating before that step. Predictions are averaged over
the final sweeps.

Each n-gram has a *count* and four *seating statistics*: its table and customer counts as a dish,
and those of the restaurant it is the context of. Each statistic is stored as a *deficit*: the count
minus the statistic. Deficits are 0 for singletons, so sweeps only process repeated n-grams.

The dishes, the model and the texts to score are bucketed by their join keys, so only the lookup
requests and responses are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import packed
from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    unique_with_inverse,
    mix64,
    concat_ranges,
    sorted_distinct,
    segment_starts,
    sum_by_group,
)
from tillworks.llm.seating import PitmanYorPrior, sample_tables
from tillworks.llm.steps import stored, materialize_bucketed, materialize_result
from tillworks.llm.words import (
    WordBlock,
    iter_rows,
    select_id_and_text,
    iter_text_blocks,
    materialize_text_blocks,
)
from tillworks.operators.joins import union_by_name
from tillworks.sources.folders import discarding_steps

# Priors for the unigram (root) and bigram levels. Add a third for a trigram model.
PRIORS = (PitmanYorPrior(0.7, 100.0), PitmanYorPrior(0.9, 1000.0))

_END = np.uint64(1)
_SEATS = 4
_AS_DISH, _AS_CONTEXT = slice(0, 2), slice(2, 4)
_BYTES_PER_WORD = 6
# Few n-grams in a shard are repeated, so the sampler combines several shards into one block.
_SHARDS_PER_BLOCK = 4


@dataclass(frozen=True)
class _ModelLayout:
    """The prior and shard routing for each n-gram length. Priors start at length 1."""

    priors: Sequence[PitmanYorPrior]
    route: packed.Route

    @property
    def order(self) -> int:
        return len(self.priors)

    @property
    def final_shards(self) -> int:
        return self.route.shards * self.route.branches

    def shards(self, length: int) -> range:
        # Unigrams repeat within a block, so they need fewer shards than longer n-grams.
        start = length * self.route.shards
        count = self.route.shards
        return range(start, start + (count if length > 1 else math.ceil(count / 3)))


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: the training token count, vocabulary size and packed n-gram records.

    An n-gram's values are its count, followed by each seating statistic for every sample.
    Highest-order n-grams store only their table statistic, summed over the samples, since
    predictions are linear in it.
    """

    tokens: int
    vocabulary: int
    samples: int
    layout: _ModelLayout
    grams: DataFrame


def fit_pitman_yor(
    documents: DataFrame,
    priors: Sequence[PitmanYorPrior] = PRIORS,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
) -> PitmanYorModel:
    """Count all n-grams, without truncation or pruning, and sample their seating arrangement.

    Texts are split on whitespace. Duplicate rows are counted, and a null text is treated as empty,
    contributing only an end token. The model is deterministic for a given seed, regardless of
    partitioning.
    """
    if samples < 1 or not priors or not all(0 < d < 1 and s > 0 for d, s in priors):
        raise ValueError(
            "need a sample, discounts between 0 and 1, and positive strengths"
        )
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    n_bytes, n_rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    layout = _ModelLayout(
        priors, packed.Route.for_keys(spark, (n_bytes or 0) // _BYTES_PER_WORD + n_rows)
    )
    totals = {}

    def count_and_sample() -> DataFrame:
        counted = stored(_count_ngrams(texts, layout))
        unigram_aggs = (F.sum(name).alias(name) for name in ("tokens", "vocabulary"))
        row = counted.where(F.col("length") == 1).agg(*unigram_aggs).fillna(0).first()
        totals.update(row.asDict())
        sampler = _GibbsSampler(layout, 1 / (row.vocabulary + 1), seed)
        seating = materialize_result(
            spark, partial(_sample_seating, counted, sampler, burn_in, samples)
        )
        return union_by_name(counted.select(*seating.columns), seating)

    with discarding_steps(spark):
        ngrams = materialize_bucketed(
            count_and_sample(), "shard", layout.final_shards, outlive_block=True
        )
    return PitmanYorModel(samples=samples, layout=layout, grams=ngrams, **totals)


def score_texts(
    documents: DataFrame, model: PitmanYorModel, waves: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text and its end token. ``unigram_score`` is the
    same measure under an add-one smoothed unigram baseline. A null text is treated as empty,
    duplicate rows and null ids are scored normally, and other columns are ignored. A model fitted
    on no data contains only the unknown word and scores every text 0.

    Shard lookups and block scoring run in ``waves`` passes, so only one pass's shuffle data is on
    disk at a time.
    """
    scorer = _BlockScorer(model.layout, model.tokens, model.vocabulary, model.samples)
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )

    def compute_scores() -> DataFrame:
        blocks = materialize_text_blocks(documents, buckets=model.layout.final_shards)
        route, responses = model.layout.route, []
        for wave in range(waves):
            requests = blocks.mapInArrow(
                partial(scorer.ask, wave, waves), packed.PIECES
            )
            ngrams = model.grams.where(
                F.floor(F.col("shard") / route.branches) % waves == wave
            )
            responses.append(stored(route.look_up(requests, ngrams)))
        wave_filters = (
            F.pmod(F.xxhash64("block"), F.lit(waves)) == wave for wave in range(waves)
        )
        wave_inputs = (
            (blocks.where(cond), union_by_name(*responses).where(cond))
            for cond in wave_filters
        )
        scores = union_by_name(
            *(
                stored(_apply_with_responses(*dfs, scorer.score, schema))
                for dfs in wave_inputs
            )
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    return materialize_result(documents.sparkSession, compute_scores)


def _count_ngrams(texts: DataFrame, layout: _ModelLayout) -> DataFrame:
    """Return packed counts per shard, with the counts and words of its ``repeated`` n-grams."""

    def count_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(WordBlock.of_texts, iter_text_blocks(batches)):
            for length, (words, columns) in enumerate(
                _iter_ngrams(block, layout.order)
            ):
                keys, inverse = unique_with_inverse(_hash_ngrams(words))
                counts = np.bincount(inverse[columns[columns >= 0]])
                contexts = np.empty((max(length - 1, 0), len(keys)), np.uint64)
                contexts[:, inverse] = words[:-1]
                yield packed.pieces(0, layout.shards(length), keys, counts, *contexts)

    def count_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        length = shard_id // (layout.route.shards * layout.route.branches)
        keys, values = packed.sum_by_key(shard, additive=1)
        counts = values[0]
        # The last word is not shuffled: recover it by subtracting the context's hash from the key.
        words = np.zeros((length, len(keys)), np.uint64)
        words[:-1] = values[1:].view(np.uint64)
        words[-1:] = keys - _hash_ngrams(words)
        row = {
            "shard": shard_id,
            "length": length,
            "tokens": counts.sum(),
            "vocabulary": len(keys),
            "keys": packed.pack_keys(keys),
            "values": packed.pack(counts),
            "repeated": packed.pack(counts[counts > 1], *words[:, counts > 1]),
        }
        return pa.Table.from_pylist([row])

    schema = (
        "shard long, length long, tokens long, vocabulary long,"
        " keys binary, values binary, repeated binary"
    )
    # Block boundaries may change when a task is retried, so route by partition id instead.
    partial_counts = texts.mapInArrow(count_block, packed.PIECES).withColumn(
        "block", F.spark_partition_id()
    )
    return (
        layout.route.deliver(partial_counts, additive=1)
        .groupBy("shard")
        .applyInArrow(count_shard, schema)
    )


def _build_dish_blocks(counted: DataFrame) -> DataFrame:
    """Group the ``repeated`` n-grams of each ``length`` into numbered blocks, each sorted by key."""

    def merge_shards(shards: pa.Table) -> pa.Table:
        repeated = np.hstack(
            [packed.unpack(payload) for payload in shards["repeated"].to_pylist()]
        )
        order = np.argsort(_hash_ngrams(repeated[1:].view(np.uint64)), kind="stable")
        block = shards.select(["length", "block"])[:1]
        return block.append_column(
            "repeated", pa.array([packed.pack(*repeated[:, order])])
        )

    block = F.floor(F.col("shard") / _SHARDS_PER_BLOCK).alias("block")
    grouped = counted.select("length", block, "repeated").groupBy("length", "block")
    return grouped.applyInArrow(
        merge_shards, "length long, block long, repeated binary"
    )


@dataclass(frozen=True)
class _GibbsSampler:
    """Runs a Gibbs step on a block of repeated n-grams of the same length."""

    layout: _ModelLayout
    base: float
    seed: int

    def counts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield packed records with the counts, preceded by zero rows reserved for the deficits."""
        for row in iter_rows(batches):
            counts, words = _unpack_dishes(row)
            values = [*np.zeros((_SEATS, len(counts)), np.int64), counts]
            yield packed.pieces(
                row["block"],
                self.layout.shards(len(words)),
                _hash_ngrams(words),
                *values
            )

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            for length, keys in enumerate(self._related(_unpack_dishes(row)[1])):
                lookup_keys = sorted_distinct(keys.ravel())
                yield packed.pieces(
                    row["block"], self.layout.shards(length), lookup_keys
                )

    def reseat(self, sweep: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Resample table counts and return deficits for the dishes, their parents and contexts."""
        (row,) = block.to_pylist()
        counts, words = _unpack_dishes(row)
        length = len(words)
        priors = self.layout.priors
        related_keys = self._related(words)
        dishes, restaurants = [], []
        for level, keys in enumerate(related_keys):
            values = packed.gather_responses(
                responses, self.layout.shards(level), 1 + _SEATS
            )
            stats = values[-1] - values[:-1]
            inverse = unique_with_inverse(keys)[1]
            dishes.append(stats[_AS_DISH].take(inverse[0], axis=1))
            restaurants.append(stats[_AS_CONTEXT].take(inverse[-1], axis=1))

        parent_prob = self.base
        for prior, dish, restaurant in zip(
            priors[: length - 1], dishes[1:], restaurants
        ):
            parent_prob = prior.predict(dish, restaurant, parent_prob)
        customers = dishes[length][1] if length < self.layout.order else counts
        new_table_weight = priors[length - 1].new_table(
            restaurants[length - 1][0], parent_prob
        )
        seeds = _hash_ngrams(
            np.vstack([words, np.full((2, len(counts)), [[self.seed], [sweep]], "u8")])
        )
        tables = sample_tables(
            customers, new_table_weight, priors[length - 1].discount, seeds
        )

        dish_deficits = counts - tables, counts - customers
        keys, (parents, contexts) = unique_with_inverse(related_keys[length - 1])
        lower_order_deficits = [
            np.zeros(len(keys), np.int64),
            sum_by_group(parents, dish_deficits[0], len(keys)),
        ]
        lower_order_deficits += [
            sum_by_group(contexts, deficit, len(keys)) for deficit in dish_deficits
        ]
        return pa.Table.from_batches(
            [
                self._report(
                    row["block"], length, _hash_ngrams(words), dish_deficits[0]
                ),
                self._report(row["block"], length - 1, keys, *lower_order_deficits),
            ]
        )

    def _report(
        self, block: int, length: int, keys: np.ndarray, *deficits: np.ndarray
    ) -> pa.RecordBatch:
        """Pack the keys that have a nonzero deficit. The rest would not affect any sum."""
        has_deficit = np.any(deficits, axis=0)
        values = (row[has_deficit] for row in deficits)
        return packed.pieces(
            block, self.layout.shards(length), keys[has_deficit], *values
        )

    def _related(self, words: np.ndarray) -> list[np.ndarray]:
        """Return the keys of the suffixes of each dish and of its context, indexed by length.

        The dish itself is included except at the highest order, where customer counts are fixed.
        """
        length = len(words)
        suffix_starts = range(length, 0, -1)
        suffix_keys = [
            np.array([_hash_ngrams(words[i:]), _hash_ngrams(words[i - 1 : -1])])
            for i in suffix_starts
        ]
        return suffix_keys + [_hash_ngrams(words)[None]] * (length < self.layout.order)


def _sample_seating(
    counted: DataFrame, sampler: _GibbsSampler, burn_in: int, samples: int
) -> DataFrame:
    """Return one packed record per shard with the sampled deficits, in the model's value layout."""
    order = sampler.layout.order
    route = sampler.layout.route
    is_max_order = F.col("shard") >= sampler.layout.shards(order).start
    n_buckets = sampler.layout.final_shards // _SHARDS_PER_BLOCK
    blocks = materialize_bucketed(_build_dish_blocks(counted), "block", n_buckets)
    counts = stored(
        blocks.where(F.col("length") < order).mapInArrow(sampler.counts, packed.PIECES)
    )
    levels = {}
    for length in range(order, 0, -1):
        dishes = blocks.where(F.col("length") == length)
        levels[length] = dishes, stored(dishes.mapInArrow(sampler.ask, packed.PIECES))
    # The chain starts with no deficits, which corresponds to one table per customer.
    deficits, sample_dfs = {}, []
    for sweep in range(burn_in + samples):
        for length, (dishes, requests) in levels.items():
            seating = route.deliver(
                union_by_name(counts, *deficits.values()).where(~is_max_order)
            )
            responses = route.look_up(requests, seating)
            resampled = _apply_with_responses(
                dishes, responses, partial(sampler.reseat, sweep), packed.PIECES
            )
            deficits[length] = stored(
                resampled.where(~is_max_order | F.lit(sweep >= burn_in))
            )
        if sweep >= burn_in:
            sample_idx = F.when(is_max_order, 0).otherwise(sweep - burn_in)
            sample_dfs.append(
                union_by_name(*deficits.values()).withColumn("sample", sample_idx)
            )

    @F.arrow_udf("binary")
    def to_model_layout(payloads: pa.Array, sample_indices: pa.Array) -> pa.Array:
        def pack_sample(stats: np.ndarray, sample_idx: int) -> bytes:
            values = np.zeros((1 + samples * len(stats), stats.shape[1]), np.int64)
            values[1 + sample_idx :: samples] = stats
            return packed.pack(
                *values[: np.flatnonzero(values.any(axis=1)).max(initial=0) + 1]
            )

        unpacked = (packed.unpack(payload.as_py()) for payload in payloads)
        return pa.array(
            map(pack_sample, unpacked, sample_indices.to_pylist()), pa.binary()
        )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys, values = packed.sum_by_key(shard)
        record = {"keys": [packed.pack_keys(keys)], "values": [packed.pack(*values)]}
        return pa.table({"shard": shard["shard"][:1]} | record)

    sampled = route.deliver(
        union_by_name(*sample_dfs).withColumn(
            "values", to_model_layout("values", "sample")
        )
    )
    return sampled.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, keys binary, values binary"
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Scores a block of documents."""

    layout: _ModelLayout
    tokens: int
    vocabulary: int
    samples: int

    def ask(
        self, wave: int, waves: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            ngrams = _iter_ngrams(WordBlock.of_row(row), self.layout.order)
            for length, (words, _) in enumerate(ngrams):
                keys = _hash_ngrams(words)
                shards = self.layout.shards(length)
                lookup_keys = sorted_distinct(
                    keys[packed.assign_key_shards(keys, shards) % waves == wave]
                )
                yield packed.pieces(row["block"], shards, lookup_keys)

    def score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = WordBlock.of_row(rows.to_pylist()[0])
        key_indices = [
            _ngram_key_indices(*ngrams)
            for ngrams in _iter_ngrams(block, self.layout.order)
        ]
        values = [
            packed.gather_responses(responses, self.layout.shards(n))
            for n in range(len(key_indices))
        ]
        counts = values[1][0]
        unigram_probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        per_token = {
            "n_known": (counts > 0).astype(np.int64)[key_indices[1]],
            "unigram_score": np.log10(unigram_probs)[key_indices[1]],
            "score": np.log10(self._predict(values, key_indices)),
        }
        starts = segment_starts(block.lengths + 1)
        per_text = {
            name: np.add.reduceat(metric, starts) for name, metric in per_token.items()
        }
        return pa.table(
            {"doc_id": block.doc_ids, "n_tokens": block.lengths + 1} | per_text
        )

    def _predict(
        self, values: list[np.ndarray], key_indices: list[np.ndarray]
    ) -> np.ndarray:
        """Return each token's mean probability, given the values and key indices per length."""
        token_probs = np.empty(len(key_indices[0]))
        ngram_probs = [np.full(1, 1 / (self.vocabulary + 1))] * self.samples
        for length, prior in enumerate(self.layout.priors, 1):
            has_ngram = key_indices[length] >= 0
            token_idx = np.empty(values[length].shape[1], np.int32)
            token_idx[key_indices[length][has_ngram]] = np.flatnonzero(has_ngram)
            parents, contexts = (
                key_indices[length - 1][token_idx],
                key_indices[length - 1][token_idx - 1],
            )
            for sample_idx in range(self.samples):
                dish = self._seats(values[length], length, sample_idx, _AS_DISH)
                context_stats = self._seats(
                    values[length - 1], length - 1, sample_idx, _AS_CONTEXT
                )
                restaurant = [stat[contexts] for stat in context_stats]
                ngram_probs[sample_idx] = prior.predict(
                    dish, restaurant, ngram_probs[sample_idx][parents]
                )
            token_probs[has_ngram] = (sum(ngram_probs) / self.samples)[
                key_indices[length][has_ngram]
            ]
        return token_probs

    def _seats(
        self, values: np.ndarray, length: int, sample_idx: int, stat_slice: slice
    ) -> list:
        is_summed = length == self.layout.order
        deficits = (
            values[1:] / self.samples
            if is_summed
            else values[1 + sample_idx :: self.samples]
        )
        return [
            values[0] - deficit for deficit in [*deficits, *[0] * _SEATS][stat_slice]
        ]


def _apply_with_responses(
    blocks: DataFrame, responses: DataFrame, func, schema: str
) -> DataFrame:
    """Cogroup each block with its lookup responses and apply ``func`` to the pair."""
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )


def _iter_ngrams(
    block: WordBlock, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 0, yield n-grams as columns of words, and each token's column index.

    The index refers to the n-gram ending at that token, or is -1 if the token is too close to the
    start of its text.
    """
    vocabulary = np.append(block.vocabulary, _END)
    tokens = np.insert(
        block.tokens.astype("i4"), np.cumsum(block.lengths), len(block.vocabulary)
    )
    yield np.empty((0, 1), np.uint64), np.zeros(len(tokens), np.int8)
    yield vocabulary[None], tokens
    for length in range(2, order + 1):
        has_ngram = concat_ranges(2, block.lengths + 1) >= length
        ngrams = [np.roll(tokens, lag)[has_ngram] for lag in reversed(range(length))]
        yield vocabulary[np.array(ngrams)], has_ngram * has_ngram.cumsum(
            dtype=np.int32
        ) - 1


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash each column of words to a 64-bit key."""
    keys = np.zeros(words.shape[1], np.uint64)
    for row in words:
        keys = mix64(keys + GOLDEN_RATIO_64) + row
    return keys


def _ngram_key_indices(words: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the index of each token's n-gram in the sorted distinct keys, or -1 if it has none."""
    return np.append(unique_with_inverse(_hash_ngrams(words))[1], -1).astype("i4")[
        columns
    ]


def _unpack_dishes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    repeated = packed.unpack(row["repeated"])
    return repeated[0], repeated[1:].view(np.uint64)
