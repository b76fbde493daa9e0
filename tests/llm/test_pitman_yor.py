"""Tests for the Pitman-Yor language model against naive counts, enumeration and closed forms.

Customers, tables, dishes and seatings are Chinese restaurant process terms.
"""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, supplied, with_conflicting_columns, words
from tests.support import collect_records, values
from tillworks.llm import jobs, packed, pitman_yor
from tillworks.llm.pitman_yor import fit_pitman_yor, score_texts
from tillworks.llm.seating import PitmanYorPrior, sample_tables
from tillworks.sources.folders import materialize

END = None


def tokens(text: str | None) -> list:
    return [*words(text), END]


def test_sample_documents_have_exact_counts_and_beat_unigram_baseline(spark, data_dir):
    tokens_by_id = {
        row["doc_id"]: tokens(row["text"]) for row in supplied(data_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out
        for token in tokens_by_id[doc_id]
    )
    rows = collect_records(jobs.document_perplexity(spark, str(data_dir / "sf0.01")))
    assert sorted(row["doc_id"] for row in rows) == sorted(tokens_by_id)
    total = counts.total()
    for row in rows:
        doc_tokens = tokens_by_id[row["doc_id"]]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row["held_out"] == (row["doc_id"] in held_out)
        assert (row["n_tokens"], row["train_tokens"]) == (len(doc_tokens), total)
        assert row["n_known"] == sum(token in counts for token in doc_tokens)
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(doc_tokens))
        )
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_trigram_scores_match_kneser_ney_with_one_table_per_ngram(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(7))) for _ in range(40)] + [
        None
    ]
    prior = PitmanYorPrior(1e-9, 1e-9)
    ngram_counts = Counter()

    def extract_ngrams(text: str | None) -> list[tuple]:
        padded = (END, *tokens(text))
        return [padded[max(end - 3, 0) : end] for end in range(2, len(padded) + 1)]

    def add_ngram(ngram: tuple) -> None:
        ngram_counts[ngram] += 1
        if ngram_counts[ngram] == 1 and len(ngram) > 1:
            add_ngram(ngram[1:])

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / 7
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        discounted_count = ngram_counts[ngram] - prior.discount * (
            ngram in ngram_counts
        )
        backoff_mass = (
            prior.strength + prior.discount * len(context_counts)
        ) * probability(ngram[1:])
        return (discounted_count + backoff_mass) / (
            prior.strength + sum(context_counts)
        )

    for text in texts:
        for ngram in extract_ngrams(text):
            add_ngram(ngram)
    model = fit_pitman_yor(
        with_conflicting_columns(documents(spark, texts)), [prior] * 3, 0, 2
    )
    rows = [
        *enumerate([*texts, "", "a NEW b\te", "a b c " * 100_000]),
        (None, "a"),
        (0, texts[0]),
    ]
    scored_df = score_texts(with_conflicting_columns(documents(spark, rows)), model)
    expected = {
        doc_id: sum(
            n * math.log10(probability(ngram))
            for ngram, n in Counter(extract_ngrams(text)).items()
        )
        for doc_id, text in rows
    }
    scores = values(scored_df, "doc_id", "score")
    assert len(scores) == len(rows)
    assert dict(scores) == pytest.approx(expected, rel=1e-7)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_sampled_probabilities_sum_to_one_and_are_independent_of_routing(
    spark, monkeypatch
):
    # With a one-word vocabulary, every text is a sequence of that word and the unknown token. A few
    # scores then determine the Markov chain over the start, word and unknown states, which must
    # terminate with probability 1.
    corpus = documents(spark, ["a " * length for length in (0, 0, 1, 1, 2, 3, 5, 400)])
    probe_df = documents(spark, ["", "a", "a a", "x", "x x", "a x", "x a"])

    def fit_and_predict(train_df) -> list[float]:
        model = fit_pitman_yor(
            train_df,
            [PitmanYorPrior(0.5, 1.0), PitmanYorPrior(0.7, 2.0)],
            burn_in=1,
            samples=1,
        )
        return [
            10**score
            for score in values(score_texts(probe_df, model), "score", by="doc_id")
        ]

    empty, a, aa, x, xx, ax, xa = probabilities = fit_and_predict(corpus)
    monkeypatch.setattr(packed, "SHARD_KEYS", 20)
    monkeypatch.setattr(packed, "MAX_PIECES", 3)
    assert packed.Route.for_keys(spark, 140).relays == 1
    assert fit_and_predict(corpus.coalesce(1)) == probabilities
    exit_a, exit_x = 1 - aa / a, 1 - xx / x
    non_empty = (a * exit_x + x * exit_a + ax + xa) / (
        exit_a * exit_x - ax * xa / (a * x)
    )
    assert empty + non_empty == pytest.approx(1, rel=1e-9)


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = fit_pitman_yor(documents(spark, []), burn_in=0, samples=1)
    scored_df = score_texts(documents(spark, ["a b", None]), model)
    assert values(scored_df, "n_tokens", "n_known", "score") == [(1, 0, 0), (3, 0, 0)]


def test_cogroups_shuffle_only_requests_and_responses_not_stored_blocks(
    spark, monkeypatch
):
    plans, original_stored = [], pitman_yor.stored

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    def count_shuffles(key: str) -> list[int]:
        cogroup_plans = (plan for plan in plans if "CoGroups" in plan)
        return [
            plan.count(f"Exchange hashpartitioning({key}") for plan in cogroup_plans
        ]

    monkeypatch.setattr(pitman_yor, "stored", capture_plan)
    corpus = documents(spark, ["a b a b", "b a b"])
    score_texts(corpus, fit_pitman_yor(corpus, burn_in=0, samples=1), waves=1)
    # One count per step: resample bigrams, resample unigrams, query the model, score the texts.
    assert count_shuffles("block") == [1, 1, 0, 1]
    assert count_shuffles("shard") == [2, 2, 1, 0]


def test_bucketing_preserves_scores_of_null_empty_and_duplicate_rows(
    spark, monkeypatch
):
    rows = [
        (1, "a b a b"),
        (1, "a b a b"),
        (1, "b c"),
        (None, "a b"),
        (2, None),
        (3, ""),
        (4, " "),
    ]

    def compute_scores() -> list[tuple]:
        corpus = documents(spark, rows)
        scored_df = score_texts(corpus, fit_pitman_yor(corpus, burn_in=0, samples=1))
        return values(scored_df, *scored_df.columns)

    bucketed_scores = compute_scores()
    monkeypatch.setattr(
        "tillworks.llm.steps.materialize_in_buckets",
        lambda df, key, buckets, **kwargs: materialize(df, **kwargs),
    )
    assert len(bucketed_scores) == len(rows)
    assert bucketed_scores == compute_scores()


def test_ngrams_with_one_table_per_customer_emit_no_seating_updates(spark):
    corpus = documents(spark, ["a b c a b c", "a b c", None, None])
    model = fit_pitman_yor(
        corpus, [PitmanYorPrior(0.5, 1e15)] * 2, burn_in=0, samples=1
    )
    assert all(packed.unpack(chunk).any() for chunk in values(model.grams, "values"))
    # A prior this strong is uniform over the three words, the end token and the unknown token.
    assert values(score_texts(corpus, model), "perplexity") == pytest.approx([5] * 4)


def sample_table_counts(
    customers: int, new_table: float, discount: float, num_samples: int
) -> np.ndarray:
    seeds = np.arange(num_samples, dtype=np.uint64)
    return sample_tables(
        np.full(num_samples, customers),
        np.full(num_samples, new_table),
        discount,
        seeds,
    )


def test_table_count_distribution_matches_enumerated_seatings():
    new_table, discount, seatings = 1.3, 0.6, [([], 1.0)]
    for _ in range(5):
        seatings = [(sizes + [1], weight * new_table) for sizes, weight in seatings] + [
            (sizes[:i] + [size + 1] + sizes[i + 1 :], weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    expected = np.bincount(
        [len(sizes) for sizes, _ in seatings], [w for _, w in seatings]
    )
    actual = np.bincount(sample_table_counts(5, new_table, discount, 100_000))
    assert actual / actual.sum() == pytest.approx(expected / expected.sum(), abs=0.005)


@pytest.mark.parametrize(
    "new_table, discount", [(0.5, 0.9), (30, 0.5), (200, 0.9), (9_000, 0.7)]
)
def test_table_counts_for_frequent_ngram_approximate_exact_distribution(
    new_table, discount
):
    customers, logits = 600, np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_logits = logits + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        logits = np.logaddexp(
            [*existing_table_logits, -np.inf], [-np.inf, *logits + np.log(new_table)]
        )
    weights = np.exp(logits - logits.max())
    table_counts = np.arange(1, customers + 1)
    mean = np.average(table_counts, weights=weights)
    std = np.average((table_counts - mean) ** 2, weights=weights) ** 0.5
    samples = sample_table_counts(customers, new_table, discount, 3_000)
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std)
    assert samples.std() == pytest.approx(std, rel=0.1)
