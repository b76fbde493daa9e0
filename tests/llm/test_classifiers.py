"""Test the language, quality and toxicity classifiers on holdout data and edge cases."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    labels,
    random_text,
    supplied,
    with_conflicting_columns,
)
from tests.support import collect_records, values
from tillworks.llm import jobs
from tillworks.llm.languages import (
    NgramSpectrum,
    fit_language_model,
    identify_languages,
)
from tillworks.llm.quality import iter_feature_buckets, fit_quality_model, score_quality
from tillworks.llm.sampling import stratified_sample
from tillworks.llm.toxicity import fit_toxicity_model, score_toxicity


def get_holdout_predictions(
    rows, truth: dict, fold: int, n_folds: int, column: str
) -> list[tuple]:
    """Validate the split and scores, then return (actual, predicted) for labelled holdout rows."""
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )
        assert 0 <= row["score"] <= 1
    held_out = (row for row in rows if row["held_out"] and row["doc_id"] in truth)
    return [(truth[row["doc_id"]], row[column]) for row in held_out]


def class_recall(pairs: list[tuple], label) -> float:
    return np.mean(
        [predicted == actual for actual, predicted in pairs if actual == label]
    )


def test_stratified_sample_respects_limits_and_keeps_minority_class(spark):
    corpus = documents(
        spark, ["x" * 10] * 300 + [(0, "x" * 10), (None, "y"), (300, None)]
    )
    label_df = labels(
        spark, [*((i, int(i < 3)) for i in range(302)), (0, 1), (None, 1), (5, None)]
    )
    sample = stratified_sample(corpus, label_df, max_rows=40, max_chars=10**6)
    assert values(sample.rows.groupBy("label").count(), "label", "count") == [
        (0, 20),
        (1, 3),
    ]
    char_limited = stratified_sample(corpus, label_df, max_rows=40, max_chars=90)
    assert values(char_limited.rows.groupBy("label").count(), "label", "count") == [
        (0, 5),
        (1, 3),
    ]


def test_language_recall_on_holdout_set(spark, data_dir):
    rows = collect_records(jobs.document_languages(spark, str(data_dir / "sf0.01")))
    truth = {row["doc_id"]: row["lang"] for row in supplied(data_dir, "documents")}
    pairs = get_holdout_predictions(rows, truth, 0, 5, "lang_pred")
    assert len(rows) == len(truth)
    assert all(
        class_recall(pairs, language) >= 0.95 for language in set(truth.values())
    )


def test_language_model_matches_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    def kernel(left: str, right: str) -> float:
        a, b = (
            {
                f" {text} "[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(text) + 3 - n)
            }
            for text in (left, right)
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    rng = random.Random(0)
    texts = [random_text(rng, 5, alphabet) for alphabet in ["abcde", "defgh"] * 5]
    train_texts = texts[:6]
    test_texts = texts[6:]
    langs = ["one", "two"]
    train_df = documents(spark, train_texts, lang=langs * 3)
    model = fit_language_model(
        train_df, NgramSpectrum(longest=3, bits=20), landmarks=6, ridge=0.1
    )
    gram = np.array([[kernel(a, b) for b in train_texts] for a in train_texts])
    coefficients = np.linalg.solve(gram + 0.1 * np.eye(6), np.tile(np.eye(2), (3, 1)))
    expected = (
        np.array([[kernel(a, b) for b in train_texts] for a in test_texts])
        @ coefficients
    )
    actual = collect_records(
        identify_languages(documents(spark, test_texts), model).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in actual] == [
        langs[i] for i in expected.argmax(axis=1)
    ]
    assert [row["score"] for row in actual] == pytest.approx(
        expected.max(axis=1), abs=1e-3
    )


def test_language_identification_handles_edge_cases(spark):
    rng = random.Random(1)
    alphabets = {"latin": "abcde", "greek": "αβγδε"}
    texts = [random_text(rng, 30, alphabets[lang]) for lang in [*alphabets] * 4]
    edge_cases = [
        (0, texts[0]),
        (None, texts[1]),
        (9, None),
        (10, "12 34"),
        (11, "abc"),
    ]
    langs = [*alphabets] * 4 + ["latin", "latin", "other", "greek", None]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, texts + edge_cases, lang=langs))
    )
    assert model.languages == ["greek", "latin"]

    rows = [
        None,
        "",
        "12 + 3!",
        "ΑΒΓ ΔΕ",
        "7 " * 200_000 + texts[1],
        (None, "abc"),
        (3, "ΑΒΓ ΔΕ"),
    ]
    result = identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    predicted = values(result, "doc_id", "lang_pred", "score", "label")
    assert [row[1] for row in predicted] == ["latin", *["und"] * 3, *["greek"] * 3]
    assert predicted[1] == (0, "und", 0, "mine")
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_or_single_class_training_data_gives_constant_predictions(spark):
    corpus = documents(spark, ["a b", "c d"], lang=["x", "y"])
    no_labels = labels(spark, [])
    languages = identify_languages(corpus, fit_language_model(corpus.limit(0)))
    assert values(languages, "lang_pred", "score") == [("und", 0)] * 2
    assert (
        values(score_quality(corpus, fit_quality_model(corpus, no_labels)), "score")
        == [0.5] * 2
    )
    assert (
        values(score_toxicity(corpus, fit_toxicity_model(corpus, no_labels)), "score")
        == [0] * 2
    )
    single_class_model = fit_quality_model(corpus, labels(spark, [(0, 1)]))
    assert values(score_quality(corpus, single_class_model), "score") == pytest.approx(
        [1, 1]
    )


def test_quality_recall_on_holdout_set(spark, data_dir):
    rows = collect_records(jobs.document_quality(spark, str(data_dir / "sf0.01")))
    truth = {row["doc_id"]: row["quality"] for row in supplied(data_dir, "labels")}
    pairs = get_holdout_predictions(rows, truth, 0, 5, "predicted")
    assert class_recall(pairs, 1) >= 0.98 and class_recall(pairs, 0) >= 0.9
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)


def test_quality_scoring_handles_edge_cases(spark):
    # Simulate low-quality text by repeating every word.
    def repeat_words(text: str) -> str:
        return " ".join(word for word in text.split() for _ in range(5))

    rng = random.Random(2)
    texts = [random_text(rng, 40) for _ in range(60)] + [
        repeat_words(random_text(rng, 8)) for _ in range(20)
    ]
    label_rows = [*((i, int(i < 60)) for i in range(80)), (None, 0), (3, None), (4, 7)]
    train_df = with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, "x")])
    )
    model = fit_quality_model(train_df, labels(spark, label_rows), steps=2_000)

    good = random_text(rng, 40)
    bad = repeat_words(random_text(rng, 10, "xyzw"))
    mostly_bad = f"{random_text(rng, 20_000)} {repeat_words(random_text(rng, 60_000))}"
    rows = [good, bad, mostly_bad, None, "", " \n", (None, good), (1, bad)]
    result = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    scores = values(result, "score", by="doc_id")
    assert scores[0] == scores[1] > 0.7
    assert scores[2] == scores[3] < 0.3 and scores[4] < 0.3
    assert scores[5:] == [0.75] * 3
    mean_embedding = model.embeddings[
        np.concatenate(list(iter_feature_buckets(good)))
    ].mean(axis=0)
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    assert scores[1] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_toxicity_recall_on_holdout_set(spark, data_dir):
    rows = collect_records(jobs.document_toxicity(spark, str(data_dir / "sf0.1")))
    truth = {
        row["doc_id"]: row["toxic"] for row in supplied(data_dir, "labels", "sf0.1")
    }
    pairs = get_holdout_predictions(rows, truth, 1, 3, "predicted")
    assert class_recall(pairs, 1) >= 0.88 and class_recall(pairs, 0) >= 0.98
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)


def test_locates_toxic_sentences_using_only_document_labels(spark):
    # Synthetic texts in which the invented word 'grobnik' is the toxic term.
    rng = random.Random(3)
    vocabulary = random_text(rng, 30).split()

    def make_clean_text(num_sentences: int) -> str:
        return " ".join(
            " ".join(rng.choices(vocabulary, k=6)) + "." for _ in range(num_sentences)
        )

    def make_toxic_sentence() -> str:
        return f"{rng.choice(vocabulary)} Grobnik {rng.choice(vocabulary)}!"

    texts = [
        f"{make_clean_text(3)} {make_toxic_sentence()} {make_clean_text(3)}"
        for _ in range(20)
    ]
    texts += [make_clean_text(7) for _ in range(60)]
    label_rows = [*((i, int(i < 20)) for i in range(81)), (None, 1), (0, 1), (30, None)]
    train_df = with_conflicting_columns(documents(spark, [*texts, None, (0, texts[0])]))
    model = fit_toxicity_model(train_df, labels(spark, label_rows))

    toxic = make_toxic_sentence()
    long_text = "İ 😀. " + make_clean_text(20_000)
    rows = [
        f"{long_text} {toxic} {make_clean_text(2)}",
        long_text,
        None,
        "",
        (None, toxic),
        (4, toxic),
        (4, toxic),
    ]
    result = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    result = collect_records(
        result.select("doc_id", "text", "score", "sentences").orderBy("doc_id")
    )
    assert [row["score"] >= 0.7 for row in result] == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    flagged = [
        [row["text"][s["start"] : s["end"]] for s in row["sentences"]] for row in result
    ]
    assert flagged == [[toxic], [toxic], [], [], [], [toxic], [toxic]]
    assert result[3]["score"] == result[4]["score"] == model.leak
    assert score_toxicity(documents(spark, []), model).isEmpty()

    prediction = model.judge(f"{toxic} {toxic}", threshold=0)
    clean_probability = np.prod([1 - score for *_, score in prediction["sentences"]])
    assert prediction["score"] == pytest.approx(
        1 - (1 - model.leak) * clean_probability
    )
