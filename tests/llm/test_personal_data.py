"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.llm.corpus import documents, supplied, with_conflicting_columns
from tests.support import collect_records, values
from tillworks.llm import jobs, steps
from tillworks.llm.personal_data import (
    GENERALISE_THRESHOLD,
    compute_disclosure_scores,
    sanitise,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    spans = (
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"]]


@pytest.fixture
def no_terms(spark):
    return spark.sql("SELECT '' AS term, 0D AS disclosure WHERE false")


def test_reports_all_pattern_spans_in_supplied_documents(spark, data_dir, capsys):
    texts = {row["doc_id"]: row["text"] for row in supplied(data_dir, "documents")}
    result = jobs.document_personal_data(spark, str(data_dir / "sf0.01"))
    rows = collect_records(result)
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        serialized = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s.startswith(tuple(PATTERNS))
        ] == serialized
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert (row["sanitised"] == texts[row["doc_id"]]) == (not spans)
        assert reference_spans(row["sanitised"]) == []
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_detected_spans_match_reference_patterns(spark, no_terms):
    parts = [
        *"a_@.+- (é😀0",
        "x@y.z",
        "1.2.3.4",
        "255",
        "256",
        "0000000000007",
        "99999999999",
    ]
    parts += [
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "..",
        "@b.c",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.0000000000007",
        "1.2.3.99999999999",
    ]
    rows = collect_records(sanitise(documents(spark, texts), no_terms))
    assert {span[0] for row in rows for span in get_span_tuples(row)} == set(PATTERNS)
    assert [
        row["text"]
        for row in rows
        if get_span_tuples(row) != reference_spans(row["text"])
    ] == []


def test_sanitise_handles_edge_cases(spark):
    expected = {
        None: None,
        "": "",
        "😀\ufeff a@b.test\ufeffé": "😀\ufeff [EMAIL]\ufeffé",
        "to me@10.0.0.1, or 10.0.0.2": "to [EMAIL], or [IP]",
        "x" * 500_000 + " a@b.test": "x" * 500_000 + " [EMAIL]",
        "1" * 500_000 + ", 1.2.3.4": "1" * 500_000 + ", [IP]",
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "ü a@b.test " * 30_000: "ü [EMAIL] " * 30_000,
    }
    rows = [*expected, (None, "a@b" + ".c" * 200_000), (1, "")]
    corpus = with_conflicting_columns(documents(spark, rows))
    disclosure_df = compute_disclosure_scores(corpus)
    result = collect_records(sanitise(corpus, disclosure_df.where("key IS NULL")))
    assert len(result) == len(rows)
    assert all(row["sanitised"] == expected[row["text"]] for row in result)
    # Every term here occurs only with its entity, so each is redacted from the text containing it.
    redacted = {
        raw: masked and re.sub("[a-z1éü]+", "[REMOVED]", masked)
        for raw, masked in expected.items()
    }
    result = collect_records(sanitise(corpus, disclosure_df))
    assert len(result) == len(rows)
    assert all(row["sanitised"] == redacted[row["text"]] for row in result)
    assert {row[name] for row in result for name in ("row", "key", "term", "a.b")} == {
        "mine"
    }
    empty_df = documents(spark, [])
    assert sanitise(empty_df, compute_disclosure_scores(empty_df)).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [steps.BROADCAST_BYTES, -1])
def test_removes_or_generalises_high_disclosure_terms(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", broadcast_bytes)
    verbs = ["ask", "call", "mail", "see"]
    texts = [f"{verb} Quillfeather of Umberton at q@x.test" for verb in verbs]
    texts += ["Umberton at night", "fenwort treats Greyfever", "greyfever? fenwort!"]
    texts += [f"{verb} one of us at night, treats" for verb in verbs * 10]
    corpus = documents(spark, texts)
    disclosure_df = compute_disclosure_scores(corpus, protected=["greyfever"])
    scores = dict(values(disclosure_df, "term", "disclosure"))
    size = len(texts) + 1
    assert scores["quillfeather"] == scores["fenwort"] == 1
    assert scores["umberton"] == pytest.approx(
        math.log(4 * size / (4 * 5)) / math.log(size / 4)
    )
    assert scores["of"] < 0.1

    result = sanitise(corpus, disclosure_df, protected=["greyfever"], generalise_at=0.9)
    rows = collect_records(result.orderBy("doc_id"))
    assert get_span_tuples(rows[0]) == [
        ("removed", 4, 16),
        ("generalised", 20, 28),
        ("email", 32, 40),
    ]
    assert [row["sanitised"] for row in rows[3:]] == [
        "see [REMOVED] of [NAME] at [EMAIL]",
        "[NAME] at night",
        "[REMOVED] treats [PROTECTED]",
        "[PROTECTED]? [REMOVED]!",
        *texts[7:],
    ]


def test_duplicate_texts_do_not_trigger_corpus_wide_redaction(spark):
    corpus = documents(
        spark, ["a marmot wrote to q@x.test"] * 200 + ["a marmot wrote to us"]
    )
    disclosure_df = compute_disclosure_scores(corpus)
    assert disclosure_df.where("key IS NULL").isEmpty()
    assert (
        sanitise(corpus, disclosure_df)
        .where("sanitised NOT LIKE 'a marmot wrote to %'")
        .isEmpty()
    )


def test_low_support_term_is_redacted_only_in_documents_with_its_entity(spark):
    texts = ["Quillfeather q@x.test"] * 50 + [
        "Quillfeather sings",
        "ask Fenwort f@x.test",
    ]
    corpus = documents(spark, texts + ["ask us"] * 100)
    result = sanitise(
        corpus, compute_disclosure_scores(corpus, min_disclosure=GENERALISE_THRESHOLD)
    )
    assert set(values(result, "sanitised")) == {
        "[NAME] [EMAIL]",
        "Quillfeather sings",
        "ask [REMOVED] [EMAIL]",
        "ask us",
    }


@pytest.mark.parametrize("near", [0, 2])
def test_term_is_redacted_regardless_of_distance_from_entity(spark, near):
    filler = "the parcel left on day 12 " * 10
    texts = ["Quillfeather q@x.test"] * near + [f"Quillfeather {filler}q@x.test"] * (
        3 - near
    )
    corpus = documents(spark, texts + [filler] * 20)
    result = values(
        sanitise(corpus, compute_disclosure_scores(corpus)), "doc_id", "sanitised"
    )
    assert result[2:4] == [(2, f"[REMOVED] {filler}[EMAIL]"), (3, filler)]


def test_pruning_frequent_terms_keeps_all_terms_meeting_threshold(spark):
    rng = random.Random(0)
    texts = [
        f"name{n % 30} word{rng.randrange(60)} p{n % 30}@x.test" for n in range(150)
    ]
    texts += [f"name{rng.randrange(30)} word{rng.randrange(60)}" for _ in range(60)]
    corpus = documents(spark, texts)
    full_df = compute_disclosure_scores(corpus)
    pruned_df = compute_disclosure_scores(corpus, min_disclosure=0.9)
    assert values(pruned_df, *full_df.columns) == values(
        full_df.where("disclosure >= .9"), *full_df.columns
    )
    assert not pruned_df.where("disclosure < 0.92").isEmpty()
