"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    random_text,
    supplied,
    with_conflicting_columns,
    words,
)
from tests.support import collect_records, values
from tillworks.llm import decontamination, jobs
from tillworks.llm.decontamination import drop_contaminated, find_contamination, winnow

WORD_PATTERN = r"[0-9a-z\x80-\U0010ffff]+"


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def build_reference_matcher(items: list[tuple], window: int):
    """Build a matcher that returns a text's word count, matched positions and sorted item ids."""
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text, WORD_PATTERN)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + window]), set()).add(
                item_id
            )
    ngram_lengths = {len(ngram) for ngram in ngram_index}

    def search(text: str | None) -> tuple[int, list[int], list[str]]:
        tokens = words(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        return len(tokens), sorted(hit_positions), sorted(map(str, item_ids - {None}))

    return search


def test_matches_reference_on_supplied_documents(spark, data_dir):
    search = build_reference_matcher(
        [tuple(row.values()) for row in supplied(data_dir, "benchmark")], 13
    )
    expected = []
    for row in supplied(data_dir, "documents"):
        n_words, hits, item_ids = search(row["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hits) and 20 * len(hits) >= n_words
        expected.append(
            (row["doc_id"], n_words, len(hits), len(item_ids), digest, is_contaminated)
        )
    result = jobs.document_contamination(spark, str(data_dir / "sf0.01"))
    assert values(result, *result.columns) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("window, bitmap_bits", [(13, 2**26), (6, 64)])
def test_finds_all_matching_windows_with_small_vocabulary(
    spark, monkeypatch, window, bitmap_bits
):
    # The small bitmap saturates and passes every fingerprint, simulating a very large benchmark.
    monkeypatch.setattr(decontamination, "_BITMAP_BITS", bitmap_bits)
    rng = random.Random(window)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAÉ") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    lengths = [8, 9, 11, 12, 13, 14, 20, 30, 40, 13]
    items = list(enumerate([*map(make_text, lengths), "7", "x y", "a " * 15]))
    items += [(20, None), (21, "?!"), (None, "p q r"), items[4], (100, items[5][1])]
    texts = [make_text(rng.randrange(60)) for _ in range(200)] + [
        text for _, text in items
    ]
    texts += ["x", "y", "x 7 y", f"{random_text(rng, 200_000)} {items[8][1]}"]
    rows = [*texts, (None, "x y"), (0, texts[0])]
    corpus = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    result = find_contamination(
        with_conflicting_columns(corpus), with_conflicting_columns(benchmark_df), window
    )
    result = collect_records(result)
    search = build_reference_matcher(items, window)
    assert len(result) == len(rows)
    for row in result:
        n_words, hits, item_ids = search(
            "x y" if row["doc_id"] is None else texts[row["doc_id"]]
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hits),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == hits


def test_winnowing_density_is_about_two_sevenths():
    hashes = np.random.default_rng(0).integers(2**63, size=50_000).astype(np.uint64)
    selected, _ = winnow(hashes, np.arange(len(hashes) - 12), 13)
    assert len(set(selected)) / len(hashes) == pytest.approx(2 / 7, abs=0.01)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        "x y" + " w" * 38,
        "x y" + " w" * 39,
        None,
        (None, "x y"),
        (None, "w"),
        (0, "w"),
    ]
    corpus = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(corpus, benchmark(spark, ["x y"]))
    assert clean_df.columns == corpus.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, "w"),
        (0, "w"),
        (1, rows[1]),
        (2, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    result = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert values(result, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
    assert find_contamination(documents(spark, []), benchmark(spark, ["a"])).isEmpty()
