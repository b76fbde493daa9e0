"""Tests for BPE-dropout encoding, using SentencePiece parity and round-trip checks."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, supplied, with_conflicting_columns
from tests.support import collect_records, values
from tillworks.llm import jobs, pieces
from tillworks.llm.pieces import Vocabulary, decode_texts, encode_texts

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces \t\r\n",
    "<s></s><0x41>",
    "\0\ufeff",
    "𓀀 日本語 ǅ",
    " " * 99,
    "=" * 700,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary(model_file) -> Vocabulary:
    return Vocabulary(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    sample_texts = [row["text"] for row in supplied(data_dir, "documents", "sf0.001")]
    return [*sample_texts, *EDGE_CASE_TEXTS, sample_texts[0].replace(" ", "")]


def encode_to_ids(
    vocabulary: Vocabulary, texts: list[str], dropout: float
) -> list[list[int]]:
    keys = np.arange(len(texts))
    return vocabulary.encode(pa.array(texts, pa.string()), keys, dropout).to_pylist()


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    assert encode_to_ids(vocabulary, texts, 0) == library.encode(texts)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text() | st.text("▁ thea\n"), max_size=4), st.sampled_from([0, 0.3, 1])
)
def test_arbitrary_text_round_trips(vocabulary, library, input_texts, dropout):
    ids = encode_to_ids(vocabulary, input_texts, dropout)
    assert (
        vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
        == input_texts
    )
    assert [library.decode(piece_ids) for piece_ids in ids] == input_texts


def test_encoding_is_independent_of_batching(
    vocabulary, model_file, texts, monkeypatch
):
    batched_ids = encode_to_ids(vocabulary, texts[-30:], 0.2)
    monkeypatch.setattr(pieces, "_PLACE_BITS", 0)
    monkeypatch.setattr(pieces, "_BATCH_CHARS", 300)
    assert encode_to_ids(Vocabulary(model_file), texts[-30:], 0.2) == batched_ids


def test_merges_are_skipped_at_dropout_rate(vocabulary):
    for dropout in (0.1, 0.5, 1):
        (ids,) = encode_to_ids(vocabulary, [" ".join(["a"] * 20_000)], dropout)
        assert len(ids) / 20_000 - 1 == pytest.approx(dropout, abs=0.01)


def test_sample_documents_round_trip(spark, data_dir, library):
    expected = {row["doc_id"]: row["text"] for row in supplied(data_dir, "documents")}
    rows = collect_records(jobs.document_pieces(spark, str(data_dir / "sf0.01")))
    assert {row["doc_id"]: library.decode(row["piece_ids"]) for row in rows} == expected
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_encoding_handles_edge_cases_and_is_deterministic_per_seed(
    spark, vocabulary, texts
):
    rows = [
        texts[0],
        texts[0],
        None,
        "",
        "long ▁ text " * 100_000,
        (0, texts[0]),
        (None, "x"),
    ]
    corpus = with_conflicting_columns(documents(spark, rows))
    encoded_df = encode_texts(corpus, vocabulary)
    ids = values(encoded_df, "piece_ids", by="doc_id")
    assert ids[1] == ids[2] != ids[3] and ids[4:6] == [None, []]
    assert (
        values(encode_texts(corpus.coalesce(1), vocabulary), "piece_ids", by="doc_id")
        == ids
    )
    assert (
        values(encode_texts(corpus, vocabulary, seed=1), "piece_ids", by="doc_id")[1]
        != ids[1]
    )
    decoded_df = decode_texts(encoded_df.drop("text"), vocabulary).where("lossless")
    assert values(decoded_df, "doc_id", "text") == values(corpus, "doc_id", "text")
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()
