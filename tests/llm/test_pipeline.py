"""End-to-end tests for the corpus pipeline, using sample documents plus synthetic cases."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import documents, supplied, with_conflicting_columns
from tests.support import collect_records, values
from tillworks.sources.folders import materialize


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    tables = {
        name: supplied(data_dir, name) for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {row["doc_id"] for row in tables["labels"] if row["quality"]}
    lexicon = [
        word
        for row in tables["documents"]
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()
        if word.rstrip(".,").isalpha()
    ]
    rng = random.Random(0)
    clean, duplicate, contaminated, pii_text = (
        " ".join(rng.choices(lexicon, k=200)) for _ in range(4)
    )
    synthetic_docs = {
        "clean": clean,
        "junk": " | ".join(rng.choices(lexicon, k=100)),
        "original": duplicate,
        "copy": duplicate,
        "near copy": duplicate + " and the",
        "quoting": f"{contaminated} {tables['benchmark'][0]['text']}",
        "private": f"{pii_text} jo@mail.test",
    }
    ids = {name: doc_id for doc_id, name in enumerate(synthetic_docs, 10**6)}
    tables["documents"] += [
        {"doc_id": ids[name], "text": text} for name, text in synthetic_docs.items()
    ]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    rows = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    model_file = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = {row["doc_id"]: tokenizer.decode(row["piece_ids"]) for row in rows}
    # Words in no other retained document only co-occur with the email, so they are redacted too.
    other_text = " ".join(
        text for doc_id, text in texts.items() if doc_id != ids["private"]
    )
    common_words = set(re.findall(r"[^\W_]+", other_text.lower()))
    pii_text = re.sub(
        r"\w+",
        lambda m: m[0] if m[0].lower() in common_words else "[REMOVED]",
        pii_text,
    )
    assert {name: texts[doc_id] for name, doc_id in ids.items() if doc_id in texts} == {
        "clean": clean,
        "original": duplicate,
        "private": f"{pii_text} [EMAIL]",
    }
    assert 700 < len(rows) == len(set(texts.values()))


def test_stages_preserve_schema_and_handle_edge_cases(spark, data_dir):
    source = str(data_dir / "sf0.001")
    labels = {
        row["doc_id"]: row["quality"] for row in supplied(data_dir, "labels", "sf0.001")
    }
    rows = supplied(data_dir, "documents", "sf0.001")
    text = " ".join(
        next(row["text"] for row in rows if labels.get(row["doc_id"])).split()[::-1]
    )
    edge_cases = [
        None,
        "",
        f"{text} jo@mail.test",
        (2, f"{text} jo@mail.test"),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, edge_cases, n_chars=[7] * 5))
    empty_df = docs_df.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df, empty_df = (
            materialize(stage(spark, df, source)) for df in (docs_df, empty_df)
        )
        assert docs_df.dtypes == empty_df.dtypes == input_dtypes
    actual = values(docs_df, "doc_id", "n_chars", "text", "score", "spans")
    assert actual[:2] == [(0, 7, None, "mine", "mine"), (1, 7, "", "mine", "mine")]
    assert (
        len(actual) == 3
        and actual[2][2].endswith("[EMAIL]")
        and actual[2][1] == len(actual[2][2])
    )
    encode = corpus_pipeline.STAGES[-1][1]
    assert values(encode(spark, docs_df, source), "lossless") == [True] * 3
    assert encode(spark, empty_df, source).isEmpty()
