"""Tests for rendezvous sharding: balance, minimal reassignment and contiguous slots."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, supplied, with_conflicting_columns
from tests.support import collect_records, settings, values
from tillworks.llm import jobs
from tillworks.llm.sharding import assign_shards, shard_for_key, write_shards


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = sorted(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_shards_sample_documents(spark, data_dir, capsys):
    texts = {
        row["doc_id"]: row["text"].encode() for row in supplied(data_dir, "documents")
    }
    sharded_df = jobs.document_shards(spark, str(data_dir / "sf0.01"))
    rows = collect_records(sharded_df)
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert {row["shard"] for row in rows} == set(range(8))
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_contiguous_slots(rows)
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    layouts = {"now": [1, 2, 5], "grown": [1, 2, 5, 2], "drained": [1, 0, 5]}
    shard_cols = (
        shard_for_key("id", weights).alias(name) for name, weights in layouts.items()
    )
    rows = collect_records(spark.range(40_000).select(*shard_cols))
    for name, weights in layouts.items():
        fractions = [
            sum(row[name] == shard for row in rows) / 40_000
            for shard in range(len(weights))
        ]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(row["grown"] in (row["now"], 3) for row in rows)
    assert all((row["drained"] != row["now"]) == (row["now"] == 1) for row in rows)


def test_slots_are_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    corpus = documents(spark, ["text"] * 500)
    sharded_df = assign_shards(corpus, [1, 1])
    assignments = values(sharded_df, "shard", "slot", "doc_id")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        resharded_df = assign_shards(corpus.coalesce(1), [1, 1])
        assert values(resharded_df, "shard", "slot", "doc_id") == assignments
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for *_, doc_id in assignments]


def test_rows_with_same_key_share_a_shard_and_get_distinct_slots(spark):
    corpus = documents(spark, ["hot"] * 200 + [f"cold {n}" for n in range(100)])
    rows = collect_records(assign_shards(corpus, [1, 2], key="text", row_id="doc_id"))
    assert len({row["shard"] for row in rows if row["text"] == "hot"}) == 1
    assert_contiguous_slots(rows)


def test_sharding_handles_edge_cases(spark, tmp_path):
    rows = [None, "", "é" * 1_000_000, (1, ""), (None, "a"), (None, "b")]
    corpus = with_conflicting_columns(documents(spark, rows))
    actual = collect_records(assign_shards(corpus, [1, 1]))
    assert (
        len(actual) == 6 and len({(row["doc_id"], row["shard"]) for row in actual}) == 4
    )
    assert {row[name] for row in actual for name in ("key", "count", "a.b")} == {"mine"}
    assert_contiguous_slots(actual)
    assert assign_shards(documents(spark, []), [1]).isEmpty()
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    sizes = values(jobs.document_shards(spark, str(tmp_path)), "size", "text_crc32")
    assert sizes[:3] == [(1, 0)] * 3 and sizes[-1][0] == 2_000_001


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)
