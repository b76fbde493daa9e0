"""Test approximate nearest-neighbour search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import supplied, with_conflicting_columns
from tests.support import values
from tillworks.llm import jobs
from tillworks.llm.kd_tree import GaussianProjection, KDTreeShard, chi_square_quantile
from tillworks.llm.neighbours import build_index, find_nearest_neighbours

COLUMNS = "query_id", "rank", "vec_id", "score"


def embeddings(spark, pairs):
    ids = [vec_id for vec_id, _ in pairs]
    vectors = [vector for _, vector in pairs]
    dtype = pa.list_(pa.float32())
    table = pa.table(
        {"vec_id": pa.array(ids, pa.int64()), "embedding": pa.array(vectors, dtype)}
    )
    return spark.createDataFrame(table)


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that the returned ranks and scores are correct."""
    vectors, hits = vectors.astype(float), 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(ids) - {query_id}) == k
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda i: (-scores[i], i))
        hits += len(set(ids) & set(true_top_k))
    return hits / (k * len(query_ids))


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 16))
    vectors = centroids[rng.integers(30, size=count)] + 0.1 * rng.standard_normal(
        (count, 16)
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_recall_on_supplied_embeddings(spark, data_dir):
    rows = sorted(
        supplied(data_dir, "embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    results = values(
        jobs.embedding_neighbours(spark, str(data_dir / "sf0.1")), *COLUMNS
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert len(results) == len(rows)
    assert recall(results, vectors, range(0, len(rows), 20), 20) >= 0.95


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    vectors = (
        generate_clustered_vectors(1_500)
        * np.linspace(0.8, 1.2, 1_500, dtype=np.float32)[:, None]
    )
    vectors[::3] = vectors[-1]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, shard_values=16 * 60, sample_rows=500)
    assert max(values(index.rows.groupBy("shard").count(), "count")) < 90
    assert index.rows.count() == 1_500
    results = values(
        find_nearest_neighbours(df.where("vec_id % 5 = 0"), index, k=10), *COLUMNS
    )
    assert recall(results, vectors, range(0, 1_500, 5), 10) >= 0.95


def test_early_termination_skips_most_vectors_on_clustered_data():
    vectors = generate_clustered_vectors(20_000).astype(float)
    shard = KDTreeShard(
        np.arange(20_000), vectors, GaussianProjection.draw(16, 1.0, 10, 0.95, seed=0)
    )
    query_rows, ids, _ = shard.search(
        np.arange(50), vectors[:50], np.full(50, -math.inf), 10
    )
    true_top_k = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean([vec_id in true_top_k[row] for row, vec_id in zip(query_rows, ids)])
        >= 0.95
    )
    assert shard.verified < 0.2 * 50 * 20_000


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 10) == pytest.approx(18.307, abs=1e-3)
    assert chi_square_quantile(0.99, 2) == pytest.approx(9.210, abs=1e-3)


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [2, 5]),
        (3, [2, 5]),
        (4, [-1]),
        (4, [-3, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [9, None], [9, math.nan], [9, math.inf]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9, 9])]
    df = with_conflicting_columns(embeddings(spark, rows))
    results = find_nearest_neighbours(df.where("vec_id NOT IN (2, 3)"), build_index(df))
    assert values(results, *COLUMNS) == [
        *[(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)],
        *[(4, 1, 1, -1), (4, 2, 2, -2), (4, 3, 3, -2)],
    ]
    assert find_nearest_neighbours(df, build_index(embeddings(spark, []))).isEmpty()
