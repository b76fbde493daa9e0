"""Tests for account linking and product PageRank against in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.crowded_shop import generate_shop_tables
from tests.support import run_sql, settings, stored_rows, values
from tillworks.operators import graphs
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.joins import ROWS_PER_TASK_CONF
from tillworks.plans.access import linked_accounts
from tillworks.plans.access_sql import MATCH_SIGNINS
from tillworks.plans.shared_sql import DISTINCT_REQUESTS_CTE, number
from tillworks.plans.traffic import product_browse_rank


def reference_connected_components(nodes, groups) -> dict:
    """Map each node to the smallest node in its component, treating each group as a clique."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for group in groups:
            min_label = min(labels[node] for node in group)
            changed |= any(labels[node] != min_label for node in group)
            labels.update(dict.fromkeys(group, min_label))
    return labels


def reference_pagerank(nodes: list, weights: dict) -> np.ndarray:
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


@pytest.fixture(params=["supplied", "crowded"])
def source(request, data_dir, shop) -> str:
    return (
        str(data_dir / "sf0.01")
        if request.param == "supplied"
        else shop(**generate_shop_tables(5))
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(0).sample(range(1_000, 1_500), 500)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9_999, n) for n in range(2_000, 4_000)] + [(-5, -5), (0, 1)]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    assert values(components_df, "node", "root") == [
        *((n, 0) for n in range(1, 301)),
        *((n, 1_000) for n in range(1_001, 1_500)),
        *((n, 2_000) for n in [*range(2_001, 4_000), 9_999]),
    ]


def test_accounts_are_linked_by_sessions_emails_and_tokens(spark, source):
    users = stored_rows(source, "users")
    groups = defaultdict(set)
    for user in users:
        groups["email", (user["email"] or "").lower()].add(user["id"])
        groups["token", user["token"] or ""].add(user["id"])
    for _, session_id, outcome, user_id in run_sql(source, MATCH_SIGNINS)[1]:
        if outcome == "ok":
            groups["session", session_id].add(user_id)
    linked_groups = [group for (_, value), group in groups.items() if value != ""]
    labels = reference_connected_components(
        [user["id"] for user in users], linked_groups
    )
    sizes = Counter(labels.values())
    expected = sorted((id, group, sizes[group]) for id, group in labels.items())
    assert (
        values(linked_accounts(spark, source), "user_id", "group_id", "group_size")
        == expected
    )


def test_product_pagerank_is_within_one_percent_of_reference(spark, source):
    ids = sorted(row["id"] for row in stored_rows(source, "products"))
    views_sql = f"""WITH {DISTINCT_REQUESTS_CTE} SELECT session_id, {number("query['id']")} FROM request
        WHERE page = 'product' ORDER BY seq"""
    last_viewed = {}
    transitions = set()
    catalog_ids = set(ids)
    for session_id, id in run_sql(source, views_sql)[1]:
        if id in catalog_ids:
            transitions.add((session_id, last_viewed.get(session_id, id), id))
            last_viewed[session_id] = id
    weights = Counter((src, dst) for _, src, dst in transitions if src != dst)
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*weights))

    ranked_df = product_browse_rank(spark, source)
    assert values(ranked_df, "product_id", "in_edges", "out_edges") == [
        (id, in_degree[id], out_degree[id]) for id in ids
    ]
    scores = values(ranked_df, "score", by="product_id")
    assert scores == pytest.approx(reference_pagerank(ids, weights), rel=0.01)
    assert sum(scores) == pytest.approx(1)


def test_pagerank_stays_accurate_with_a_rank_sink(spark):
    weights = {(0, 1): 1, (1, 0): 1, (2, 0): 1, (2, 99): 3} | {
        (n, 2): 1 for n in range(3, 60)
    }
    edges = [
        {"source": src, "node": dst, "weight": weight}
        for (src, dst), weight in weights.items()
    ]
    scores_df = page_rank(
        spark.range(100).toDF("node"),
        spark.createDataFrame(pa.Table.from_pylist(edges)),
    )
    expected = reference_pagerank(list(range(100)), weights)
    assert values(scores_df, "score", by="node") == pytest.approx(expected, rel=0.01)


def test_pagerank_bounds_edge_block_size_when_a_hub_has_most_edges(spark, monkeypatch):
    weights = {(0, n): 1 + n % 3 for n in range(1, 600)} | {
        (n, 0): 2 for n in range(1, 600, 7)
    }
    weights |= {(1, n): 1 for n in range(2, 80)} | {
        (n, n + 1): 1 for n in range(100, 200)
    }
    edges = [
        {"source": src, "node": dst, "weight": weight}
        for (src, dst), weight in weights.items()
    ]
    captured_blocks, original_walk = [], graphs._walk
    monkeypatch.setattr(
        graphs,
        "_walk",
        lambda *args: captured_blocks.append(args[1]) or original_walk(*args),
    )
    monkeypatch.setattr(graphs, "HUB_EDGES", 50)
    with settings(spark, {ROWS_PER_TASK_CONF: "300"}):
        scores = page_rank(
            spark.range(610).toDF("node"),
            spark.createDataFrame(pa.Table.from_pylist(edges)),
        )
    scores = values(scores, "score", by="node")
    assert scores == pytest.approx(
        reference_pagerank(list(range(610)), weights), rel=0.01
    )
    assert sum(scores) == pytest.approx(1)
    block_sizes = [
        len(shares) for shares in values(captured_blocks[0], "share", by="block")
    ]
    assert (len(block_sizes), sum(block_sizes)) == (5, len(weights))
    assert max(block_sizes) < 300


@pytest.mark.parametrize("size", [0, 4])
def test_pagerank_is_uniform_without_edges(spark, size):
    edges_df = spark.createDataFrame([], "source bigint, node bigint, weight bigint")
    scores_df = page_rank(spark.range(size).toDF("node"), edges_df)
    assert values(scores_df, "node", "score") == [
        (node, 1 / size) for node in range(size)
    ]
