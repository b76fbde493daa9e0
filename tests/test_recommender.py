"""Test that recommendations match full-catalog scoring regardless of partitioning."""

import random
from collections import Counter

import pytest

from tests.support import cart_line, make_df, settings, values
from tillworks.models import recommender
from tillworks.operators.baskets import Baskets
from tillworks.operators.joins import ROWS_PER_TASK_CONF, spread

CATALOG_SIZE = 60


@pytest.fixture(scope="module")
def carts() -> list[set[int]]:
    rng = random.Random(0)
    weights = [1 / (id + 1) for id in range(CATALOG_SIZE)]
    sizes = [rng.choice([1, 2, 5, 20]) for _ in range(200)]
    return [set(rng.choices(range(CATALOG_SIZE), weights, k=size)) for size in sizes]


@pytest.fixture(scope="module")
def baskets(spark, carts) -> Baskets:
    lines = [
        cart_line(session, id) for session, cart in enumerate(carts) for id in cart
    ]
    return Baskets.of(make_df(spark, "saved_carts", lines))


@pytest.fixture(scope="module")
def model(spark, baskets) -> recommender.Recommender:
    return recommender.Recommender.fit(baskets, spark.range(CATALOG_SIZE))


def test_splitting_neighbour_lists_and_carts_preserves_recommendations(
    model, baskets, carts, monkeypatch
):
    monkeypatch.setattr(recommender, "_LIST_LENGTH", 7)
    monkeypatch.setattr(recommender, "_LANE_CANDIDATES", 150)
    shares = values(model.popularity, "product_id", "share", by="rank")
    neighbours = values(model.neighbours, "product_id", "other_id", "boost")
    expected = []
    for session, cart in enumerate(carts):
        boosts = Counter()
        for id, other_id, boost in neighbours:
            boosts[other_id] += boost * (id in cart)
        scores = {
            id: round(share + boosts[id], 12) for id, share in shares if id not in cart
        }
        top_ranked = enumerate(sorted(scores, key=lambda id: -scores[id])[:4], 1)
        expected += [
            (session, rank, id, pytest.approx(scores[id])) for rank, id in top_ranked
        ]
    recommendations_df = model.recommend(baskets.lines)
    assert values(recommendations_df, *recommendations_df.columns) == expected


def test_boosts_are_shuffled_as_arrays_across_enough_partitions(
    spark, model, baskets, monkeypatch
):
    shuffled_dfs = []

    def spread_spy(*args, **kwargs):
        shuffled_dfs.append(spread(*args, **kwargs))
        return shuffled_dfs[-1]

    monkeypatch.setattr(recommender, "spread", spread_spy)
    with settings(spark, {ROWS_PER_TASK_CONF: "500"}):
        model.recommend(baskets.lines)
    (candidates_df,), boost_count = (
        shuffled_dfs,
        baskets.lines.join(model.neighbours, "product_id").count(),
    )
    assert candidates_df.count() < boost_count / 4
    assert candidates_df.rdd.getNumPartitions() >= boost_count / 2_000 > 8
