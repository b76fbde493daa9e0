"""Test model quality on held-out data and check that it does not leak into training."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.crowded_shop import generate_shop_tables
from tests.support import (
    account_event,
    at,
    cart_line,
    make_df,
    product,
    request,
    stored_rows,
    values,
)
from tillworks.models import checkout
from tillworks.models.categories import CategoryModel
from tillworks.models.recommender import Recommender
from tillworks.models.segments import PAGE_COUNT_COLUMNS
from tillworks.operators.baskets import FEW_PAIRS, LARGE_CART_THRESHOLD, Baskets
from tillworks.plans import learning
from tillworks.sources.snapshots import open_snapshot
from tillworks.sources.tables import read_tables


@pytest.fixture
def supplied(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_recommender_beats_popularity_baseline_on_held_out_products(
    spark, supplied, target
):
    catalog_ids = {row["id"] for row in stored_rows(supplied, "products")}
    carts = defaultdict(list)
    for line in sorted(
        stored_rows(supplied, "saved_carts"), key=lambda line: line["product_id"]
    ):
        if line["product_id"] in catalog_ids:
            carts[line["session_id"]].append(line["product_id"])
    test_carts = {
        session: cart
        for session, cart in carts.items()
        if session % 5 == 0 and len(cart) >= 3
    }
    held_out = {
        session: cart.pop((len(cart) - 1) // 2) for session, cart in test_carts.items()
    }
    cart_counts = Counter(id for cart in carts.values() for id in cart)
    popular_ids = sorted(catalog_ids, key=lambda id: (-cart_counts[id], id))

    recommendations = defaultdict(list)
    result_df = learning.recommend_products(spark, supplied, target)
    for session, *recommendation in values(result_df, *result_df.columns):
        recommendations[session].append(recommendation)
    assert recommendations.keys() == carts.keys()
    for session, rows in recommendations.items():
        ranks, ids, scores = zip(*rows)
        assert ranks == (1, 2, 3, 4)
        assert len(set(ids) & catalog_ids - set(carts[session])) == 4
        assert list(scores) == sorted(scores, reverse=True)

    hit_rate = np.mean(
        [
            id in [row[1] for row in recommendations[session]]
            for session, id in held_out.items()
        ]
    )
    baseline = np.mean(
        [
            id in [p for p in popular_ids if p not in carts[s]][:4]
            for s, id in held_out.items()
        ]
    )
    assert hit_rate > 2 * baseline
    metrics = open_snapshot(spark, target).marks["metrics"]
    assert metrics == pytest.approx(
        {"hit_rate": hit_rate, "popularity_hit_rate": baseline}
    )


def test_recommends_remaining_products_when_cart_holds_most_of_catalog(spark, shop):
    lines = [cart_line(1, id) for id in range(400) if id not in (17, 300)] + [
        cart_line(2, 17)
    ]
    source = shop(
        products=[product(id) for id in range(400)],
        saved_carts=lines + [cart_line(3, 999)],
    )
    recommendations = values(
        learning.recommend_products(spark, source), "session_id", "place", "product_id"
    )
    assert recommendations == [
        (1, 1, 17),
        (1, 2, 300),
        (2, 1, 0),
        (2, 2, 1),
        (2, 3, 2),
        (2, 4, 3),
    ]


@pytest.mark.parametrize("few_pairs", [FEW_PAIRS, 0])
def test_recommends_products_that_co_occur_only_in_large_carts(
    spark, monkeypatch, few_pairs
):
    monkeypatch.setattr("tillworks.operators.baskets.FEW_PAIRS", few_pairs)
    carts = [
        [1, 2, *range(n * LARGE_CART_THRESHOLD, (n + 1) * LARGE_CART_THRESHOLD - 1)]
        for n in (1, 2, 3)
    ]
    carts += [[1]] + [[3, 4, 5, 6]] * 4 + [[id] for id in range(10, 42)]
    lines = [
        cart_line(session, id) for session, cart in enumerate(carts) for id in cart
    ]
    baskets = Baskets.of(make_df(spark, "saved_carts", lines))
    model = Recommender.fit(baskets, spark.range(4 * LARGE_CART_THRESHOLD))
    recommendations_df = model.recommend(baskets.lines.where("session_id = 3"))
    share, boost = 3 / 40, (3 - 4 * 3 / 40) / (4 + 5)
    top_recommendation = values(recommendations_df, "place", "product_id", "score")[0]
    assert top_recommendation == (1, 2, pytest.approx(share + boost))


def test_checkout_model_beats_chance_and_reproduces_predictions_after_reload(
    spark, supplied, target
):
    predictions_df = learning.predict_checkout(spark, supplied, target)
    test_rows = values(predictions_df.where("split = 'test'"), "label", "probability")
    positive_scores, negative_scores = (
        np.array([p for label, p in test_rows if label == class_label])
        for class_label in (True, False)
    )
    auc = np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    metadata = open_snapshot(spark, target).marks
    assert auc >= 0.6
    assert metadata["metrics"]["area_under_roc"] == pytest.approx(auc)

    features_df = checkout.build_early_session_features(
        *read_tables(spark, supplied, "requests", "products")
    )
    rescored_df = checkout.predict(
        LogisticRegressionModel.load(metadata["model"]), features_df
    )
    assert values(rescored_df, *rescored_df.columns) == values(
        predictions_df, *rescored_df.columns
    )


def test_later_requests_change_test_session_label_but_not_probability(spark, shop):
    tables = generate_shop_tables(7)
    early_requests = [
        request(seq, {"page": "product", "id": "1"}, session_id=500)
        for seq in range(900, 905)
    ]
    checkout_request = request(
        905, {"page": "cart"}, {"placeorder": ""}, session_id=500
    )

    def predict(*requests):
        source = shop(**tables | {"requests": tables["requests"] + list(requests)})
        return values(
            learning.predict_checkout(spark, source).where("session_id = 500"),
            "label",
            "probability",
        )

    ((label, probability),) = predict(*early_requests, early_requests[0])
    assert label is False
    assert predict(*early_requests, checkout_request) == [(True, probability)]


def test_category_model_meets_accuracy_threshold_on_held_out_products(
    spark, supplied, target
):
    predictions_df = learning.classify_product_category(spark, supplied, target)
    test_rows = values(
        predictions_df.where("id % 5 = 0 AND label IS NOT NULL"), "label", "predicted"
    )
    accuracy = np.mean([label == predicted for label, predicted in test_rows])
    snapshot = open_snapshot(spark, target)
    assert accuracy >= 0.65
    assert snapshot.marks["metrics"] == {"accuracy": pytest.approx(accuracy)}

    names = ["Süße plum cordial", "SÜSSE PLUM CORDIAL", "", None]
    products_df = make_df(
        spark, "products", [product(n, name=name) for n, name in enumerate(names)]
    )
    model = CategoryModel(snapshot.read("categories"), snapshot.read("words"))
    lower, upper, empty, null = values(model.predict(products_df), "predicted", by="id")
    assert lower == upper == "drinks"
    assert empty == null is not None


def test_forecasts_beat_both_baselines_without_holdout_leakage(
    spark, supplied, shop, target
):
    forecasts_df = learning.forecast_product_demand(spark, supplied, target)
    actual, forecast = np.array(values(forecasts_df, "actual", "forecast")).T
    metrics = open_snapshot(spark, target).marks["metrics"]
    assert forecast.min() >= 0
    assert metrics["mse_forecast"] == pytest.approx(np.mean((actual - forecast) ** 2))
    assert metrics["mse_forecast"] < min(np.mean(actual**2), metrics["mse_week_before"])

    holdout_days = set(values(forecasts_df, "day"))
    next_week_df = open_snapshot(spark, target).read("coming_week")
    assert set(values(next_week_df, "day")) == {
        day + timedelta(weeks=1) for day in holdout_days
    }
    events = [
        event | {"quantity": 500} if event["ts"].date() in holdout_days else event
        for event in stored_rows(supplied, "cart_events")
    ]
    modified_source = shop(
        cart_events=events, products=stored_rows(supplied, "products")
    )
    columns = ("product_id", "day", "forecast")
    assert len(holdout_days) == 7
    rerun_df = learning.forecast_product_demand(spark, modified_source)
    assert values(rerun_df, *columns) == values(forecasts_df, *columns)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, data_dir, target, scale):
    segmented_df = learning.segment_sessions(spark, str(data_dir / scale), target)
    rows = np.array(values(segmented_df, "segment", *PAGE_COUNT_COLUMNS.values()))
    segment_ids = rows[:, 0]
    points = np.log1p(rows[:, 1:])
    centroids = np.array([points[segment_ids == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segment_ids]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()

    profiles_df = open_snapshot(spark, target).read("segments")
    expected = np.column_stack([np.arange(5), np.bincount(segment_ids), centroids])
    assert np.array(values(profiles_df, *profiles_df.columns)) == pytest.approx(
        expected
    )


def test_segmentation_handles_fewer_points_than_segments(spark, shop):
    requests = [
        request(1),
        request(2, session_id=2),
        request(3, {"page": "cart"}, session_id=3),
    ]
    first, second, third = values(
        learning.segment_sessions(spark, shop(requests=requests)),
        "segment",
        by="session_id",
    )
    assert first == second != third


def test_detects_synthetic_robots_with_few_false_positives(spark, supplied, shop):
    flood_requests = [
        request(-n, session_id=1, ts=at(seconds=n / 2)) for n in range(1, 90)
    ]
    crawler_requests = [
        request(-n, session_id=2, ts=at(minutes=20 * n)) for n in range(100, 200)
    ]
    probe_requests = [
        request(-n, {"page": "../x"}, session_id=3, ts=at(minutes=n))
        for n in range(200, 215)
    ]
    # Synthetic credential-guessing attempts against other users' accounts.
    credential_guessing_events = [
        account_event(-n, "signin", session_id=4, ts=at(minutes=n), email=f"{n}@x.test")
        for n in range(300, 320)
    ]
    active_user_requests = [
        request(-n, session_id=5, ts=at(seconds=20 * n)) for n in range(400, 460)
    ]
    signin_retry_events = [
        account_event(-n, "signin", session_id=6) for n in range(500, 505)
    ]
    shared_device_events = [
        account_event(-n, op, session_id=7, ts=at(hours=n - 600), email=f"{n}@x.test")
        for n, op in enumerate(["signin", "signin", "logout"] * 100, 600)
    ]
    source = shop(
        requests=stored_rows(supplied, "requests")
        + flood_requests
        + crawler_requests
        + probe_requests
        + active_user_requests,
        account_events=stored_rows(supplied, "account_events")
        + credential_guessing_events
        + signin_retry_events
        + shared_device_events,
    )
    scored_sessions = values(
        learning.detect_robot_sessions(spark, source),
        "session_id",
        "is_robot",
        "main_signal",
    )
    assert scored_sessions[:7] == [
        (1, True, "peak_per_minute"),
        (2, True, "active_hours"),
        (3, True, "probes"),
        (4, True, "retries"),
        *((session, False, None) for session in (5, 6, 7)),
    ]
    assert np.mean([is_robot for _, is_robot, _ in scored_sessions[4:]]) < 0.02


def test_robot_scores_meet_agreement_threshold_for_each_verdict(spark, data_dir):
    review_df = learning.review_robot_scores(spark, str(data_dir / "sf0.1"))
    agreement = dict(values(review_df, "verdict", "agreement"))
    assert min(agreement["crawler"], agreement["guesser"]) >= 0.8
    assert agreement["person"] >= 0.99
    # Allow for label noise: up to 10% of the rarer verdicts are incorrect.
    assert agreement["shared"] >= 0.95
