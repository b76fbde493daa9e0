"""Jobs that train, apply and publish models, with holdout ``metrics`` as snapshot metadata."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models import categories, checkout, demand, recommender, robots, segments
from tillworks.models.holdout import is_test, split_name
from tillworks.operators.baskets import Baskets
from tillworks.operators.carts import LINE_KEY
from tillworks.operators.catalog import filter_listed_products
from tillworks.operators.feeds import (
    get_categorised_entries,
    feed_entries,
    get_product_categories,
)
from tillworks.sources.folders import materialize
from tillworks.sources.snapshots import SnapshotWriter, publishing
from tillworks.sources.tables import Source, read_documents, read_table, read_tables

_log = logging.getLogger(__name__)


def recommend_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    min_boost: float = recommender.MIN_BOOST,
) -> DataFrame:
    """Recommend four products per saved cart and evaluate against a popularity baseline.

    One product per test cart is held out of training to measure the hit rate. A product's
    neighbours are all products whose likelihood it increases by more than ``min_boost``.
    """
    saved_carts, products = read_tables(spark, source, "saved_carts", "products")
    lines = materialize(filter_listed_products(saved_carts.select(*LINE_KEY), products))
    holdout_lines = materialize(recommender.select_holdout_lines(lines))
    train_baskets = Baskets.of(lines.join(holdout_lines, LINE_KEY, "anti"))
    fitted = recommender.Recommender.fit(train_baskets, products, min_boost)
    with publishing(spark, target) as snapshot:
        model = recommender.Recommender(
            snapshot.write("neighbours", fitted.neighbours),
            snapshot.write("popularity", fitted.popularity),
        )
        suggestions = snapshot.write(
            "suggestions", model.recommend(train_baskets.lines)
        )
        baseline = model.popularity_only().recommend(
            train_baskets.lines.where(is_test("session_id"))
        )
        metrics = {
            "hit_rate": recommender.hit_rate(suggestions, holdout_lines),
            "popularity_hit_rate": recommender.hit_rate(baseline, holdout_lines),
        }
        _report(snapshot, metrics)
    return suggestions


def predict_checkout(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict from each session's first five requests whether it will attempt a checkout.

    The path of the saved regression model is stored in the snapshot metadata under ``model``.
    """
    requests, products = read_tables(spark, source, "requests", "products")
    features = materialize(checkout.build_early_session_features(requests, products))
    model = checkout.fit(features)
    with publishing(spark, target) as snapshot:
        snapshot.marks["model"] = snapshot.new_path("model")
        model.save(snapshot.marks["model"])
        predictions = snapshot.write("predictions", checkout.predict(model, features))
        _report(snapshot, {"area_under_roc": checkout.area_under_roc(predictions)})
    return predictions


def classify_product_category(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train on feed titles and predict every product's category, which the catalog lacks."""
    files = read_documents(spark, source, "catalog_feeds")
    products = read_table(spark, source, "products")
    entries = materialize(
        get_categorised_entries(feed_entries(files)).drop("image", "price")
    )
    fitted = categories.CategoryModel.fit(entries.where(~is_test("id")))
    labels = get_product_categories(entries).toDF("id", "label")
    with publishing(spark, target) as snapshot:
        model = categories.CategoryModel(
            snapshot.write("categories", fitted.categories),
            snapshot.write("words", fitted.words),
        )
        labelled = model.predict(products).join(labels, "id", "left")
        columns = ["id", split_name("id").alias("split"), "label", "predicted"]
        predictions = snapshot.write("predictions", labelled.select(columns))
        _report(snapshot, {"accuracy": categories.accuracy(predictions)})
    return predictions


def forecast_product_demand(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Forecast each product's daily units a week ahead, and backtest on the log's last week.

    Publishes the backtest as ``forecasts`` and next week's restocking forecast as ``coming_week``.
    """
    events, products = read_tables(spark, source, "cart_events", "products")
    daily_units = materialize(demand.daily_demand(events, products))
    test_start = demand.last_week_start(events)
    forecasts = demand.forecast_week(daily_units, test_start)
    with publishing(spark, target) as snapshot:
        snapshot.write(
            "coming_week",
            demand.forecast_week(daily_units, test_start + timedelta(weeks=1)),
        )
        backtest = snapshot.write(
            "forecasts", demand.with_actuals(forecasts, daily_units)
        )
        _report(snapshot, demand.mean_squared_errors(backtest))
    return backtest.select("product_id", "day", "actual", "forecast")


def segment_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Cluster sessions into five visitor segments and publish each segment's size and mean."""
    page_counts = materialize(
        segments.count_page_requests(read_table(spark, source, "requests"))
    )
    with publishing(spark, target) as snapshot:
        segmented = snapshot.write("sessions", segments.assign_segments(page_counts))
        snapshot.write("segments", segments.segment_profiles(segmented))
    return segmented


def detect_robot_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute a bot score for every session, so that reports can exclude bot traffic.

    The fitted baselines are stored in the snapshot metadata under ``norms``, to score new sessions.
    """
    logs = read_tables(spark, source, "requests", "account_events")
    signals = materialize(robots.compute_session_signals(*logs))
    with publishing(spark, target) as snapshot:
        snapshot.marks["norms"] = robots.fit_baselines(signals)
        scores = snapshot.write(
            "sessions", robots.score_sessions(signals, snapshot.marks["norms"])
        )
        summary = scores.agg(
            F.count("*").alias("sessions"), F.count_if("is_robot").alias("robots")
        )
        _report(snapshot, summary.first().asDict())
    return scores


def review_robot_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the bot scores against staff review labels, which are never used for training."""
    reviews = read_table(spark, source, "session_reviews")
    return robots.agreement(detect_robot_sessions(spark, source), reviews)


def _report(snapshot: SnapshotWriter, metrics: Mapping[str, float | None]) -> None:
    snapshot.marks["metrics"] = dict(metrics)
    _log.info("metrics of %s: %s", snapshot.target, metrics)
