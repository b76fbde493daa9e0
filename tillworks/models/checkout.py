"""Predict from a session's first requests whether it will later submit an order."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import whole_number
from tillworks.functions.requests import (
    SHOP_PAGES,
    is_cart_post,
    query_param,
    routed_page,
)
from tillworks.functions.times import micros_between
from tillworks.models.holdout import split_name
from tillworks.operators.catalog import with_product
from tillworks.operators.timeline import Timeline, running_count
from tillworks.sources.folders import materialize

OPENING_REQUESTS = 5


def build_early_session_features(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return early-request ``features``, ``label`` and ``split`` for sessions with enough requests."""
    actions = requests.select(
        "session_id",
        "seq",
        "ts",
        routed_page().alias("page"),
        whole_number(query_param("id")).alias("product_id"),
        is_cart_post("product_id").alias("adds"),
        is_cart_post("update").alias("updates"),
        is_cart_post("placeorder").alias("submits"),
    )
    early_requests = (
        Timeline.of(actions, ["session_id"], ["seq"], distinct=True, like=requests)
        .running(place=running_count())
        .rows()
        .where(F.col("place") <= OPENING_REQUESTS)
    )

    def value_at(position: int, col_name: str) -> Column:
        return F.max(F.when(F.col("place") == position, F.col(col_name)))

    sessions = materialize(
        early_requests.groupBy("session_id")
        .agg(
            F.array(
                *(feature.cast("double") for feature in _behavioural_features())
            ).alias("behaviour"),
            F.array(
                *(value_at(n + 1, "product_id") for n in range(OPENING_REQUESTS))
            ).alias("named"),
            value_at(OPENING_REQUESTS, "seq").alias("opening_end"),
        )
        .where(F.col("opening_end").isNotNull())
    )
    # Most requests have no product id, so drop null join keys to avoid skewing the join.
    product_id = F.explode(F.array_distinct("named")).alias("product_id")
    max_prices = (
        with_product(
            sessions.select("session_id", product_id).dropna(), products, "price"
        )
        .groupBy("session_id")
        .agg(F.max("price").alias("price"))
    )
    last_submits = (
        requests.where(is_cart_post("placeorder"))
        .groupBy("session_id")
        .agg(F.max("seq").alias("last_submit"))
    )
    label = F.coalesce(F.col("last_submit") > F.col("opening_end"), F.lit(False)).alias(
        "label"
    )
    features = F.array_append(
        "behaviour", F.log1p(F.greatest("price", F.lit(0)))
    ).alias("features")
    return (
        sessions.join(max_prices, "session_id", "left")
        .join(last_submits, "session_id", "left")
        .select("session_id", split_name("session_id").alias("split"), label, features)
    )


def fit(sessions: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the training sessions."""
    # Add one all-zero example per class so that the fit is defined even if a class is missing.
    pseudo_examples = sessions.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("label"),
        F.array_repeat(F.lit(0.0), len(_behavioural_features()) + 1),
    )
    train_df = (
        sessions.where(F.col("split") == "train")
        .select("label", "features")
        .union(pseudo_examples)
    )
    examples = train_df.select(
        F.col("label").cast("double"), array_to_vector("features").alias("features")
    )
    return LogisticRegression(regParam=0.01, tol=1e-4, family="binomial").fit(examples)


def predict(model: LogisticRegressionModel, sessions: DataFrame) -> DataFrame:
    """Return each session's ``probability``, rounded to six decimal places for reproducibility."""
    scored = model.transform(
        sessions.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        "session_id", "split", "label", probability.alias("probability")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the test sessions, or None unless both classes are present."""
    test_df = predictions.where(F.col("split") == "test").withColumn(
        "label", F.col("label").cast("double")
    )
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(test_df)


def _behavioural_features() -> list[Column]:
    """Return aggregates for all features except the last, the maximum referenced product price."""
    is_last = F.col("place") == OPENING_REQUESTS
    conditions = [F.col("page") == page for page in SHOP_PAGES]
    conditions += [F.col(action) for action in ("adds", "updates", "submits")]
    return [
        *(F.count_if(condition) for condition in conditions),
        *(F.count_if(condition & is_last) for condition in conditions),
        F.bool_or("adds"),
        F.log1p(micros_between(F.min("ts"), F.max("ts")) / 1e6),
    ]
