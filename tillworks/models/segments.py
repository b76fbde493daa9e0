"""Cluster sessions into visitor segments by their request counts per page."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.requests import SHOP_PAGES, routed_page
from tillworks.sources.folders import materialize

NUM_SEGMENTS = 5
PAGE_COUNT_COLUMNS = {page: f"{page}_requests" for page in SHOP_PAGES}


def count_page_requests(requests: DataFrame) -> DataFrame:
    """Count each session's distinct requests to each page."""
    pages = requests.select("session_id", "seq", routed_page().alias("page")).distinct()
    counts = (
        F.count_if(F.col("page") == page).alias(name)
        for page, name in PAGE_COUNT_COLUMNS.items()
    )
    return pages.groupBy("session_id").agg(*counts)


def assign_segments(sessions: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each session's ``segment`` using k-means on its log-transformed page counts.

    Many sessions have identical counts, so the model is fitted on the distinct feature vectors,
    weighted by frequency. This optimizes the same objective over far fewer rows.
    """
    features = array_to_vector(F.array(*map(F.log1p, PAGE_COUNT_COLUMNS.values())))
    weighted_points = materialize(
        sessions.groupBy(*PAGE_COUNT_COLUMNS.values()).count()
    )
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return sessions.withColumn("segment", F.lit(0))
    k_means = KMeans(k=num_segments, weightCol="count", predictionCol="segment", seed=1)
    # Every iteration lowers the cost, so the centroids converge without an iteration limit.
    model = k_means.setMaxIter(2**31 - 1).fit(
        weighted_points.withColumn("features", features)
    )
    return model.transform(sessions.withColumn("features", features)).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's session count and centroid (mean log page counts)."""
    means = (
        F.avg(F.log1p(name)).alias(f"mean_log_{name}")
        for name in PAGE_COUNT_COLUMNS.values()
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("sessions"), *means)
