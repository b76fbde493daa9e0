"""Customer order metrics and RFM (recency, frequency, monetary value) scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import AMOUNT_TYPE, total_amount
from tillworks.operators.ranking import add_row_numbers
from tillworks.sources.folders import materialize

NUM_SCORE_BUCKETS = 5


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute order metrics and RFM scores per ``user_id`` from orders with a ``by_web`` flag.

    Each score is a quintile from 1 to 5, based on the share of customers with a strictly smaller
    value, so ties get the same score. Orders with a null ``user_id`` are excluded.
    """
    customers = materialize(
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if("by_web").alias("web_orders"),
            F.count_if(~F.col("by_web")).alias("app_orders"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("ts").alias("first_order_at"),
            F.max("ts").alias("last_order_at"),
            total_amount("subtotal").alias("order_value"),
        )
    )
    metrics = {
        "recency_score": F.unix_micros("last_order_at").cast(AMOUNT_TYPE),
        "frequency_score": (F.col("web_orders") + F.col("app_orders")).cast(
            AMOUNT_TYPE
        ),
        "value_score": F.col("order_value"),
    }
    # A value has at least k smaller values if and only if it exceeds the k-th smallest. Unpivoting
    # the metrics lets a single sort by (metric, value) find all the quintile thresholds.
    num_customers = customers.count()
    threshold_ranks = {
        name: [
            index * num_customers - (-bucket * num_customers // NUM_SCORE_BUCKETS)
            for bucket in range(1, NUM_SCORE_BUCKETS)
        ]
        for index, name in enumerate(metrics)
    }
    unpivoted = F.posexplode(F.array(*metrics.values())).alias("index", "value")
    ranked = add_row_numbers(
        customers.select("user_id", unpivoted), ["index", "value", "user_id"], "place"
    )
    threshold_rows = ranked.where(
        F.col("place").isin(
            [rank for ranks in threshold_ranks.values() for rank in ranks]
        )
    )
    thresholds = dict(threshold_rows.select("place", "value").collect())
    scores = {
        name: 1
        + sum(
            (value > thresholds.get(rank, 0)).cast("int")
            for rank in threshold_ranks[name]
        )
        for name, value in metrics.items()
    }
    return customers.withColumns(scores)
