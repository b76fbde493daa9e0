"""Request log analytics: sessionization, funnels, page paths, retention and abuse detection."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import truncated_number, whole_number
from tillworks.functions.requests import (
    is_page_request,
    form_field,
    is_attack_probe,
    is_cart_post,
    query_param,
    routed_page,
)
from tillworks.functions.text import first_matching_rule
from tillworks.functions.times import to_micros, micros_between, utc_day
from tillworks.operators.catalog import filter_listed_products
from tillworks.operators.graphs import page_rank
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.spells import aggregate_time_buckets, merge_activity_windows
from tillworks.operators.timeline import (
    Timeline,
    as_of_join,
    add_rolling_count,
    running_max,
    last_non_null,
)
from tillworks.sources.folders import materialize
from tillworks.sources.schemas import LOG_KEYS

VISIT_TIMEOUT = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(minutes=30)
LATENESS_THRESHOLD = timedelta(minutes=10)
FLOOD_WINDOW = timedelta(seconds=60)
FLOOD_THRESHOLD = 30


def sessionize_visits(
    requests_df: DataFrame, gap: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Split sessions into visits on inactivity longer than ``gap``, with entry and exit pages."""
    pages_df = requests_df.select(
        "session_id", "seq", "ts", routed_page().alias("page")
    ).distinct()
    request = F.struct("ts", "seq", "page")
    buckets_df = aggregate_time_buckets(
        pages_df,
        gap,
        F.count("*").alias("request_count"),
        F.count_if(F.col("page") == "product").alias("product_views"),
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
    )
    return merge_activity_windows(
        buckets_df,
        gap,
        F.sum("request_count").alias("request_count"),
        F.sum("product_views").alias("product_views"),
        F.min("entry")["page"].alias("entry_page"),
        F.max("exit")["page"].alias("exit_page"),
    ).withColumnRenamed("spell_no", "visit_no")


def compute_daily_funnel(requests_df: DataFrame) -> DataFrame:
    """Count sessions per day at each ordered funnel stage: visit, view, add, submit and confirm.

    Stage order is checked with min and max aggregates to avoid sorting each session: the first
    add after the first view must precede the last submit before the last confirmation.
    """
    stage = first_matching_rule(
        "visit", view=is_page_request("product"), confirm=is_page_request("placeorder")
    )
    steps_df = materialize(
        requests_df.select(
            "session_id",
            utc_day().alias("day"),
            "seq",
            stage.alias("stage"),
            is_cart_post("product_id").alias("adds"),
            is_cart_post("placeorder").alias("submits"),
        )
    )
    seq = F.col("seq")
    group_keys = ["session_id", "day"]
    bounds_df = steps_df.groupBy(*group_keys).agg(
        F.min(F.when(F.col("stage") == "view", seq)).alias("first_view"),
        F.max(F.when(F.col("stage") == "confirm", seq)).alias("last_confirm"),
    )
    cart_steps_df = (
        lookup_join(
            steps_df.where(F.col("adds") | F.col("submits")),
            bounds_df,
            group_keys,
            "inner",
        )
        .where(seq > F.col("first_view"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(F.col("adds"), seq)).alias("first_add"),
            F.max(F.when(F.col("submits"), seq)).alias("last_submit"),
            F.max(F.when(F.col("submits") & (seq < F.col("last_confirm")), seq)).alias(
                "confirmed"
            ),
        )
    )
    return (
        union_by_name(bounds_df.withColumn("visitor", F.lit(True)), cart_steps_df)
        .groupBy("day")
        .agg(
            F.count("visitor").alias("visited"),
            F.count("first_view").alias("viewed"),
            F.count("first_add").alias("added"),
            F.count_if(F.col("last_submit") > F.col("first_add")).alias("submitted"),
            F.count_if(F.col("confirmed") > F.col("first_add")).alias("confirmed"),
        )
        .withColumn("conversion", F.col("confirmed") / F.col("visited"))
    )


def count_page_transitions(requests_df: DataFrame) -> DataFrame:
    """Count page-to-page transitions, including the synthetic 'start' and 'exit' pages."""
    pages_df = requests_df.select("session_id", "seq", routed_page().alias("page"))
    paths_df = (
        Timeline.of(pages_df, ["session_id"], ["seq"], distinct=True)
        .running(previous=last_non_null("page", inclusive=False))
        .alongside(backwards=True, following=last_non_null("page", inclusive=False))
        .rows()
    )

    def make_transition(from_page: Column, to_page: Column) -> Column:
        return F.struct(from_page.alias("from_page"), to_page.alias("to_page"))

    inbound_transition = make_transition(
        F.coalesce("previous", F.lit("start")), F.col("page")
    )
    exit_transition = make_transition(F.col("page"), F.lit("exit"))
    transitions = F.when(
        F.col("following").isNull(), F.array(inbound_transition, exit_transition)
    )
    total_outbound = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (
        paths_df.select(
            "session_id", F.inline(transitions.otherwise(F.array(inbound_transition)))
        )
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("session_id").alias("sessions"),
        )
        .withColumn("share", F.col("transitions") / total_outbound)
    )


def compute_product_conversion(
    requests_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute each product's views, cart adds and session-level view-to-add conversion rate."""
    is_view = F.col("is_view")
    interactions_df = (
        requests_df.where(is_page_request("product") | is_cart_post("product_id"))
        .withColumn("is_view", is_page_request("product"))
        .where(is_view | (truncated_number(form_field("quantity")) >= 1))
        .select(
            "seq",
            "session_id",
            "is_view",
            whole_number(_requested_product_id()).alias("product_id"),
        )
        .distinct()
    )
    first_view = F.min(F.when(is_view, F.col("seq")))
    last_add = F.max(F.when(~is_view, F.col("seq")))
    counts_df = (
        interactions_df.groupBy("product_id", "session_id")
        .agg(
            F.count_if(is_view).alias("views"),
            F.count_if(~is_view).alias("adds"),
            (last_add > first_view).alias("converted"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("adds").alias("adds"),
            F.count_if(F.col("views") > 0).alias("viewing_sessions"),
            F.count_if("converted").alias("converted_sessions"),
        )
    )
    return (
        products_df.select(F.col("id").alias("product_id"))
        .join(counts_df, "product_id", "left")
        .fillna(0, ["views", "adds", "viewing_sessions", "converted_sessions"])
        .withColumn(
            "conversion", F.try_divide("converted_sessions", "viewing_sessions")
        )
    )


def compute_product_page_rank(
    requests_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive product views.

    Edges are weighted by distinct sessions, so a bot counts once however many requests it sends.
    """
    views_df = requests_df.where(is_page_request("product")).select(
        "session_id", "seq", whole_number(query_param("id")).alias("product_id")
    )
    views_df = filter_listed_products(views_df, products_df)
    edges_df = materialize(
        Timeline.of(views_df, ["session_id"], ["seq"], distinct=True, like=requests_df)
        .running(source=last_non_null("product_id", inclusive=False))
        .rows()
        .where(F.col("source") != F.col("product_id"))
        .groupBy("source", F.col("product_id").alias("node"))
        .agg(F.count_distinct("session_id").alias("weight"))
    )
    scores_df = page_rank(products_df.select(F.col("id").alias("node")), edges_df)
    endpoints_df = edges_df.select(
        F.posexplode(F.array("source", "node")).alias("inbound", "node")
    )
    return (
        union_by_name(scores_df, endpoints_df)
        .groupBy(F.col("node").alias("product_id"))
        .agg(
            F.count_if(F.col("inbound") == 1).alias("in_edges"),
            F.count_if(F.col("inbound") == 0).alias("out_edges"),
            F.max("score").alias("score"),
        )
    )


def extract_product_interactions(requests_df: DataFrame) -> DataFrame:
    """Extract product views and cart adds with their raw product IDs. Supports streaming input."""
    return requests_df.select(
        "seq",
        "session_id",
        "ts",
        _requested_product_id().alias("raw_product_id"),
        is_page_request("product").alias("is_view"),
    ).where(F.col("raw_product_id") != "")


def attribute_adds_to_views(
    interactions_df: DataFrame, max_delay: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each cart add to the session's latest view of that product within ``max_delay``."""
    adds_df = interactions_df.where(~F.col("is_view"))
    views_df = interactions_df.where("is_view").withColumn(
        "view", F.struct("ts", "seq")
    )
    join_keys = ["session_id", "raw_product_id"]
    matched_df = as_of_join(adds_df, views_df, join_keys, "ts", "view", ties=["seq"])
    delay = micros_between("view.ts", "ts")
    is_in_window = delay <= to_micros(max_delay)
    return matched_df.select(
        "seq",
        *join_keys,
        F.when(is_in_window, F.col("view.seq")).alias("view_seq"),
        F.when(is_in_window, delay).alias("delay_micros"),
    )


def compute_visitor_retention(requests_df: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of sessions grouped by the day they were first seen."""
    cohort_day = F.array_min("days")
    cohort_size = F.max("active_sessions").over(Window.partitionBy("cohort_day"))
    return (
        requests_df.groupBy("session_id")
        .agg(F.collect_set(utc_day()).alias("days"))
        .select(cohort_day.alias("cohort_day"), "days")
        .select("cohort_day", F.explode("days").alias("day"))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_sessions"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_sessions") / F.col("cohort_size"))
    )


def find_suspicious_sessions(
    requests_df: DataFrame, flood_threshold: int = FLOOD_THRESHOLD
) -> DataFrame:
    """Find sessions with an attack probe or at least ``flood_threshold`` requests in a minute."""
    deduplicated_df = requests_df.select(
        "session_id", "seq", "ts", is_attack_probe().alias("probe")
    ).distinct()
    has_probes = F.col("probes") > 0
    candidates_df = materialize(
        deduplicated_df.groupBy("session_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("probe").alias("probes"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .where(has_probes | (F.col("request_count") >= flood_threshold))
    )
    request_times_df = lookup_join(
        requests_df.select("session_id", "seq", "ts"),
        candidates_df,
        "session_id",
        "semi",
    )
    rates_df = add_rolling_count(
        request_times_df.distinct().drop("seq"),
        ["session_id"],
        "rate",
        max_age=to_micros(FLOOD_WINDOW) - 1,
        like=requests_df,
    )
    peak_rates_df = rates_df.groupBy("session_id").agg(F.max("rate").alias("peak_rate"))
    return (
        candidates_df.join(peak_rates_df, "session_id")
        .where(has_probes | (F.col("peak_rate") >= flood_threshold))
        .select(
            "session_id",
            "request_count",
            "probes",
            "peak_rate",
            "first_seen",
            "last_seen",
        )
    )


def build_delivery_report(
    logs: Mapping[str, DataFrame], lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Report stored, distinct and late row counts and the maximum lag per log and day.

    A row's lag is how far its timestamp trails the latest timestamp of any row with a lower seq.
    """
    all_logs_df = union_by_name(
        *(
            log_df.select(F.lit(name).alias("log_name"), *LOG_KEYS[name], "ts")
            for name, log_df in logs.items()
        )
    )
    row_counts_df = all_logs_df.groupBy(*all_logs_df.columns).agg(
        F.count("*").alias("copies")
    )
    # Rows with the same seq are ordered by timestamp, so rows from one request add no lag.
    timeline = Timeline.of(row_counts_df, ["log_name"], ["seq", "ts"], like=all_logs_df)
    lag = micros_between("ts", "latest_ts")
    return (
        timeline.running(latest_ts=running_max("ts"))
        .rows()
        .groupBy("log_name", utc_day().alias("day"))
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if(lag > to_micros(lateness_threshold)).alias("late_rows"),
            F.max(lag).alias("max_lag_micros"),
        )
    )


def _requested_product_id() -> Column:
    """Return the raw product ID string from a product view or cart post."""
    viewed_id = F.when(is_page_request("product"), query_param("id"))
    return viewed_id.when(is_page_request("cart"), form_field("product_id"))
