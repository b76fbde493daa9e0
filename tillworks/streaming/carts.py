"""Streaming jobs for cart events, carts, checkouts and cart expiry.

A late event can belong anywhere in a session's history, and a kiosk session's history is too large
for a single state store entry. These jobs therefore store their state in tables and replay only
the sessions affected by each micro-batch, using the batch operators that split skewed sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import line_total, total_amount
from tillworks.functions.times import (
    DAY,
    timestamp_literal,
    to_micros,
    time_bucket_start,
)
from tillworks.operators import carts
from tillworks.operators.carts import LINE_KEY
from tillworks.operators.catalog import with_product
from tillworks.operators.idle_carts import (
    build_cart_activity_windows,
    get_carts_at_expiry,
)
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.orders import compute_checkout_outcomes
from tillworks.operators.replay import (
    ACTION_COLUMNS,
    EVENT_ORDER,
    compute_final_lines,
    merge_actions,
    position,
)
from tillworks.operators.requests import decode_cart_requests, build_web_cart_events
from tillworks.sources.folders import materialize
from tillworks.sources.snapshots import SnapshotWriter
from tillworks.sources.tables import read_table
from tillworks.streaming.live_tables import (
    LiveTable,
    get_days_from_earliest,
    get_epoch_days,
    get_time_bounds,
)
from tillworks.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_stream,
    run_stream,
)

CART_EVENTS = LiveTable("cart_events", dated_by="ts")
REFUSED_ADDS = LiveTable("refused_adds", dated_by="ts")
CARTS = LiveTable("carts", ["session_id"], sorted_by="session_id")
WEB_CARTS = LiveTable("carts", LINE_KEY, sorted_by="session_id")
REFUSED_WEB_ADDS = LiveTable("refused_adds", EVENT_ORDER, dated_by="ts")
CHECKOUTS = LiveTable("checkouts", EVENT_ORDER, dated_by="ts")
EXPIRED_CARTS = LiveTable(
    "expired_carts", ["session_id", "expired_at"], "expired_at", "session_id"
)

_SURVIVING = LiveTable(
    "surviving_actions", ["session_id", *EVENT_ORDER], sorted_by="session_id"
)
_SPELLS = LiveTable(
    "spells", EXPIRED_CARTS.key, dated_by="expired_at", sorted_by="session_id"
)
_JOURNAL = LiveTable("journal", dated_by="ts", sorted_by="session_id")
# Positions of the last event and last clear written to the journal, per batch, session and day.
_JOURNAL_INDEX = LiveTable("journal_index", sorted_by="session_id")


def stream_cart_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Decode requests into deduplicated ``cart_events``, partitioned by day.

    Invalid adds are written to ``refused_adds`` instead.
    """
    products = read_table(spark, source, "products")
    decoded_events = decode_cart_requests(
        read_stream(spark, source, "requests", options)
    )

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        validated = carts.validate_cart_adds(events, products)
        is_valid = F.col("outcome") == "ok"
        CART_EVENTS.add(snapshot, validated.where(is_valid))
        REFUSED_ADDS.add(snapshot, validated.where(~is_valid))

    snapshot = run_stream(
        decoded_events, process_batch, target, options, once_per=EVENT_ORDER
    )
    return union_by_name(
        CART_EVENTS.read(snapshot), REFUSED_ADDS.read(snapshot)
    ).select(
        *EVENT_ORDER, "session_id", "ts", "op", "product_id", "quantity", "outcome"
    )


def stream_carts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each session's current cart, including empty carts, as cart actions arrive.

    Only actions that can still affect a cart are retained, so a clear evicts all earlier actions.
    """
    products = read_table(spark, source, "products")

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        lines = _merge_cart_events(events, products, snapshot)
        previous_carts = CARTS.matching(snapshot, events.select("session_id"))
        session_seqs = union_by_name(
            events.withColumnRenamed("seq", "last_seq"), previous_carts
        )
        CARTS.add(snapshot, _aggregate_cart_lines(lines, session_seqs, products))

    events = read_stream(spark, source, "cart_events", options)
    return CARTS.read(run_stream(events, process_batch, target, options))


def stream_carts_from_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each web visitor's priced cart lines from raw requests and logout events.

    Either log may lag the other: a late logout only clears actions that precede it in seq order.
    Rejected adds are written to ``refused_adds``.
    """
    products = read_table(spark, source, "products")

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        priced_lines = carts.cart_lines(
            _merge_cart_events(events, products, snapshot), products
        )
        lines = carts.add_cart_metrics(materialize(priced_lines.drop("img", "stock")))
        previous_lines = WEB_CARTS.matching(snapshot, events.select("session_id"))
        WEB_CARTS.replace(snapshot, previous_lines, lines)
        REFUSED_WEB_ADDS.add(snapshot, carts.refused_adds(events, products))

    streams = (
        read_stream(spark, source, name, options)
        for name in ("requests", "account_events")
    )
    return WEB_CARTS.read(
        run_stream(build_web_cart_events(*streams), process_batch, target, options)
    )


def stream_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Validate and price ``checkouts`` on arrival, recomputing any that a late event precedes."""
    products = read_table(spark, source, "products")

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        if _JOURNAL.name in snapshot:
            first_positions = events.groupBy("session_id").agg(
                F.min(position()).alias("first_new")
            )
            replayed = compute_checkout_outcomes(
                union_by_name(
                    events, _read_events_since_clear(first_positions, snapshot)
                ),
                products,
            )
            checkouts = lookup_join(replayed, first_positions, "session_id")
            checkouts = checkouts.where(position() >= F.col("first_new"))
        else:
            checkouts = compute_checkout_outcomes(events, products)
        output_columns = ("session_id", "ts", "item_count", "subtotal", "outcome")
        CHECKOUTS.add(snapshot, checkouts.select(*EVENT_ORDER, *output_columns))
        _JOURNAL.add(snapshot, events)
        journal_index = events.groupBy(
            "session_id", time_bucket_start("ts", DAY).alias("day_start")
        ).agg(
            F.max(position()).alias("last_event"),
            F.max(F.when(F.col("op") == "clear", position())).alias("last_clear"),
        )
        _JOURNAL_INDEX.add(snapshot, journal_index)

    events = read_stream(spark, source, "cart_events", options)
    return CHECKOUTS.read(run_stream(events, process_batch, target, options))


def stream_expired_carts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    idle: timedelta = DAY,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Record carts that expire after ``idle`` inactivity (a day by default), for reminders.

    Expiry is measured against the maximum event time in the stream. An active session is stored as
    one row with the start and end of its activity window, and its events are replayed only when it
    expires. A late event within the idle gap retracts the expiry, so past day partitions are
    retained, but they are read only when such an event arrives.
    """
    products = read_table(spark, source, "products")

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        previous_max_ts = snapshot.marks.get("clock")
        max_ts = events.agg(
            F.unix_micros(F.greatest(F.max("ts"), timestamp_literal(previous_max_ts)))
        ).first()[0]
        snapshot.marks["clock"] = max_ts
        expired_at = F.col("expired_at")
        is_expired = expired_at < timestamp_literal(max_ts)

        (batch_start, _), days = get_time_bounds(events, "ts"), get_days_from_earliest(
            get_epoch_days(events, "ts")
        )
        existing_windows = _SPELLS.matching(
            snapshot, events.select("session_id"), expired_at >= batch_start, days
        )
        updated_windows = materialize(
            build_cart_activity_windows(events, existing_windows, idle)
        )
        _SPELLS.replace(snapshot, existing_windows, updated_windows)
        _JOURNAL.add(snapshot, events)

        expired_windows = updated_windows.where(is_expired)
        previous_expired_carts = None
        if previous_max_ts is not None:
            elapsed_days = range(
                previous_max_ts // to_micros(DAY), max_ts // to_micros(DAY) + 1
            )
            newly_expired = _SPELLS.read(
                snapshot,
                where=is_expired & (expired_at >= timestamp_literal(previous_max_ts)),
                days=elapsed_days,
            )
            expired_windows = materialize(
                union_by_name(expired_windows, newly_expired).distinct()
            )
            previous_expired_carts = EXPIRED_CARTS.matching(
                snapshot, existing_windows.select(*_SPELLS.key), days=days
            )
        activity_days = get_epoch_days(expired_windows, "started_at", "ended_at")
        history = _JOURNAL.read(
            snapshot, expired_windows.select("session_id"), days=activity_days
        )
        EXPIRED_CARTS.replace(
            snapshot,
            previous_expired_carts,
            get_carts_at_expiry(expired_windows, history, products, idle),
        )

    events = read_stream(spark, source, "cart_events", options)
    return EXPIRED_CARTS.read(run_stream(events, process_batch, target, options))


def _merge_cart_events(
    events: DataFrame, products: DataFrame, snapshot: SnapshotWriter
) -> DataFrame:
    """Merge a batch into the stored cart actions and return the lines of the affected carts."""
    existing_actions = _SURVIVING.matching(snapshot, events.select("session_id"))
    merged_actions = materialize(merge_actions(events, products, existing_actions))
    _SURVIVING.replace(
        snapshot, existing_actions, merged_actions.select(*ACTION_COLUMNS)
    )
    return compute_final_lines(merged_actions)


def _read_events_since_clear(
    first_positions: DataFrame, snapshot: SnapshotWriter
) -> DataFrame:
    """Read each session's journal events after the last indexed clear before its ``first_new``."""
    journal_index = _JOURNAL_INDEX.matching(
        snapshot, first_positions.select("session_id")
    )
    earlier_clear = F.when(
        F.col("last_clear") < F.col("first_new"), F.col("last_clear")
    )
    by_session = lookup_join(journal_index, first_positions, "session_id").groupBy(
        "session_id"
    )
    replay_starts = materialize(by_session.agg(F.max(earlier_clear).alias("cleared")))

    def filter_after_clear(df: DataFrame, event_position: Column) -> DataFrame:
        is_after_clear = F.col("cleared").isNull() | (event_position > F.col("cleared"))
        return (
            lookup_join(df, replay_starts, "session_id")
            .where(is_after_clear)
            .drop("cleared")
        )

    days = get_epoch_days(
        filter_after_clear(journal_index, F.col("last_event")), "day_start"
    )
    events = _JOURNAL.read(snapshot, replay_starts.select("session_id"), days=days)
    return materialize(filter_after_clear(events, position()))


def _aggregate_cart_lines(
    lines: DataFrame, session_seqs: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per session in ``session_seqs``, with its cart lines collected into arrays."""
    line = F.when(F.col("product_id").isNotNull(), F.struct("product_id", "quantity"))
    sorted_lines = F.sort_array(F.collect_list(line))
    return (
        union_by_name(
            with_product(lines, products, "price"),
            session_seqs.select("session_id", "last_seq"),
        )
        .groupBy("session_id")
        .agg(
            sorted_lines["product_id"].alias("product_ids"),
            sorted_lines["quantity"].alias("quantities"),
            total_amount(line_total()).alias("subtotal"),
            F.max("last_seq").alias("last_seq"),
        )
    )
