"""Jobs that decode cart requests and replay cart event logs to rebuild cart state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import carts, replay, requests
from tillworks.operators.joins import union_by_name
from tillworks.sources.arrivals import PendingFiles
from tillworks.sources.folders import materialize, new_temp_path
from tillworks.sources.snapshots import open_snapshot, publishing, write_table
from tillworks.sources.tables import Source, read_table, read_tables


def decode_cart_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Decode raw cart-page requests into a typed ``cart_events`` table."""
    events_df = requests.decode_cart_requests(
        read_table(spark, source, "requests")
    ).distinct()
    written_df = write_table(events_df, target, "cart_events")
    return written_df.select(
        "seq", "sub_seq", "session_id", "ts", "op", "product_id", "quantity"
    )


def explode_quantity_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Explode cart forms into one row per quantity field, with its validation outcome."""
    return requests.explode_quantity_updates(read_table(spark, source, "requests"))


def carts_from_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild and price every visitor's cart from raw requests and logouts.

    Publishes ``carts`` (line items with cart-level metrics) and ``refused_adds``.
    """
    products_df, *log_dfs = read_tables(
        spark, source, "products", "requests", "account_events"
    )
    events_df = materialize(
        carts.validate_cart_adds(requests.build_web_cart_events(*log_dfs), products_df)
    )
    final_state_df = replay.replay_validated_events(
        events_df.where(F.col("outcome") == "ok")
    )
    lines_df = materialize(
        carts.cart_lines(final_state_df, products_df).drop("img", "stock")
    )
    with publishing(spark, target) as snapshot:
        snapshot.write("refused_adds", carts.get_rejected_adds(events_df))
        return snapshot.write("carts", carts.add_cart_metrics(lines_df))


def replay_carts(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild app and kiosk carts from their event log alone, without a saved snapshot."""
    return replay.replay_carts(*read_tables(spark, source, "cart_events", "products"))


def merge_cart_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    saved_carts: str | None = None,
    log: str | None = None,
    seqs_per_load: int | None = None,
) -> DataFrame:
    """Incrementally merge the cart log into the saved carts and return a line-level diff.

    Each batch publishes a new ``saved_carts`` and records ``last_seq`` as the high-water mark from
    which later runs resume. A batch covers ``seqs_per_load`` seq values, or all remaining ones.
    Late-arriving events at or below the high-water mark are still applied in order, because the
    snapshot retains the underlying ``surviving_actions`` and a manifest of processed files.

    ``saved_carts`` and ``log`` optionally override the source's paths for those tables.
    """
    target = target or new_temp_path(spark, "output")
    initial_carts_df = read_table(spark, source, "saved_carts", saved_carts)
    snapshot = open_snapshot(spark, target)
    pending_files = PendingFiles(snapshot, "saved_carts", source, cart_events=log)
    events_df = read_table(spark, source, "cart_events", log)
    products_df = read_table(spark, source, "products")
    high_water_mark = snapshot.marks.get("last_seq")
    batch_df, last_seq = _get_next_batch(events_df, high_water_mark, seqs_per_load)
    if high_water_mark is not None:
        batch_df = union_by_name(
            batch_df,
            pending_files.rows("cart_events").where(F.col("seq") <= high_water_mark),
        )

    has_pending_files = "saved_carts" not in snapshot or pending_files.exist()
    while has_pending_files or last_seq is not None:
        has_prior_state = "surviving_actions" in snapshot
        prior_actions_df = (
            snapshot.read("surviving_actions")
            if has_prior_state
            else replay.saved_lines_to_actions(initial_carts_df)
        )
        high_water_mark = high_water_mark if last_seq is None else last_seq
        with publishing(spark, target) as snapshot:
            merged_df = snapshot.write(
                "surviving_actions",
                replay.merge_actions(batch_df, products_df, prior_actions_df),
            )
            snapshot.write("saved_carts", replay.compute_final_lines(merged_df))
            snapshot.marks["last_seq"] = high_water_mark
            if has_pending_files:
                pending_files.record(snapshot)
        (batch_df, last_seq), has_pending_files = (
            _get_next_batch(events_df, high_water_mark, seqs_per_load),
            False,
        )
    return carts.diff_cart_snapshots(initial_carts_df, snapshot.read("saved_carts"))


def cart_size_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cart's item count, units and subtotal after each cart action."""
    history_df = replay.build_cart_history(
        *read_tables(spark, source, "cart_events", "products")
    ).rows()
    return history_df.select(
        "seq",
        "sub_seq",
        "session_id",
        "op",
        "item_count",
        "units",
        "subtotal",
        "changed",
    )


def _get_next_batch(
    events_df: DataFrame, high_water_mark: int | None, seqs_per_load: int | None
) -> tuple[DataFrame, int | None]:
    """Return the next batch of events and its maximum seq, which is None for an empty batch."""
    if seqs_per_load is not None and seqs_per_load < 1:
        raise ValueError("a load must cover at least one seq")
    batch_df = (
        events_df
        if high_water_mark is None
        else events_df.where(F.col("seq") > high_water_mark)
    )
    min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
    if seqs_per_load is None or min_seq is None or max_seq - min_seq < seqs_per_load:
        return batch_df, max_seq
    batch_df = batch_df.where(F.col("seq") < min_seq + seqs_per_load)
    return batch_df, batch_df.agg(F.max("seq")).first()[0]
