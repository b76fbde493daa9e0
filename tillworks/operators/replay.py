"""Replay a cart event log in order, using running aggregates instead of row-by-row iteration.

An 'add' increments or creates a line if its product is listed and its quantity is positive. A
'set' overwrites an existing line if its quantity is positive. A 'remove' deletes a line and a
'clear' deletes all lines. No other event changes a cart, including 'checkout'.

These operations are not commutative, but they reduce to running totals. Clears split a session
into *epochs*, each of which starts with an empty cart. Within an epoch, a line's quantity is the
sum of its adds plus a correction determined by its last remove or effective set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_amount, line_total
from tillworks.operators.carts import LINE_KEY
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import union_by_name
from tillworks.operators.timeline import Timeline, last_non_null, running_count, total

EVENT_ORDER = ["seq", "sub_seq"]
ACTION_COLUMNS = [*LINE_KEY, *EVENT_ORDER, "action", "quantity"]

# Saved lines are inserted into the log as adds from this position, before every real event.
_OPENING = {"seq": -(2**63), "sub_seq": -(2**31)}


def is_action(*actions: str) -> Column:
    """Return whether an event's ``action`` is one of ``actions``."""
    return F.col("action").isin(*actions)


def position() -> Column:
    """Return an event's position in the log as a sortable struct."""
    return F.struct(*EVENT_ORDER)


def derive_cart_actions(events_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each event's catalog ``price`` and its ``action``: its op, or 'none' if rejected."""
    priced_df = with_product(events_df, products, "listed", "price")
    return priced_df.withColumn("action", _derive_action(F.col("listed"))).drop(
        "listed"
    )


def saved_lines_to_actions(saved_lines_df: DataFrame) -> DataFrame:
    """Convert saved lines to add actions that precede every real event."""
    # Hash lines across the initial positions so that a very large cart can be split into slices.
    sub_seq_offset = F.pmod(F.xxhash64("product_id"), F.lit(2**30)).cast("int")
    return saved_lines_df.select(
        *LINE_KEY,
        "quantity",
        F.lit(_OPENING["seq"]).alias("seq"),
        (sub_seq_offset + _OPENING["sub_seq"]).alias("sub_seq"),
        F.lit("add").alias("action"),
    )


def replay_carts(
    events_df: DataFrame, products: DataFrame, saved_lines_df: DataFrame | None = None
) -> DataFrame:
    """Return the final lines of every cart, starting from ``saved_lines_df`` or from empty."""
    initial_actions_df = (
        None if saved_lines_df is None else saved_lines_to_actions(saved_lines_df)
    )
    return compute_final_lines(merge_actions(events_df, products, initial_actions_df))


def replay_validated_events(events_df: DataFrame) -> DataFrame:
    """Replay carts from empty, for a log whose rejected adds have already been filtered out."""
    actions_df = events_df.withColumn("action", _derive_action(is_listed=F.lit(True)))
    return compute_final_lines(surviving_actions(actions_df.select(*ACTION_COLUMNS)))


def merge_actions(
    events_df: DataFrame, products: DataFrame, kept: DataFrame | None
) -> DataFrame:
    """Merge events with the previously retained actions ``kept`` and apply ``surviving_actions``.

    The events may arrive late or may have been merged already.
    """
    kept = None if kept is None else kept.select(*ACTION_COLUMNS)
    actions_df = union_by_name(
        derive_cart_actions(events_df, products).select(*ACTION_COLUMNS), kept
    )
    return surviving_actions(actions_df, like=union_by_name(events_df, kept))


def surviving_actions(
    actions_df: DataFrame, within: Sequence[str] = (), like: DataFrame | None = None
) -> DataFrame:
    """Compact the log to the distinct actions that can affect the final carts, even with late data.

    This retains a cart's last clear and, for each line since then, its last remove and the adds
    and last set after that. ``later_sets`` indicates whether an add precedes that set. The
    ``within`` columns identify the cart when a session has several.
    """
    changes_df = actions_df.where(is_action("add", "set", "remove", "clear"))
    return (
        Timeline.of(changes_df, ["session_id"], EVENT_ORDER, distinct=True, like=like)
        .running(
            within=within,
            backwards=True,
            later_clears=running_count(is_action("clear"), inclusive=False),
        )
        .where(F.col("later_clears") == 0)
        .running(
            within=[*within, "product_id"],
            backwards=True,
            later_removes=running_count(is_action("remove"), inclusive=False),
            later_sets=running_count(is_action("set"), inclusive=False),
        )
        .where(is_action("clear") | (F.col("later_removes") == 0))
        .where(~is_action("set") | (F.col("later_sets") == 0))
        .rows()
        .drop("later_clears", "later_removes")
    )


def compute_final_lines(compacted_df: DataFrame, *cart_cols: str) -> DataFrame:
    """Aggregate compacted actions into cart lines. A set applies only if an add precedes it."""
    quantity = F.col("quantity")
    no_later_sets = F.col("later_sets") == 0
    added_quantity = F.sum(F.when(is_action("add") & no_later_sets, quantity))
    is_set_effective = F.bool_or(is_action("add") & ~no_later_sets)
    set_plus_added_quantity = F.sum(F.when(no_later_sets, quantity))
    return (
        compacted_df.where(is_action("add", "set"))
        .groupBy(*LINE_KEY, *cart_cols)
        .agg(
            F.when(is_set_effective, set_plus_added_quantity)
            .otherwise(added_quantity)
            .alias("quantity")
        )
        .where(F.col("quantity").isNotNull())
    )


def build_line_history(events_df: DataFrame, products: DataFrame) -> Timeline:
    """Deduplicate events and annotate each with its ``epoch`` and its effect on its line.

    ``held`` is the line's quantity after the event, or 0 if absent, and ``change`` is the delta
    the event caused. A clear belongs to the epoch that it ends. ``checkout_no`` is the running
    count of the session's checkouts.
    """
    # Use decimal: the running sum includes adds that were later removed, so it can overflow 64 bits.
    add_quantity = (
        F.when(is_action("add"), F.col("quantity")).otherwise(0).cast("decimal(20,0)")
    )
    overwrite_quantity = F.when(is_action("remove"), 0).when(
        is_action("set") & F.col("present"), F.col("quantity")
    )
    correction = overwrite_quantity - F.col("added")
    quantity_after = F.col("added") + F.zeroifnull("correction")
    quantity_before = F.col("added") - add_quantity + F.zeroifnull("correction_before")
    line_partition_cols = ["epoch", "product_id"]
    actions_df = derive_cart_actions(events_df, products)
    return (
        Timeline.of(
            actions_df, ["session_id"], EVENT_ORDER, distinct=True, like=events_df
        )
        .running(
            epoch=running_count(is_action("clear"), inclusive=False),
            checkout_no=running_count(is_action("checkout")),
        )
        .running(
            within=line_partition_cols,
            added=total(add_quantity),
            present=last_non_null(F.when(is_action("add", "remove"), is_action("add"))),
        )
        .running(
            within=line_partition_cols,
            correction=last_non_null(correction),
            correction_before=last_non_null(correction, inclusive=False),
        )
        .derive(
            held=quantity_after.cast("bigint"),
            change=(quantity_after - quantity_before).cast("bigint"),
        )
        .drop("added", "present", "correction", "correction_before", "quantity")
    )


def build_cart_history(events_df: DataFrame, products: DataFrame) -> Timeline:
    """Extend ``build_line_history`` with the cart totals after each event and a ``changed`` flag."""
    quantity, change = F.col("held"), F.col("change")
    line_count_delta = (quantity > 0).cast("bigint") - (quantity - change > 0).cast(
        "bigint"
    )

    def reset_on_clear(col_name: str) -> Column:
        return F.when(is_action("clear"), 0).otherwise(F.col(col_name))

    return (
        build_line_history(events_df, products)
        .running(
            within=["epoch"],
            item_count=total(line_count_delta),
            units=total(change),
            subtotal=total(line_total(quantity="change")),
        )
        .derive(
            changed=(change != 0) | (is_action("clear") & (F.col("item_count") > 0)),
            item_count=reset_on_clear("item_count"),
            units=reset_on_clear("units"),
            subtotal=to_amount(reset_on_clear("subtotal")),
        )
    )


def _derive_action(is_listed: Column) -> Column:
    op = F.col("op")
    is_positive = F.col("quantity") > 0
    is_valid = (
        ((op == "add") & is_positive & is_listed)
        | ((op == "set") & is_positive)
        | op.isin("remove", "clear", "checkout")
    )
    return F.when(is_valid, op).otherwise("none")
