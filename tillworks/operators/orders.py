"""Derive orders from the cart event log, since the shop does not store them.

An order is a checkout of a non-empty cart. It changes neither the cart nor the stock. Only
``order_lines`` expands every line of every order: repeated checkouts in a session make that
table far larger than the log, so the reports are computed from the log's deltas instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import average_amount, line_total, total_amount
from tillworks.functions.requests import is_page_request
from tillworks.functions.text import first_matching_rule
from tillworks.functions.times import (
    micros_between,
    explode_report_periods,
    utc_day,
    week_start,
)
from tillworks.operators.carts import LINE_KEY
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import lookup_join, spread, union_by_name
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.replay import (
    EVENT_ORDER,
    build_cart_history,
    is_action,
    build_line_history,
    position,
)
from tillworks.operators.timeline import (
    Timeline,
    running_max,
    last_non_null,
    running_count,
    total,
)
from tillworks.sources.folders import materialize

# A line that stays in a cart across checkouts is exploded in blocks of this many orders.
_ORDERS_PER_BLOCK = 1_000


def compute_checkout_outcomes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each checkout with its cart totals and its outcome, 'placed' or 'empty_cart'."""
    outcome = first_matching_rule("empty_cart", placed=F.col("item_count") > 0).alias(
        "outcome"
    )
    checkouts_df = (
        build_cart_history(events, products).rows().where(is_action("checkout"))
    )
    return checkouts_df.select(
        *EVENT_ORDER, "session_id", "ts", outcome, "item_count", "units", "subtotal"
    )


def order_lines(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one priced row per order and cart line, as of the time of checkout."""
    intervals_df = materialize(
        _build_line_intervals(
            build_line_history(events, products), "checkout_no", is_action("checkout")
        ).select(
            *LINE_KEY,
            *EVENT_ORDER,
            "ts",
            "action",
            "checkout_no",
            "held",
            "price",
            "first",
            "last",
        )
    )
    checkouts_df = intervals_df.where(is_action("checkout")).select(
        "session_id", "checkout_no", *EVENT_ORDER, F.col("ts").alias("ordered_at")
    )
    block_starts = F.sequence("first", "last", F.lit(_ORDERS_PER_BLOCK))
    block_end = F.least("last", F.col("block") + (_ORDERS_PER_BLOCK - 1))
    blocks_df = intervals_df.where(~is_action("checkout")).withColumn(
        "block", F.explode(block_starts)
    )
    lines_df = spread(blocks_df, *LINE_KEY, "block").select(
        *LINE_KEY,
        F.col("held").alias("quantity"),
        "price",
        F.explode(F.sequence("block", block_end)).alias("checkout_no"),
    )
    return lookup_join(
        lines_df, checkouts_df, ["session_id", "checkout_no"], "inner"
    ).select(
        *EVENT_ORDER,
        "session_id",
        "ordered_at",
        "product_id",
        "quantity",
        "price",
        line_total().alias("line_total"),
    )


def reconcile_confirmations(orders_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Match each placed web order to the confirmation page view that directly follows it.

    An order is 'confirmed' or 'unconfirmed'. An unmatched view is 'shown_again' if its session
    has an earlier order, and 'no_order' otherwise.
    """
    request_cols = ["seq", "session_id", "ts"]
    is_order = F.col("is_order")
    orders_and_views_df = materialize(
        union_by_name(
            orders_df.select(*request_cols, "subtotal", F.lit(True).alias("is_order")),
            requests_df.where(is_page_request("placeorder")).select(
                *request_cols, F.lit(False).alias("is_order")
            ),
        )
    )
    confirmation_seq = F.when(is_order & ~F.col("next.is_order"), F.col("next.seq"))
    status = first_matching_rule(
        "no_order",
        confirmed=confirmation_seq.isNotNull(),
        unconfirmed=is_order,
        shown_again=F.col("orders") > 0,
    )
    return (
        Timeline.of(orders_and_views_df, ["session_id"], ["seq"], distinct=True)
        .running(
            after_order=last_non_null("is_order", inclusive=False),
            orders=running_count(is_order),
        )
        .alongside(
            backwards=True,
            next=last_non_null(F.struct("seq", "is_order"), inclusive=False),
        )
        .rows()
        .where(is_order | ~F.col("after_order").eqNullSafe(True))
        .withColumns({"status": status, "confirmation_seq": confirmation_seq})
        .select(*request_cols, "status", "confirmation_seq", "subtotal")
    )


def rollup_order_value(checkouts_df: DataFrame) -> DataFrame:
    """Aggregate checkouts, orders, buyers and order value per day, per week and overall."""
    per_session_df = (
        checkouts_df.select("*", explode_report_periods(utc_day()))
        .groupBy("level", "period", "session_id")
        .agg(
            F.count("*").alias("checkouts"),
            F.count_if(F.col("outcome") == "placed").alias("orders"),
            F.sum("subtotal").alias("value"),
        )
    )
    return (
        per_session_df.groupBy("level", "period")
        .agg(
            F.sum("checkouts").alias("checkouts"),
            F.sum("orders").alias("order_count"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
            total_amount("value").alias("order_value"),
        )
        .withColumn(
            "average_value", average_amount(F.col("order_value"), F.col("order_count"))
        )
    )


def find_repeated_orders(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders with the same products and quantities as the session's previous order.

    Two orders are equal if every line removed between them was restored with the same quantity
    and no other line was added. Checking this takes two rows per change, regardless of cart size.
    """
    history = build_cart_history(events, products).running(
        order_no=running_count(_is_order()),
        previous=last_non_null(
            F.when(_is_order(), F.struct("seq", "ts")), inclusive=False
        ),
    )
    intervals_df = materialize(_build_line_intervals(history, "order_no", _is_order()))

    def build_boundary(order_no: Column, delta: int) -> Column:
        return F.struct(order_no.alias("order_no"), F.lit(delta).alias("step"))

    boundaries = F.array(
        build_boundary(F.col("first"), 1), build_boundary(F.col("last") + 1, -1)
    )
    changed_orders_df = (
        intervals_df.where(~is_action("checkout"))
        .select(*LINE_KEY, "held", F.inline(boundaries))
        .groupBy(*LINE_KEY, "held", "order_no")
        .agg(F.sum("step").alias("balance"))
        .where(F.col("balance") != 0)
        .select("session_id", "order_no")
        .distinct()
    )
    return (
        intervals_df.where(is_action("checkout") & (F.col("order_no") > 1))
        .join(changed_orders_df, ["session_id", "order_no"], "anti")
        .select(
            *EVENT_ORDER,
            "session_id",
            F.col("previous.seq").alias("previous_seq"),
            micros_between("previous.ts", "ts").alias("gap_micros"),
            "item_count",
            "subtotal",
        )
    )


def get_last_order_lines(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines of each session's last order, with that order's ``seq`` and ``sub_seq``."""
    order_position = F.when(_is_order(), F.struct(*EVENT_ORDER, "epoch"))
    return (
        build_cart_history(events, products)
        .running(backwards=True, last_order=running_max(order_position))
        .rows()
        .where((F.col("change") != 0) & (F.col("epoch") == F.col("last_order.epoch")))
        .groupBy(*LINE_KEY, "last_order")
        .agg(F.sum("change").alias("quantity"))
        .where(F.col("quantity") > 0)
        .select(*LINE_KEY, "last_order.seq", "last_order.sub_seq", "quantity")
    )


def allocate_stock(lines_df: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate stock to order lines in FIFO order and compute each line's ``shortfall``."""
    demand_timeline = Timeline.of(
        materialize(lines_df), ["product_id"], EVENT_ORDER
    ).running(ahead=total(F.col("quantity").cast("decimal(20,0)"), inclusive=False))
    remaining_stock = F.greatest(F.zeroifnull("stock") - F.col("ahead"), F.lit(0))
    allocated = F.least(remaining_stock.cast("bigint"), "quantity")
    return with_product(demand_timeline.rows(), products, "stock").select(
        *LINE_KEY,
        F.col("seq").alias("order_seq"),
        "quantity",
        allocated.alias("allocated"),
        (F.col("quantity") - allocated).alias("shortfall"),
    )


def compute_weekly_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ordered ``units`` and ``order_value`` per product and week.

    A line change counts once for every later checkout in its epoch. Late-arriving rows can put
    those checkouts out of week order, so they are counted separately for each week.
    """
    checkout_week = F.when(is_action("checkout"), week_start(utc_day()))
    history_df = materialize(
        build_line_history(events, products)
        .rows()
        .where(is_action("checkout") | (F.col("change") != 0))
        .select(
            *LINE_KEY,
            *EVENT_ORDER,
            "epoch",
            "change",
            "price",
            checkout_week.alias("week_start"),
        )
    )
    checkouts_df = history_df.where(F.col("week_start").isNotNull())
    last_checkouts_df = checkouts_df.groupBy("session_id", "epoch", "week_start").agg(
        F.max(position()).alias("last_checkout")
    )
    changes_df = history_df.where(F.col("change") != 0).drop("week_start")
    changes_df = (
        lookup_join(changes_df, last_checkouts_df, ["session_id", "epoch"], "inner")
        .where(position() < F.col("last_checkout"))
        .drop("last_checkout")
    )
    units = F.sum(F.col("change").cast("decimal(20,0)") * F.col("later_checkouts"))
    return (
        Timeline.of(
            union_by_name(checkouts_df, changes_df),
            ["session_id"],
            EVENT_ORDER,
            like=history_df,
        )
        .running(
            within=["epoch", "week_start"],
            backwards=True,
            later_checkouts=running_count(F.col("change") == 0),
        )
        .rows()
        .groupBy("week_start", "product_id", "price")
        .agg(units.cast("bigint").alias("units"))
        .where(F.col("units") > 0)
        .select(
            "week_start",
            "product_id",
            "units",
            line_total(quantity="units").alias("order_value"),
        )
    )


def rank_best_sellers(sales_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` products by value, with their rank in the previous week.

    The previous rank may exceed ``n``. It is computed by counting higher-ranked products, which
    avoids a full sort of any week.
    """
    sales_df = materialize(sales_df).withColumn(
        "standing", F.struct((-F.col("order_value")).alias("behind"), "product_id")
    )
    top_df = materialize(top_n_per_group(sales_df, ["week_start"], ["standing"], n))
    previous_week_df = sales_df.select(
        F.date_add("week_start", 7).alias("week_start"), "product_id", "standing"
    )
    top_previous_week_df = previous_week_df.join(
        top_df, ["week_start", "product_id"], "semi"
    )
    sort_keys_df = previous_week_df.select(
        "week_start", F.col("standing").alias("rival")
    )
    previous_ranks_df = (
        lookup_join(sort_keys_df, top_previous_week_df, "week_start", "inner")
        .where(F.col("rival") <= F.col("standing"))
        .groupBy("week_start", "product_id")
        .agg(F.count("*").alias("previous_place"))
    )
    return top_df.join(previous_ranks_df, ["week_start", "product_id"], "left").select(
        "week_start", "place", "product_id", "units", "order_value", "previous_place"
    )


def _is_order() -> Column:
    return is_action("checkout") & (F.col("item_count") > 0)


def _build_line_intervals(
    history: Timeline, counter_col: str, checkout_filter: Column
) -> DataFrame:
    """Return the checkouts matching ``checkout_filter`` and each line state's validity interval.

    ``counter_col`` numbers those checkouts, and ``first`` and ``last`` are the inclusive bounds
    of the interval. A state is valid until its line changes or its epoch ends.
    """
    return (
        history.where(checkout_filter | (F.col("change") != 0))
        .running(within=["epoch"], backwards=True, epoch_end=running_max(counter_col))
        .alongside(
            within=["epoch", "product_id"],
            backwards=True,
            next_change=last_non_null(
                F.when(F.col("change") != 0, F.col(counter_col)), inclusive=False
            ),
        )
        .derive(
            first=F.col(counter_col) + 1, last=F.coalesce("next_change", "epoch_end")
        )
        .rows()
        .where(
            checkout_filter | ((F.col("held") > 0) & (F.col("first") <= F.col("last")))
        )
    )
