"""Jobs that reconstruct orders from the cart logs and report on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import is_blank
from tillworks.operators import customers, idle_carts, mail, orders
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.logins import join_logged_in_user
from tillworks.operators.replay import EVENT_ORDER
from tillworks.operators.requests import build_web_cart_events
from tillworks.plans.order_loads import OrderLoad
from tillworks.sources.folders import materialize
from tillworks.sources.snapshots import publishing, write_table
from tillworks.sources.tables import Source, read_table, read_tables


def orders_from_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Determine the outcome of each logged place-order request from the cart state at that time.

    Maintains ``orders`` and ``refused_checkouts``, partitioned by day. Later runs read only new
    files, and correct the checkouts affected by late-arriving requests and logouts.
    """
    products = read_table(spark, source, "products")
    is_placed = F.col("outcome") == "placed"
    with publishing(spark, target) as snapshot:
        load = OrderLoad.of_web(snapshot, source, "orders")
        checkouts = materialize(
            orders.compute_checkout_outcomes(load.history, products)
        )
        return union_by_name(
            load.publish("orders", checkouts.where(is_placed)),
            load.publish("refused_checkouts", checkouts.where(~is_placed)),
        ).drop("sub_seq")


def order_lines_from_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build web order lines from raw requests and logouts, partitioned by day.

    The logs can be loaded into ``web_order_lines`` incrementally, in any order.
    """
    products = read_table(spark, source, "products")
    with publishing(spark, target) as snapshot:
        load = OrderLoad.of_web(snapshot, source, "web_order_lines")
        lines = with_product(
            orders.order_lines(load.history, products), products, "name"
        )
        line_columns = ("product_id", "quantity", "name", "price", "line_total")
        lines = lines.select(*EVENT_ORDER, "session_id", "ordered_at", *line_columns)
        return load.publish("web_order_lines", lines, "ordered_at").drop("sub_seq")


def reconcile_order_confirmations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile web orders with confirmation page views, which can occur without an order."""
    products, requests = read_tables(spark, source, "products", "requests")
    placed_orders = _get_placed_orders(_read_web_events(spark, source), products)
    return write_table(
        orders.reconcile_confirmations(placed_orders, requests),
        target,
        "reconciliation",
    )


def checkout_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each app and kiosk checkout's outcome and value from the cart state at that time."""
    return orders.compute_checkout_outcomes(*_read_events_and_products(spark, source))


def order_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build app and kiosk order lines, partitioned by day, since the shop does not store them.

    Later runs read only new files and rewrite only the affected partitions.
    """
    products = read_table(spark, source, "products")
    with publishing(spark, target) as snapshot:
        load = OrderLoad.of_app(snapshot, source, "order_lines")
        return load.publish(
            "order_lines", orders.order_lines(load.history, products), "ordered_at"
        )


def order_mail_outbox(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    sender: str = mail.SENDER
) -> DataFrame:
    """Queue the itemised email promised on the confirmation page, for web and app orders.

    Messages are appended to ``order_outbox``. Orders from guests or from accounts without an email
    address are written to ``unaddressed_orders``.
    """
    products, *account_tables = read_tables(
        spark, source, "products", "account_events", "users"
    )
    order_key = ["by_web", *EVENT_ORDER]
    lines = materialize(_replay_web_and_app(spark, source, orders.order_lines))
    placed_orders = lines.select(*order_key, "session_id", "ordered_at").distinct()
    user_orders = materialize(
        join_logged_in_user(placed_orders, *account_tables, "email", "full_name")
    )
    orders_with_email = user_orders.where(~is_blank("email"))
    email_lines = with_product(
        lookup_join(lines, orders_with_email, order_key, "semi"), products, "name"
    )
    messages = mail.order_mail(
        mail.order_details(email_lines, *order_key).join(orders_with_email, order_key),
        sender,
    )
    with publishing(spark, target) as snapshot:
        snapshot.append_new("order_outbox", messages, "message_id")
        orders_without_email = user_orders.where(is_blank("email")).select(
            *placed_orders.columns, "user_id"
        )
        snapshot.write("unaddressed_orders", orders_without_email)
    return messages.select(
        "message_id",
        "user_id",
        "recipient",
        "greeting",
        "item_count",
        "units",
        "subtotal",
    )


def customer_value(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each customer's orders, spend and recency, frequency and monetary (RFM) scores."""
    placed_orders = materialize(_replay_web_and_app(spark, source, _get_placed_orders))
    user_orders = join_logged_in_user(
        placed_orders, *read_tables(spark, source, "account_events", "users")
    )
    return write_table(customers.compute_rfm_scores(user_orders), target, "customers")


def order_value_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report checkouts, orders, buyers and order value by day, by week and overall."""
    return orders.rollup_order_value(checkout_outcomes(spark, source))


def repeated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders that duplicate the previous one because checkout does not clear the cart."""
    return orders.find_repeated_orders(*_read_events_and_products(spark, source))


def stock_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate stock to each session's latest order and report oversold quantities."""
    events, products = _read_events_and_products(spark, source)
    return orders.allocate_stock(
        orders.get_last_order_lines(events, products), products
    )


def weekly_best_sellers(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Rank each week's best-selling products by value, including their previous week's rank."""
    return orders.rank_best_sellers(
        orders.compute_weekly_sales(*_read_events_and_products(spark, source)), places
    )


def abandoned_carts(spark: SparkSession, source: Source) -> DataFrame:
    """List non-empty carts that were not ordered and have been idle for a day, with their value."""
    return idle_carts.find_abandoned_carts(*_read_events_and_products(spark, source))


def _read_events_and_products(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_tables(spark, source, "cart_events", "products")


def _read_web_events(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(
        build_web_cart_events(*read_tables(spark, source, "requests", "account_events"))
    )


def _get_placed_orders(events: DataFrame, products: DataFrame) -> DataFrame:
    placed_orders = orders.compute_checkout_outcomes(events, products).where(
        F.col("outcome") == "placed"
    )
    return placed_orders.select(*EVENT_ORDER, "session_id", "ts", "subtotal")


def _replay_web_and_app(
    spark: SparkSession,
    source: Source,
    replay: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Replay web and app carts, which are independent, and union them with a ``by_web`` flag."""
    app_events, products = _read_events_and_products(spark, source)
    return union_by_name(
        replay(_read_web_events(spark, source), products).withColumn(
            "by_web", F.lit(True)
        ),
        replay(app_events, products).withColumn("by_web", F.lit(False)),
    )
