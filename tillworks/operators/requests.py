"""Parse the raw request log into routed pages and cart events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import (
    canonical_integer,
    truncated_number,
    whole_number,
)
from tillworks.functions.requests import (
    SHOP_PAGES,
    is_page_request,
    catalog_page_number,
    form_field,
    query_param,
    routed_page,
)
from tillworks.functions.text import first_matching_rule
from tillworks.functions.times import utc_day
from tillworks.operators.joins import union_by_name

# Quantity fields in the cart form are named with this prefix followed by the product id.
QUANTITY_FIELD_PREFIX = "quantity-"

# A logout sorts after every event of a request with the same seq.
_LOGOUT_SUB_SEQ = 2**31 - 1


def resolve_pages(
    requests_df: DataFrame, known_pages: Sequence[str] = SHOP_PAGES
) -> DataFrame:
    """Add the ``page`` each request is routed to and, for catalog requests, its ``page_number``."""
    page = routed_page(known_pages)
    page_number = F.when(page == "products", catalog_page_number())
    return requests_df.withColumns({"page": page, "page_number": page_number})


def deduplicate_requests(
    incoming_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Merge raw rows, tagged with ``file_id``, and stored rows into one enriched row per request.

    Duplicates are counted per file in ``delivered_by``. Reloading a file, for example because it
    has grown, therefore does not increase ``deliveries`` for the rows already loaded from it.
    """
    if stored_df is not None:
        stored_df = stored_df.select(
            "*", F.explode("delivered_by").alias("file_id", "copies")
        )
    delivery_count = F.greatest(F.count_if(F.col("copies").isNull()), F.max("copies"))
    merged_df = (
        union_by_name(
            incoming_df.withColumn("copies", F.lit(None).cast("bigint")), stored_df
        )
        .repartition("seq")
        .groupBy("seq", "file_id")
        .agg(
            delivery_count.alias("copies"),
            F.first(F.struct("session_id", "ts", "query", "form")).alias("content"),
        )
        .groupBy("seq")
        .agg(
            F.first("content").alias("content"),
            F.sum("copies").alias("deliveries"),
            F.map_from_entries(F.collect_list(F.struct("file_id", "copies"))).alias(
                "delivered_by"
            ),
        )
        .select("seq", "content.*", "deliveries", "delivered_by")
    )
    return resolve_pages(merged_df).withColumn("day", utc_day())


def decode_cart_requests(requests_df: DataFrame) -> DataFrame:
    """Decode batch or streaming cart-page requests into cart events, preserving duplicates.

    A request with a numeric product id and quantity produces only an add. Any other request may
    remove a line, and then either save its quantity fields or check out.
    """
    posted_id = form_field("product_id")
    posted_quantity = form_field("quantity")
    candidate_set_events = F.transform(
        F.map_entries("form"),
        lambda field: _event_struct(
            "set", _parse_field_product_id(field.key), truncated_number(field.value)
        ),
    )
    parsed_df = requests_df.where(is_page_request("cart")).select(
        "session_id",
        "seq",
        "ts",
        truncated_number(posted_id).isNotNull().alias("names_product"),
        _event_struct(
            "add", whole_number(posted_id), truncated_number(posted_quantity)
        ).alias("add"),
        canonical_integer(query_param("remove")).alias("removed"),
        F.when(form_field("update").isNotNull(), candidate_set_events).alias("saved"),
        form_field("placeorder").isNotNull().alias("submitted"),
    )
    remove_events = F.when(
        F.col("removed").isNotNull(), F.array(_event_struct("remove", F.col("removed")))
    )
    set_events = F.filter(
        "saved", lambda line: line.product_id.isNotNull() & (line.quantity > 0)
    )
    checkout_events = F.when(F.col("submitted"), F.array(_event_struct("checkout")))
    events = F.when(
        F.col("names_product") & F.col("add.quantity").isNotNull(), F.array("add")
    ).otherwise(
        F.concat(
            F.coalesce(remove_events, F.array()),
            F.coalesce(set_events, checkout_events, F.array()),
        )
    )
    return parsed_df.select("*", F.posexplode(events).alias("sub_seq", "event")).select(
        "session_id", "seq", "sub_seq", "ts", "event.*"
    )


def build_web_cart_events(
    requests_df: DataFrame, account_events_df: DataFrame
) -> DataFrame:
    """Build the web shop's cart events, where a logout ends the session and so clears its cart.

    Also supports streams. Persist the result before a replay so requests are decoded only once.
    """
    logouts_df = account_events_df.where(F.col("op") == "logout").select(
        "session_id",
        "seq",
        "ts",
        F.lit(_LOGOUT_SUB_SEQ).alias("sub_seq"),
        F.lit("clear").alias("op"),
    )
    return union_by_name(decode_cart_requests(requests_df), logouts_df)


def explode_quantity_updates(requests_df: DataFrame) -> DataFrame:
    """Return one row per cart form quantity field, with the reason the shop ignores it or 'ok'."""
    quantity_fields = F.map_filter(
        "form", lambda name, _: name.contains(QUANTITY_FIELD_PREFIX)
    )
    outcome = first_matching_rule(
        unsaved=~F.col("saved"),
        bad_id=F.col("product_id").isNull(),
        not_numeric=F.col("quantity").isNull(),
        not_positive=F.col("quantity") < 1,
    )
    return (
        requests_df.where(is_page_request("cart"))
        .withColumn("saved", form_field("update").isNotNull())
        .select(
            "seq",
            "session_id",
            "saved",
            F.explode(quantity_fields).alias("field_name", "value"),
        )
        .distinct()
        .withColumn("product_id", _parse_field_product_id(F.col("field_name")))
        .withColumn("quantity", truncated_number(F.col("value")))
        .select(
            "seq",
            "session_id",
            "field_name",
            "product_id",
            "quantity",
            outcome.alias("outcome"),
        )
    )


def _parse_field_product_id(field_name: Column) -> Column:
    """Parse the product id from a quantity field name, removing the prefix wherever it occurs."""
    raw_id = F.replace(field_name, F.lit(QUANTITY_FIELD_PREFIX))
    return F.when(field_name.contains(QUANTITY_FIELD_PREFIX), canonical_integer(raw_id))


def _event_struct(
    op: str, product_id: Column | None = None, quantity: Column | None = None
) -> Column:
    return F.struct(
        F.lit(op).alias("op"),
        F.lit(product_id).cast("bigint").alias("product_id"),
        F.lit(quantity).cast("bigint").alias("quantity"),
    )
