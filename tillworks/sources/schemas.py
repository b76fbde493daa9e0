"""Schema definitions for the shop's tables.

In the four log tables, ``seq`` is the server's processing order and ``ts`` is the front end's
event time. The two orderings differ for late-arriving rows, and logs may contain duplicates.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_LONG = LongType()
_STRING = StringType()
_PRICE = DecimalType(12, 2)
_INSTANT = TimestampType()
_FIELDS = MapType(_STRING, _STRING)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "products": _build_schema(
        id=_LONG,
        name=_STRING,
        description=_STRING,
        price=_PRICE,
        rrp=_PRICE,
        quantity=_LONG,
        img=_STRING,
        date_added=TimestampNTZType(),
    ),
    "users": _build_schema(
        id=_LONG,
        full_name=_STRING,
        email=_STRING,
        password=_STRING,
        token=_STRING,
        status=_STRING,
        photo=_STRING,
    ),
    "saved_carts": _build_schema(session_id=_LONG, product_id=_LONG, quantity=_LONG),
    "shipping_choices": _build_schema(session_id=_LONG, ship=BooleanType()),
    "requests": _build_schema(
        session_id=_LONG, seq=_LONG, ts=_INSTANT, query=_FIELDS, form=_FIELDS
    ),
    "cart_events": _build_schema(
        session_id=_LONG,
        seq=_LONG,
        sub_seq=IntegerType(),
        ts=_INSTANT,
        op=_STRING,
        product_id=_LONG,
        quantity=_LONG,
    ),
    "account_events": _build_schema(
        session_id=_LONG,
        seq=_LONG,
        ts=_INSTANT,
        op=_STRING,
        user_id=_LONG,
        full_name=_STRING,
        email=_STRING,
        password=_STRING,
        cpassword=_STRING,
        token=_STRING,
        photo_name=_STRING,
        photo_type=_STRING,
        photo_size=_LONG,
    ),
    "catalog_feeds": _build_schema(
        feed_id=_LONG, file_name=_STRING, received_at=_INSTANT, body=_STRING
    ),
    "listing_pages": _build_schema(
        page_id=_LONG, url=_STRING, fetched_at=_INSTANT, html=_STRING
    ),
    "widget_adds": _build_schema(
        session_id=_LONG, seq=_LONG, ts=_INSTANT, page_id=_LONG, product_id=_LONG
    ),
    "session_reviews": _build_schema(session_id=_LONG, verdict=_STRING),
}

# Deduplication keys for each log. Rows with the same key are duplicates.
LOG_KEYS = {
    "requests": ("seq",),
    "cart_events": ("seq", "sub_seq"),
    "account_events": ("seq",),
    "widget_adds": ("seq",),
}

# Maps schema column names to their names in the shop's database, where they differ.
DATABASE_COLUMN_NAMES = {"description": "desc"}
