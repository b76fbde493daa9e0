"""Parse JSON catalog feeds and derive product and price data from their entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tillworks.functions.text import first_matching_rule, is_blank, null_if_empty
from tillworks.functions.times import to_utc_ntz
from tillworks.operators.carts import filter_positive_adds
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.timeline import (
    Timeline,
    as_of_join,
    last_non_null,
    running_count,
)
from tillworks.sources.folders import materialize

# Ordering columns used to pick the latest entry for a product.
ENTRY_ORDER = ("received_at", "feed_id", "entry_no")

# Fields are parsed as strings so that a type mismatch only affects that value. Before parsing,
# string values are rewritten as "|text" and numbers as "number|". This preserves the original JSON
# type and avoids losing precision by rounding numbers to doubles.
_JSON_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_PREFIX_PATTERN = rf'(?:[^":]++|"{_JSON_STRING_PATTERN}"|:(?!\s*+["\d-]))*+:\s*+'
_FIELD_VALUE_PATTERN = rf'\G({_VALUE_PREFIX_PATTERN})(?:({_JSON_NUMBER_PATTERN})|"({_JSON_STRING_PATTERN})")'
_ENTRY_SCHEMA = (
    "struct<id: string, title: string, image: string, price: string, category: string>"
)
_ENVELOPE_SCHEMA = (
    f"parts array<struct<products: array<{_ENTRY_SCHEMA}>, seal: string>>, error string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\z"


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Return one row per entry of each valid file, and one with a ``fault`` per invalid file."""
    # Spark's parser ignores text after the first JSON value. Wrapping the body in an envelope that
    # must end with a sentinel (``seal``) detects trailing text while still parsing in one pass.
    sentinel = F.xxhash64("body").cast("string")
    tagged_body = F.regexp_replace("body", _FIELD_VALUE_PATTERN, '$1"$2|$3"')
    envelope = F.concat(
        F.lit('{"parts":['), tagged_body, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = feeds.withColumn(
        "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    entries = F.get("parsed.parts", 0)["products"]
    is_valid = (
        F.col("parsed.error").isNull()
        & (F.get("parsed.parts", 1)["seal"] == sentinel)
        & F.forall(entries, lambda entry: entry.isNotNull())
    )
    error_reason = first_matching_rule(
        "no_product_list",
        empty_file=is_blank("body"),
        malformed_json=F.try_parse_json(envelope).isNull(),
    )
    files = parsed.select(
        "feed_id",
        "file_name",
        "received_at",
        F.when(is_valid, None).otherwise(error_reason).alias("fault"),
        F.when(is_valid, F.transform(entries, _cast_entry)).alias("entries"),
    )
    return (
        files.select("*", F.posexplode_outer("entries").alias("index", "entry"))
        .where(F.col("index").isNotNull() | F.col("fault").isNotNull())
        .withColumn("entry_no", F.col("index") + 1)
        .select("feed_id", "entry_no", "entry.*", "received_at", "file_name", "fault")
    )


def feed_entries(feeds: DataFrame) -> DataFrame:
    """Return the typed entries of all valid files, including duplicates."""
    return get_parsed_entries(parse_feeds(feeds))


def get_parsed_entries(parsed: DataFrame) -> DataFrame:
    """Return the entry rows from the output of ``parse_feeds``."""
    return parsed.where(F.col("entry_no").isNotNull()).drop("file_name", "fault")


def broken_files(parsed: DataFrame) -> DataFrame:
    """Return the invalid files from the output of ``parse_feeds``, each with a ``reason``."""
    invalid_files = parsed.where(F.col("entry_no").isNull())
    return invalid_files.select("feed_id", "file_name", F.col("fault").alias("reason"))


def offers(entries: DataFrame) -> DataFrame:
    """Return the entries that can set a price: those with an id and a non-negative price."""
    return entries.where(_rejection_reason().isNull())


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that are not valid offers, each with a rejection ``reason``."""
    return entries.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def image_kind(image: Column) -> Column:
    """Classify an image reference as inline 'data', a 'url' or a 'path'."""
    return first_matching_rule(
        None,
        data=image.startswith("data:"),
        url=image.startswith("http://") | image.startswith("https://"),
        path=image.isNotNull(),
    )


def build_offer_summaries(entries: DataFrame) -> DataFrame:
    """Convert each offer to a single-entry summary for ``get_latest_offers`` to aggregate."""
    return offers(entries).select(
        "id",
        "title",
        "price",
        "category",
        *ENTRY_ORDER,
        F.col("received_at").alias("first_seen"),
        F.lit(1).cast("bigint").alias("entry_count"),
    )


def get_latest_offers(summaries: DataFrame) -> DataFrame:
    """Aggregate offer summaries into one per product. The result can be re-aggregated."""
    return (
        summaries.groupBy("id")
        .agg(
            _latest_struct("title", "price", "category", *ENTRY_ORDER).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("entry_count").alias("entry_count"),
        )
        .select("id", "latest.*", "first_seen", "entry_count")
    )


def merge_into_catalog(products: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert each product's latest offer into the catalog, recording the ``action`` for each row.

    An offer always updates the price, and updates the name and image if it has non-empty values.
    New products are inserted with zero stock and list price. No rows are deleted.
    """
    latest = _latest_struct("title", "image", "price", "received_at").alias("offer")
    latest_offers = offers(entries).groupBy("id").agg(latest)
    offer = F.col("offer")
    is_new = F.col("listed").isNull()

    def merge_column(
        name: str, insert_value: Column, update_value: Column | None = None
    ) -> Column:
        matched_value = (
            F.col(name) if update_value is None else F.coalesce(update_value, name)
        )
        return F.when(is_new, insert_value).otherwise(matched_value).alias(name)

    return (
        products.withColumn("listed", F.lit(True))
        .join(latest_offers, "id", "full")
        .select(
            "id",
            merge_column("name", offer["title"], null_if_empty(offer["title"])),
            "description",
            merge_column("price", offer["price"], offer["price"]),
            merge_column("rrp", F.lit(0).cast(PRICE_TYPE)),
            merge_column("quantity", F.lit(0)),
            merge_column("img", offer["image"], null_if_empty(offer["image"])),
            merge_column("date_added", to_utc_ntz(offer["received_at"])),
            first_matching_rule("updated", inserted=is_new, kept=offer.isNull()).alias(
                "action"
            ),
        )
    )


def get_categorised_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have an id and a category, trimming and lower-casing the category."""
    normalised = entries.withColumn("category", F.lower(F.trim("category")))
    return normalised.where(F.col("id").isNotNull() & (F.col("category") != ""))


def get_product_categories(entries: DataFrame) -> DataFrame:
    """Return the latest feed ``category`` for each ``product_id``."""
    return (
        get_categorised_entries(entries)
        .groupBy(F.col("id").alias("product_id"))
        .agg(_latest_struct("category")["category"].alias("category"))
    )


def build_price_history(entries: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2). The current row has a null ``valid_to``."""
    price_changed = ~F.col("price").eqNullSafe(F.col("previous_price"))
    return (
        Timeline.of(_get_price_observations(entries), ["product_id"], ["ts"])
        .running(previous_price=last_non_null("price", inclusive=False))
        .alongside(backwards=True, remaining=running_count())
        .where(price_changed)
        .running(
            backwards=True,
            successor=last_non_null(F.struct("ts", "remaining"), inclusive=False),
        )
        .rows()
        .select(
            "product_id",
            F.col("ts").alias("valid_from"),
            F.col("successor.ts").alias("valid_to"),
            "price",
            "previous_price",
            (F.col("remaining") - F.zeroifnull("successor.remaining")).alias(
                "observations"
            ),
        )
    )


def compute_price_drift(
    events: DataFrame, entries: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare the feed price as of each valid cart add with the current catalog price."""
    adds = filter_positive_adds(events).select(
        "seq", "sub_seq", "product_id", "quantity", "ts"
    )
    prices = _get_price_observations(entries).withColumnRenamed("price", "price_then")
    priced_adds = with_product(adds, products, "price", how="inner")
    drift = (F.col("price") - F.col("price_then")) * F.col("quantity")
    joined = as_of_join(
        priced_adds,
        prices,
        ["product_id"],
        "ts",
        "price_then",
        like=union_by_name(adds, prices),
    )
    return joined.select(
        "seq",
        "sub_seq",
        "product_id",
        "quantity",
        "price_then",
        F.col("price").alias("price_now"),
        drift.cast(AMOUNT_TYPE).alias("drift"),
    )


def find_duplicate_files(feeds: DataFrame) -> DataFrame:
    """Find files with the same body as an earlier file, shuffling digests instead of bodies."""
    files = materialize(
        feeds.where(F.col("body") != "").select(
            "feed_id",
            "received_at",
            F.sha2("body", 256).alias("digest"),
            F.octet_length("body").cast("bigint").alias("body_bytes"),
        )
    )
    digest_groups = files.groupBy("digest").agg(
        F.min_by("feed_id", F.struct("received_at", "feed_id")).alias(
            "original_feed_id"
        ),
        F.count("*").alias("group_size"),
    )
    return (
        lookup_join(
            files, digest_groups.where(F.col("group_size") > 1), "digest", "inner"
        )
        .where(F.col("feed_id") != F.col("original_feed_id"))
        .select("feed_id", "original_feed_id", "group_size", "body_bytes")
    )


def _cast_entry(entry: Column) -> Column:
    def parse_string(field: str) -> Column:
        return F.when(entry[field].startswith("|"), F.substr(entry[field], F.lit(2)))

    def parse_number(field: str, pattern: str, data_type: str) -> Column:
        text = F.coalesce(parse_string(field), F.substring_index(entry[field], "|", 1))
        return F.when(text.rlike(pattern), text.try_cast(data_type))

    return F.struct(
        parse_number("id", _INTEGER_PATTERN, "bigint").alias("id"),
        parse_string("title").alias("title"),
        parse_string("image").alias("image"),
        parse_number("price", _DECIMAL_PATTERN, PRICE_TYPE).alias("price"),
        parse_string("category").alias("category"),
    )


def _rejection_reason() -> Column:
    price = F.col("price")
    return first_matching_rule(
        None,
        missing_id=F.col("id").isNull(),
        missing_price=price.isNull(),
        negative_price=price < 0,
    )


def _latest_struct(*columns: str) -> Column:
    return F.max_by(F.struct(*columns), F.struct(*ENTRY_ORDER))


def _get_price_observations(entries: DataFrame) -> DataFrame:
    """Return one price per product and receipt time, materialized to avoid re-parsing the files."""
    return materialize(
        offers(entries)
        .groupBy(F.col("id").alias("product_id"), F.col("received_at").alias("ts"))
        .agg(_latest_struct("price")["price"].alias("price"))
    )
