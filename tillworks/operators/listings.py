"""Extract add-to-cart buttons from static HTML pages and compute in-page cart totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import PRICE_TYPE, line_total, total_amount
from tillworks.functions.text import first_matching_rule, concat_as_text, unescape_html
from tillworks.operators.carts import Discount, compute_discounted_totals, half_price
from tillworks.operators.catalog import with_product
from tillworks.operators.joins import lookup_join

# CSS class that marks a button as a listing.
BUTTON_CLASS = "my-cart-btn"

# Match comments and tags in one scan, so that one nested inside the other is treated as text.
# Possessive quantifiers, and matching unterminated markup to the end of the page, keep the scan
# linear on malformed pages. Group 1 captures the attributes of a complete button tag.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_MARKUP_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<button([\s/]{_TAG_BODY_PATTERN})>|<[a-z]{_TAG_BODY_PATTERN}"
# Group 1 captures the attribute name, and group 2 its value including any quotes.
_ATTRIBUTE_PATTERN = r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+"""

_UNSIGNED_INT_PATTERN = r"^\d{1,18}\z"
_PRICE_PATTERN = r"^\d{1,10}(?:\.\d{1,2})?\z"


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return one row per listing button outside HTML comments, numbered in page order.

    Missing attributes and malformed numbers are null.
    """
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_MARKUP_PATTERN), 1), "")
    buttons = F.filter(
        F.transform(tags, _parse_attributes),
        lambda tag: _get_attribute(tag, "class").rlike(rf"(?<!\S){BUTTON_CLASS}(?!\S)"),
    )
    fields = ("id", "name", "summary", "price", "quantity", "image")
    raw_listings = F.transform(
        buttons,
        lambda tag: F.struct(
            *(_get_attribute(tag, f"data-{f}").alias(f) for f in fields)
        ),
    )

    def parse_string(field: str) -> Column:
        return unescape_html(F.col("button")[field]).alias(field)

    def parse_number(field: str, pattern: str, data_type: str) -> Column:
        digits = F.regexp_extract(F.trim(F.col("button")[field]), pattern, 0)
        return digits.try_cast(data_type).alias(field)

    return pages.select(
        "page_id", F.posexplode(raw_listings).alias("index", "button")
    ).select(
        "page_id",
        (F.col("index") + 1).alias("button_no"),
        parse_number("id", _UNSIGNED_INT_PATTERN, "bigint"),
        parse_string("name"),
        parse_string("summary"),
        parse_number("price", _PRICE_PATTERN, PRICE_TYPE),
        parse_number("quantity", _UNSIGNED_INT_PATTERN, "bigint"),
        parse_string("image"),
    )


def compute_widget_totals(
    clicks: DataFrame, listings: DataFrame, discount: Discount = half_price
) -> DataFrame:
    """Compute each session's in-page cart totals using button prices rather than catalog prices.

    Each click is matched to the page's first button for its product, and is rejected unless that
    button has a price and a positive quantity.
    """
    buttons = (
        listings.groupBy("page_id", F.col("id").alias("product_id"))
        .agg(
            *(F.min_by(name, "button_no").alias(name) for name in ("price", "quantity"))
        )
        .where(F.col("price").isNotNull() & (F.col("quantity") > 0))
    )
    clicks = clicks.select("seq", "session_id", "page_id", "product_id").distinct()
    is_accepted = F.col("price").isNotNull()
    # A session's rejected clicks are grouped into one line with a null product_id.
    lines = (
        lookup_join(clicks, buttons, ["page_id", "product_id"])
        .groupBy(
            "session_id", F.when(is_accepted, F.col("product_id")).alias("product_id")
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            total_amount(line_total()).alias("line_total"),
            F.count_if(~is_accepted).alias("refused"),
        )
    )
    return compute_discounted_totals(lines, discount, refused_adds=F.sum("refused"))


def find_catalog_mismatches(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the buttons that do not match the catalog, each with the first ``issue`` found."""
    buttons = listings.withColumnsRenamed(
        {"id": "product_id", "name": "listed_name", "price": "listed_price"}
    )
    listed_name, catalog_name = (
        F.lower(F.trim(concat_as_text(F.col(c)))) for c in ("listed_name", "name")
    )
    issue = first_matching_rule(
        None,
        bad_id=F.col("product_id").isNull(),
        not_listed=F.col("listed").isNull(),
        bad_price=F.col("listed_price").isNull(),
        price_differs=~F.col("price").eqNullSafe(F.col("listed_price")),
        name_differs=listed_name != catalog_name,
        sold_out=F.col("stock") <= 0,
    )
    return (
        with_product(buttons, products, "listed", "name", "price", "stock")
        .withColumns({"issue": issue, "catalog_price": F.col("price")})
        .where(F.col("issue").isNotNull())
        .select(
            "page_id",
            "button_no",
            "product_id",
            "issue",
            "listed_price",
            "catalog_price",
        )
    )


def _parse_attributes(tag: Column) -> Column:
    names, values = (
        F.regexp_extract_all(tag, F.lit(_ATTRIBUTE_PATTERN), group) for group in (1, 2)
    )
    return F.struct(F.transform(names, F.lower).alias("names"), values.alias("values"))


def _get_attribute(attributes: Column, name: str) -> Column:
    """Return the unquoted value of the first attribute called ``name``, or null if it is absent."""
    index = (F.array_position(attributes["names"], name) - 1).cast("int")
    return F.regexp_extract(
        F.get(attributes["values"], index), r"""(?s)^(["']?)(.*)\1\z""", 2
    )
