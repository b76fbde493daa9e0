"""Catalog lookups, product cards and newest-first pagination."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import price_label
from tillworks.functions.numbers import whole_number
from tillworks.functions.requests import (
    is_page_request,
    catalog_page_number,
    query_param,
)
from tillworks.functions.text import first_matching_rule, concat_as_text
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import top_n, add_row_numbers

# Default page size and the URL prefixes for product pages and images.
PAGE_SIZE = 4
PRODUCT_LINK = "index.php?page=product&id="
IMAGE_FOLDER = "imgs/"

# Pages that end beyond this position use a distributed sort instead of a top-k merge.
_MAX_TOP_K = 1_000


def get_product_by_id(products: DataFrame, product_id: int) -> DataFrame:
    """Return the product with this id, or an empty DataFrame if there is none."""
    return products.where(F.col("id") == product_id)


def get_products_by_ids(
    products: DataFrame, ids: Iterable[int] | DataFrame
) -> DataFrame:
    """Filter products by a list of ids or a DataFrame's ``product_id``, ignoring duplicate ids."""
    if isinstance(ids, DataFrame):
        return products.join(
            ids.select(F.col("product_id").alias("id")).distinct(), "id", "semi"
        )
    return products.where(F.col("id").isin(list(ids)))


def count_products(products: DataFrame) -> DataFrame:
    """Return the product count as a single-row DataFrame."""
    return products.agg(F.count("*").alias("total_products"))


def with_product(
    df: DataFrame, products: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given catalog columns on ``product_id``.

    The catalog's ``quantity`` is renamed to ``stock``, and ``listed`` is null for unknown products.
    """
    catalog = products.withColumnsRenamed({"id": "product_id", "quantity": "stock"})
    catalog = catalog.withColumn("listed", F.lit(True)).select("product_id", *columns)
    return lookup_join(df, catalog, "product_id", how)


def filter_listed_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the rows whose ``product_id`` is in the catalog."""
    return with_product(df, products, how="semi")


def build_product_cards(products: DataFrame) -> DataFrame:
    """Add the card display columns. A positive list price is shown even if below the price."""
    return products.withColumns(
        {
            "link": concat_as_text(PRODUCT_LINK, F.col("id")),
            "image_path": concat_as_text(IMAGE_FOLDER, F.col("img")),
            "price_label": price_label(F.col("price")),
            "rrp_label": F.when(F.col("rrp") > 0, price_label(F.col("rrp"))),
        }
    )


def get_catalog_page(
    products: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of products with their catalog ``position``; empty past the last page."""
    if page < 1 or page_size < 1:
        raise ValueError("pages are numbered from 1 and hold at least one product")
    last_position = page * page_size
    if last_position > _MAX_TOP_K:
        ranked = add_row_numbers(products, _newest_first(), "position")
    else:
        ranked = top_n(products, _newest_first(), last_position, "position")
    return ranked.where(
        F.col("position").between(last_position - page_size + 1, last_position)
    )


def get_recent_products(products: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return product cards for the ``n`` newest products."""
    projected = products.select("id", "name", "price", "rrp", "img", "date_added")
    return build_product_cards(get_catalog_page(projected, 1, n)).select(
        F.col("position").cast("int"),
        "id",
        "name",
        "date_added",
        "link",
        "image_path",
        "price_label",
        "rrp_label",
    )


def catalog_pages(products: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a 1-based ``position`` and ``page_number`` to every product."""
    page_number = F.call_function(
        "div", F.col("position") + (page_size - 1), F.lit(page_size)
    )
    return add_row_numbers(products, _newest_first(), "position").withColumn(
        "page_number", page_number
    )


def add_page_navigation(
    df: DataFrame, products: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``total_products`` and the ``has_prev`` and ``has_next`` flags (null below page 1)."""
    (total,) = count_products(products).first()
    page = F.col("page_number")
    last_page = (total + page_size - 1) // page_size
    return df.withColumns(
        {
            "has_prev": F.when(page >= 1, page > 1),
            "has_next": F.when(page >= 1, page < last_page),
            "total_products": F.lit(total).cast("bigint"),
        }
    )


def parse_catalog_requests(requests: DataFrame) -> DataFrame:
    """Parse the ``page_number`` of each catalog request, flagging values below 1 as 'bad_page'."""
    return (
        requests.where(is_page_request("products"))
        .select("seq", "session_id", catalog_page_number().alias("page_number"))
        .distinct()
        .withColumn("outcome", first_matching_rule(bad_page=F.col("page_number") < 1))
    )


def resolve_catalog_requests(
    requests: DataFrame, products: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Resolve each catalog request to its page's ordered product ids and navigation flags."""
    pages = (
        catalog_pages(products.select("id", "date_added"), page_size)
        .groupBy("page_number")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "id")))["id"].alias("ids")
        )
    )
    responses = lookup_join(parse_catalog_requests(requests), pages, "page_number")
    product_ids = F.when(F.col("outcome") == "ok", F.coalesce("ids", F.array()))
    return add_page_navigation(responses, products, page_size).select(
        "seq",
        "session_id",
        "page_number",
        "outcome",
        product_ids.alias("product_ids"),
        "has_prev",
        "has_next",
        "total_products",
    )


def resolve_product_views(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Match each product page request to its product, flagging unmatched ids as 'not_found'."""
    views = (
        requests.where(is_page_request("product"))
        .select("seq", "session_id", query_param("id").alias("raw_id"))
        .distinct()
        .withColumn("product_id", whole_number(F.col("raw_id")))
    )
    return with_product(
        views, products, "listed", "name", "price", "stock", "rrp"
    ).select(
        "seq",
        "session_id",
        "raw_id",
        first_matching_rule(not_found=F.col("listed").isNull()).alias("outcome"),
        F.when(F.col("listed"), F.col("product_id")).alias("product_id"),
        "name",
        "price",
        "stock",
        F.when(F.col("rrp") > 0, F.col("rrp")).alias("list_price"),
    )


def _newest_first() -> list[Column]:
    """Return ascending sort keys for newest-first order, with null dates last and ties by id."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("date_added")
    return [age.isNull(), age, F.col("id")]
