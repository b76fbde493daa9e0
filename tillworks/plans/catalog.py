"""Jobs that list, paginate and look up catalog products."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import catalog
from tillworks.sources.snapshots import write_table
from tillworks.sources.tables import Source, read_table, read_tables


def publish_catalog_pages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    size: int = catalog.PAGE_SIZE
) -> DataFrame:
    """Publish paginated product cards, newest first, with previous/next page flags.

    ``catalog_pages`` is stored in page order, so reading one page skips all other row groups.
    """
    products = read_table(spark, source, "products")
    cards = catalog.build_product_cards(catalog.catalog_pages(products, size))
    pages = catalog.add_page_navigation(cards, products, size).select(
        "id",
        "position",
        "page_number",
        "name",
        "description",
        "link",
        "image_path",
        "price_label",
        "rrp_label",
        "has_prev",
        "has_next",
        "total_products",
    )
    return write_table(pages.sortWithinPartitions("position"), target, "catalog_pages")


def recent_products(
    spark: SparkSession, source: Source, *, n: int = catalog.PAGE_SIZE
) -> DataFrame:
    """Return home page cards for the ``n`` most recently added products."""
    return catalog.get_recent_products(read_table(spark, source, "products"), n)


def answer_catalog_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each logged catalog request to its products, catalog size and pagination flags."""
    return catalog.resolve_catalog_requests(
        *read_tables(spark, source, "requests", "products")
    )


def resolve_product_views(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each logged product-page request to its product, or mark it ``not_found``."""
    return catalog.resolve_product_views(
        *read_tables(spark, source, "requests", "products")
    )


def products_by_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog rows of products that appear in at least one saved cart."""
    return catalog.get_products_by_ids(
        *read_tables(spark, source, "products", "saved_carts")
    )
