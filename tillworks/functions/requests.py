"""Column expressions for request logs. Null maps count as empty and null values as missing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import truncated_number

# The pages that the shop serves.
SHOP_PAGES = ("home", "products", "product", "cart", "placeorder")


def query_param(name: str) -> Column:
    """Return the value of a URL query parameter."""
    return F.col("query")[name]


def form_field(name: str) -> Column:
    """Return the value of a submitted form field."""
    return F.col("form")[name]


def is_page_request(page: str) -> Column:
    """Return true if the ``page`` query parameter exactly matches the given page; never null."""
    return query_param("page").eqNullSafe(page)


def is_cart_post(field: str) -> Column:
    """Return true if the request posts this field or button to the cart page, with any value."""
    return is_page_request("cart") & form_field(field).isNotNull()


def routed_page(known_pages: Sequence[str] = SHOP_PAGES) -> Column:
    """Return the requested page if it is in ``known_pages``, falling back to the home page."""
    page = query_param("page")
    return F.when(page.isin(*known_pages), page).otherwise("home")


def catalog_page_number() -> Column:
    """Return the requested catalog page number, which may be below 1; 1 if ``p`` is not numeric."""
    return F.coalesce(truncated_number(query_param("p")), F.lit(1))


def is_attack_probe() -> Column:
    """Flag query values suggesting path traversal, remote file inclusion, XSS or SQL injection."""
    is_suspicious = F.exists(
        F.map_values("query"), lambda value: value.rlike(r"""\.\.|://|[<'"]""")
    )
    return F.coalesce(is_suspicious, F.lit(False))
