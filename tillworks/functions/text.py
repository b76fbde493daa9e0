"""String helpers shared by the catalog, account pages and emails."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved HTML characters mapped to their entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def is_blank(name: str) -> Column:
    """Return true if a column is null or empty. Whitespace-only strings are not blank."""
    return F.coalesce(F.col(name), F.lit("")) == ""


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null so that they never match as join keys."""
    return F.when(text != "", text)


def email_key(name: str = "email") -> Column:
    """Normalize an email for comparison: lowercased, not trimmed, and null if empty."""
    return F.lower(null_if_empty(F.col(name)))


def concat_as_text(*parts: Column | str) -> Column:
    """Concatenate literals and columns as strings, treating null as an empty string."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def first_matching_rule(default: str | None = "ok", /, **rules: Column) -> Column:
    """Return the name of the first rule that matches the row, or ``default`` if none does."""
    (first_name, first_condition), *remaining_rules = rules.items()
    case_expr = F.when(first_condition, first_name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape_html(text: Column) -> Column:
    """Decode HTML entities once. The ampersand is decoded last, so '&amp;lt;' becomes '&lt;'."""
    for character, entity in reversed(HTML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
