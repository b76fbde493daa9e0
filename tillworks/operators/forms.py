"""Validation rules for account forms. Passwords arrive as digests and are only ever compared."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import first_matching_rule, is_blank

# Required fields for each account form, and the maximum photo upload size.
REQUIRED_FIELDS = {
    "signup": ("full_name", "email", "password", "cpassword"),
    "signin": ("email", "password"),
    "verify": ("token",),
    "forgot": ("email",),
    "reset": ("token", "password", "cpassword"),
    "profile": ("full_name", "password", "cpassword", "photo_name"),
    "logout": (),
}
MAX_PHOTO_BYTES = 5_242_880

_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\z"


def is_op(*ops: str) -> Column:
    """Check whether a request's ``op`` exactly matches one of ``ops``."""
    return F.col("op").isin(*ops)


def is_password_confirmed() -> Column:
    """Check whether a request's password is non-empty and matches its confirmation."""
    return (F.col("password") != "") & (F.col("password") == F.col("cpassword"))


def validate_account_events(
    events: DataFrame, max_photo_bytes: int = MAX_PHOTO_BYTES
) -> DataFrame:
    """Add an ``outcome`` column with the first validation rule each request fails, or 'ok'."""
    missing_field_checks = (
        is_op(op) & reduce(operator.or_, map(is_blank, fields))
        for op, fields in REQUIRED_FIELDS.items()
        if fields
    )
    is_image = F.coalesce(F.col("photo_type").rlike("(?i)^image/"), F.lit(False))
    outcome = first_matching_rule(
        unknown_op=~is_op(*REQUIRED_FIELDS),
        missing_field=reduce(operator.or_, missing_field_checks),
        bad_email=is_op("signup") & ~F.col("email").rlike(_EMAIL_PATTERN),
        bad_photo_type=is_op("profile") & ~is_image,
        password_mismatch=is_op("signup", "reset", "profile")
        & ~is_password_confirmed(),
        photo_too_big=is_op("profile") & (F.col("photo_size") > max_photo_bytes),
    )
    return events.withColumn("outcome", outcome)


def get_validated_requests(events: DataFrame, *ops: str) -> DataFrame:
    """Return the requests for ``ops``, validating them unless they already have an ``outcome``."""
    requests = events.where(is_op(*ops))
    return (
        requests if "outcome" in requests.columns else validate_account_events(requests)
    )


def apply_validation_rules(requests: DataFrame, **rules: Column) -> DataFrame:
    """Apply additional validation rules to the requests whose outcome is still 'ok'."""
    outcome = F.col("outcome")
    return requests.withColumn(
        "outcome",
        F.when(outcome == "ok", first_matching_rule(**rules)).otherwise(outcome),
    )


def filter_accepted(requests: DataFrame) -> DataFrame:
    """Return the requests whose outcome is 'ok'."""
    return requests.where(F.col("outcome") == "ok")


def build_quarantine_records(requests: DataFrame) -> DataFrame:
    """Build a quarantine record per rejected request, referencing the log and omitting secrets."""
    return requests.where(F.col("outcome") != "ok").select(
        "seq", "session_id", "ts", "op", F.col("outcome").alias("reason")
    )
