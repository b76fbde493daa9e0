"""Resolve each session's logged-in user against the current snapshot of the account table.

A sign-in must match a verified account's email and password digest, and leaves the login state
unchanged on failure. A verification logs in the token's owner, or logs the session out if the
token has no owner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key, first_matching_rule, is_blank
from tillworks.operators.accounts import VERIFIED, token_holders
from tillworks.operators.forms import is_op
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.timeline import Timeline, as_of_join, last_non_null

# Redirect targets for guests and logged-in members, and the operations that redirect members.
GUEST_PAGE = "index.php"
MEMBER_PAGE = "welcome.php"
GUEST_ONLY_OPS = ("signup", "signin", "forgot", "reset")


def match_signins(events: DataFrame, users: DataFrame) -> DataFrame:
    """Match each sign-in to the ``user_id`` it authenticates. All failures are marked 'invalid'.

    Duplicate events are preserved, and password digests are dropped from the output.
    """
    accounts = (
        users.where((F.col("status") == VERIFIED) & ~is_blank("password"))
        .groupBy(email_key().alias("email_key"), "password")
        .agg(F.min("id").alias("user_id"))
    )
    attempts = events.where(is_op("signin")).select(
        "seq", "session_id", "ts", "op", email_key().alias("email_key"), "password"
    )
    return (
        lookup_join(attempts, accounts, ["email_key", "password"])
        .withColumn("outcome", first_matching_rule(invalid=F.col("user_id").isNull()))
        .drop("password")
    )


def derive_login_decisions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return each request with its ``decision``, which is null if the login state is unaffected.

    A decision is a struct of the request's ``seq`` and the resulting ``user_id``, null on logout.
    """
    request_columns = ["seq", "session_id", "op"]

    def build_decision(user_id: Column) -> Column:
        return F.struct("seq", user_id.cast("bigint").alias("user_id"))

    signin_decision = F.when(F.col("outcome") == "ok", build_decision(F.col("user_id")))
    verifications = lookup_join(
        events.where(is_op("verify")), token_holders(users), "token"
    )
    logout_decision = F.when(is_op("logout"), build_decision(F.lit(None)))
    return union_by_name(
        match_signins(events, users).select(
            *request_columns, signin_decision.alias("decision")
        ),
        verifications.select(
            *request_columns, build_decision(F.col("first_holder")).alias("decision")
        ),
        events.where(~is_op("signin", "verify")).select(
            *request_columns, logout_decision.alias("decision")
        ),
    )


def get_current_logins(
    events: DataFrame, users: DataFrame, previous_logins: DataFrame | None = None
) -> DataFrame:
    """Return each session's user as of its latest decision in ``events`` or ``previous_logins``."""
    if previous_logins is not None:
        previous_decision = F.struct(F.col("decided_seq").alias("seq"), "user_id")
        decision = F.when(F.col("decided_seq").isNotNull(), previous_decision).alias(
            "decision"
        )
        previous_logins = previous_logins.select(
            "session_id", F.col("last_seq").alias("seq"), decision
        )
    latest_decision = F.max("decision")
    return (
        union_by_name(derive_login_decisions(events, users), previous_logins)
        .groupBy("session_id")
        .agg(
            latest_decision["user_id"].alias("user_id"),
            latest_decision["seq"].alias("decided_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def resolve_session_access(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user before and after each request, and any redirect (which does not block it)."""
    decisions = derive_login_decisions(events, users)
    logins = Timeline.of(
        decisions, ["session_id"], ["seq"], distinct=True, like=events
    ).running(
        before=last_non_null("decision", inclusive=False),
        after=last_non_null("decision"),
    )
    is_guest = F.col("before.user_id").isNull()
    redirect = F.when(is_guest & is_op("profile"), GUEST_PAGE).when(
        ~is_guest & is_op(*GUEST_ONLY_OPS), MEMBER_PAGE
    )
    return logins.rows().select(
        "seq",
        "session_id",
        "op",
        F.col("before.user_id").alias("user_before"),
        F.col("after.user_id").alias("user_after"),
        redirect.alias("redirect"),
    )


def join_logged_in_user(
    df: DataFrame, account_events: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Enrich each distinct row with the account logged in on its session just before its ``seq``."""
    decisions = derive_login_decisions(account_events, users).where(
        F.col("decision").isNotNull()
    )
    all_events = union_by_name(df, account_events.select("seq", "session_id"))
    joined = as_of_join(
        df, decisions, ["session_id"], "seq", "decision", strict=True, like=all_events
    )
    attributed = joined.withColumn("user_id", F.col("decision.user_id"))
    accounts = users.select(F.col("id").alias("user_id"), *columns)
    return lookup_join(attributed, accounts, "user_id").select(
        *df.columns,
        "user_id",
        *columns,
        F.when(F.col("user_id").isNotNull(), F.col("decision.seq")).alias("login_seq"),
    )
