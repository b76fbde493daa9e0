"""Account audits: shared credentials, brute-force sign-ins, token reuse and linked accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key, is_blank
from tillworks.functions.times import DAY, to_micros, micros_between, utc_day
from tillworks.operators.accounts import VERIFIED, validate_signups, token_holders
from tillworks.operators.forms import filter_accepted, is_op, is_password_confirmed
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.logins import match_signins
from tillworks.operators.timeline import (
    Timeline,
    as_of_join,
    add_rolling_count,
    running_min,
    running_count,
)
from tillworks.sources.folders import materialize

BURST_WINDOW = timedelta(minutes=10)
MIN_BURST_FAILURES = 5


def find_shared_credentials(users: DataFrame) -> DataFrame:
    """Find accounts that share an email, token or password hash. The shared value is omitted."""
    credentials = _explode_credentials(users, "email", "token", "password")
    groups = credentials.groupBy("kind", "value").agg(
        F.min("user_id").alias("first_id"),
        F.count("*").alias("group_size"),
        F.count_if(F.col("status") == VERIFIED).alias("verified_count"),
    )
    shared = lookup_join(
        credentials, groups.where(F.col("group_size") > 1), ["kind", "value"], "inner"
    )
    return shared.select("kind", "user_id", "first_id", "group_size", "verified_count")


def find_linked_accounts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared sessions, emails or tokens.

    Accounts that share an identifier get an edge to the lowest id among them rather than pairwise
    edges, so a device with a million users adds only a million edges.
    """
    session_logins = filter_accepted(match_signins(events, users)).select(
        "user_id",
        F.lit("session").alias("kind"),
        F.col("session_id").cast("string").alias("value"),
    )
    identifiers = materialize(
        union_by_name(
            session_logins, _explode_credentials(users, "email", "token").drop("status")
        )
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("user_id").alias("first_id"), F.max("user_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    edges = lookup_join(
        identifiers, shared_identifiers, ["kind", "value"], "inner"
    ).select("user_id", "first_id")
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    user_groups = (
        users.select(F.col("id").alias("user_id"))
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return lookup_join(user_groups, group_sizes, "group_id").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def find_failure_bursts(
    events: DataFrame, users: DataFrame, min_failures: int = MIN_BURST_FAILURES
) -> DataFrame:
    """Find sign-ins that follow at least ``min_failures`` failures for the same email.

    Failures are counted across all sessions over the preceding ten minutes.
    """
    signins = events.where(is_op("signin") & ~is_blank("email"))
    attempts = (
        match_signins(signins, users)
        .withColumn("succeeded", F.col("outcome") == "ok")
        .select("seq", "session_id", "ts", "email_key", "succeeded")
        .distinct()
    )
    with_failure_counts = add_rolling_count(
        attempts,
        ["email_key"],
        "recent_failures",
        min_age=1,
        max_age=to_micros(BURST_WINDOW),
        counted=~F.col("succeeded"),
        like=signins.withColumn("email_key", email_key()),
    )
    return with_failure_counts.where(F.col("recent_failures") >= min_failures).select(
        "seq", "session_id", "ts", "email_key", "recent_failures", "succeeded"
    )


def find_token_reuse(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find password resets made with a previously used token. Token values are omitted."""
    token_uses = events.where(
        (is_op("verify") | (is_op("reset") & is_password_confirmed()))
        & ~is_blank("token")
    ).select("token", "seq", "session_id", "op")
    matched_uses = lookup_join(
        token_uses, token_holders(users).drop("holders"), "token", "inner"
    )
    return (
        Timeline.of(matched_uses, ["token"], ["seq"], distinct=True, like=token_uses)
        .running(
            earlier_uses=running_count(inclusive=False),
            earlier_resets=running_count(is_op("reset"), inclusive=False),
            first_use_seq=running_min("seq"),
        )
        .running(within=["session_id"], uses_here=running_count())
        .rows()
        .where(is_op("reset") & (F.col("earlier_uses") > 0))
        .select(
            "seq",
            "session_id",
            F.col("first_holder").alias("user_id"),
            "earlier_uses",
            "earlier_resets",
            "first_use_seq",
            (F.col("uses_here") == 1).alias("new_session"),
        )
    )


def verification_cohorts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return sign-up and verification counts and the exact median delay (seconds) by cohort day."""
    # Reversing the seq order lets a backward as-of join find the next verification.
    reversed_seq = F.bitwise_not("seq").alias("countdown")
    signups = filter_accepted(validate_signups(events, users)).select(
        "token", reversed_seq, "ts"
    )
    verifications = events.where(is_op("verify") & ~is_blank("token")).select(
        "token", reversed_seq, F.col("ts").alias("verified_at")
    )
    token_uses = events.where(is_op("signup", "verify")).select("token", reversed_seq)
    matched = as_of_join(
        signups,
        verifications,
        ["token"],
        "countdown",
        "verified_at",
        strict=True,
        like=token_uses,
    )
    elapsed_micros = micros_between("ts", "verified_at")
    delay = F.when(elapsed_micros < 0, 0).otherwise(elapsed_micros)
    delays = materialize(
        matched.select(utc_day().alias("day"), delay.alias("delay"), "countdown")
    )
    cohorts = delays.groupBy("day").agg(
        F.count("*").alias("signups"),
        F.count("delay").alias("verified"),
        F.count_if(F.col("delay") <= to_micros(DAY)).alias("verified_in_day"),
    )
    medians = (
        Timeline.of(
            delays.where(F.col("delay").isNotNull()), ["day"], ["delay", "countdown"]
        )
        .running(from_bottom=running_count())
        .running(backwards=True, from_top=running_count())
        .rows()
        .where(F.abs(F.col("from_bottom") - F.col("from_top")) <= 1)
        .groupBy("day")
        .agg((F.avg("delay") / 1e6).alias("median_delay"))
    )
    return cohorts.join(medians, "day", "left")


def _explode_credentials(users: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per account and non-empty credential, normalized for comparison."""

    def build_credential_struct(kind: str) -> Column:
        value = email_key() if kind == "email" else F.col(kind)
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    credentials = F.inline(F.array(*map(build_credential_struct, kinds)))
    return users.select(F.col("id").alias("user_id"), "status", credentials).where(
        F.col("value") != ""
    )
