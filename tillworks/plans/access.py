"""Jobs for sign-in tracking and account security audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import account_audits, logins
from tillworks.sources.tables import Source, read_table, read_tables


def match_signins(spark: SparkSession, source: Source) -> DataFrame:
    """Match each sign-in attempt to an account, or label it as invalid."""
    attempts_df = logins.match_signins(*_read_events_and_users(spark, source))
    return attempts_df.select("seq", "session_id", "outcome", "user_id").distinct()


def session_access(spark: SparkSession, source: Source) -> DataFrame:
    """Return the logged-in user before and after each account request, and any redirect."""
    return logins.resolve_session_access(*_read_events_and_users(spark, source))


def checkouts_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Join each checkout to the user logged in at the time, to get an address for order emails."""
    events_df = read_table(spark, source, "cart_events")
    checkouts_df = events_df.where(F.col("op") == "checkout").select(
        "seq", "sub_seq", "session_id"
    )
    return logins.join_logged_in_user(
        checkouts_df, *_read_events_and_users(spark, source), "email"
    )


def shared_credentials(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts that share an email, a token or a password hash."""
    return account_audits.find_shared_credentials(read_table(spark, source, "users"))


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts connected by sessions, emails or tokens, to find households and duplicates."""
    return account_audits.find_linked_accounts(*_read_events_and_users(spark, source))


def signup_verification_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Report email verification counts and time to verify for each daily sign-up cohort."""
    return account_audits.verification_cohorts(*_read_events_and_users(spark, source))


def signin_failure_bursts(
    spark: SparkSession,
    source: Source,
    *,
    min_failures: int = account_audits.MIN_BURST_FAILURES
) -> DataFrame:
    """Find sign-ins that follow a burst of failures for the same email, flagging successes."""
    return account_audits.find_failure_bursts(
        *_read_events_and_users(spark, source), min_failures
    )


def token_reuse_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List password resets that reuse a token, since tokens never expire or rotate."""
    return account_audits.find_token_reuse(*_read_events_and_users(spark, source))


def _read_events_and_users(spark: SparkSession, source: Source) -> list[DataFrame]:
    return read_tables(spark, source, "account_events", "users")
