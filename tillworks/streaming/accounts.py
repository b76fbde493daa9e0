"""Streaming jobs for logins, sign-ups, account updates and sign-in alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import email_key
from tillworks.functions.times import time_bucket_start
from tillworks.operators import accounts, mail
from tillworks.operators.forms import (
    filter_accepted,
    get_validated_requests,
    is_op,
    build_quarantine_records,
)
from tillworks.operators.joins import union_by_name
from tillworks.operators.logins import get_current_logins, match_signins
from tillworks.sources.folders import materialize
from tillworks.sources.snapshots import SnapshotWriter
from tillworks.sources.tables import read_table
from tillworks.streaming.live_tables import LiveTable, StaticTable, get_epoch_days
from tillworks.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_stream,
    run_stream,
)

LOGINS = LiveTable("logins", ["session_id"], sorted_by="session_id")
NEW_ACCOUNTS = LiveTable("new_accounts", ["email_key"], sorted_by="email_key")
OUTBOX = LiveTable("outbox", ["user_id"])
QUARANTINE = LiveTable("quarantine", ["seq"], dated_by="ts")
USERS = LiveTable("users", ["id"], sorted_by="id")
ALERTS = LiveTable("alerts", ["session_id", "window_start"])

_ATTEMPTS = LiveTable("attempts", dated_by="window_start", sorted_by="session_id")

# Sign-up fields stored with each account, used to validate late sign-ups for the same email.
_SIGNUP_FIELDS = ("seq", "session_id", "ts", "email", "full_name", "password", "token")
_LOGIN_FIELDS = ("seq", "session_id", "ts", "op", "email", "password")

ALERT_WINDOW = timedelta(minutes=10)
ALERT_FAILURES = 5


def stream_session_access(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the logged-in user of each session. The state is one small row per session."""
    users = read_table(spark, source, "users")
    users_by_email = _build_credentials_lookup(users)
    users_by_token = StaticTable(
        users.groupBy("token").agg(F.min("id").alias("id")), "token"
    )

    def process_batch(events: DataFrame, snapshot: SnapshotWriter) -> None:
        matched_users = union_by_name(
            users_by_email.matching(events, email_key()),
            users_by_token.matching(events, "token"),
        )
        previous_logins = LOGINS.matching(snapshot, events.select("session_id"))
        LOGINS.add(snapshot, get_current_logins(events, matched_users, previous_logins))

    events = read_stream(spark, source, "account_events", options).select(
        *_LOGIN_FIELDS, "token"
    )
    return LOGINS.read(run_stream(events, process_batch, target, options))


def stream_signups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    base_url: str = mail.BASE_URL,
    sender: str = mail.SENDER,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Create ``new_accounts`` from sign-ups, one per email, and queue their verification emails.

    If an earlier sign-up arrives late, it replaces the account's sign-up and outbox message while
    keeping the same user id. The superseded sign-up is quarantined.
    """
    users = read_table(spark, source, "users")
    max_user_id = accounts.get_max_user_id(users)
    users_by_email = _deduplicate_users_by_email(users)

    def process_batch(signups: DataFrame, snapshot: SnapshotWriter) -> None:
        existing_accounts = NEW_ACCOUNTS.matching(
            snapshot, signups.select(email_key().alias("email_key"))
        )
        matched_users = users_by_email.matching(signups, email_key())
        validated = materialize(
            accounts.validate_signups(
                _union_existing_signups(signups, existing_accounts), matched_users
            )
        )
        new_signups, replacements = _split_new_and_replacement_signups(
            validated, existing_accounts
        )
        last_id = max(max_user_id, snapshot.marks.get("last_id", 0))
        created_accounts = accounts.new_accounts(
            new_signups, last_id
        ).withColumnRenamed("id", "user_id")
        snapshot.marks["last_id"] = last_id + new_signups.count()
        upserts = union_by_name(created_accounts, replacements)
        NEW_ACCOUNTS.add(snapshot, upserts)
        OUTBOX.add(
            snapshot, mail.mail_outbox(upserts, mail.VERIFICATION, base_url, sender)
        )
        QUARANTINE.add(snapshot, build_quarantine_records(validated))

    events = read_stream(spark, source, "account_events", options).where(
        is_op("signup")
    )
    return NEW_ACCOUNTS.read(run_stream(events, process_batch, target, options)).select(
        "email_key", "seq", "email", "full_name", "token", "status", "user_id"
    )


def stream_user_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Apply verifications, password resets and profile changes to ``users`` as they arrive.

    The first batch does a full load of all accounts; later batches upsert only the changed ones.
    """
    users = read_table(spark, source, "users")
    users_by_id, users_by_token = (
        StaticTable(users.select("id", "token"), key) for key in ("id", "token")
    )

    def process_batch(requests: DataFrame, snapshot: SnapshotWriter) -> None:
        id_matches = users_by_id.matching(requests, "user_id")
        token_matches = users_by_token.matching(requests, "token")
        changes = materialize(accounts.aggregate_user_changes(requests, token_matches))
        current_users = USERS.matching(snapshot, changes.select("id"))
        USERS.add(
            snapshot,
            accounts.merge_changes(
                users if current_users is None else current_users, changes
            ),
        )
        QUARANTINE.add(
            snapshot,
            build_quarantine_records(
                accounts.validate_updates(requests, id_matches, token_matches)
            ),
        )

    events = read_stream(spark, source, "account_events", options)
    snapshot = run_stream(
        get_validated_requests(events, *accounts.UPDATE_OPS),
        process_batch,
        target,
        options,
    )
    return USERS.read(snapshot).select(
        "id", "status", "full_name", "password", "last_seq"
    )


def stream_signin_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_failures: int = ALERT_FAILURES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Write ``alerts`` for sessions with ``min_failures`` or more failed sign-ins in a window.

    Failures are counted in ten-minute tumbling windows.
    """
    users_by_email = _build_credentials_lookup(read_table(spark, source, "users"))

    def process_batch(signins: DataFrame, snapshot: SnapshotWriter) -> None:
        attempts = materialize(
            match_signins(signins, users_by_email.matching(signins, email_key()))
            .groupBy(
                "session_id",
                time_bucket_start("ts", ALERT_WINDOW).alias("window_start"),
                "email_key",
            )
            .agg(
                F.count_if(F.col("outcome") != "ok").alias("failures"),
                F.count("user_id").alias("successes"),
            )
        )
        affected_keys = attempts.select(*ALERTS.key)
        previous_attempts = _ATTEMPTS.matching(
            snapshot, affected_keys, days=get_epoch_days(affected_keys, "window_start")
        )
        window_totals = (
            union_by_name(attempts, previous_attempts)
            .groupBy(*ALERTS.key)
            .agg(
                F.sum("failures").alias("failures"),
                F.count_distinct(
                    F.when(F.col("failures") > 0, F.col("email_key"))
                ).alias("emails"),
                F.sum("successes").alias("successes"),
            )
        )
        ALERTS.add(snapshot, window_totals.where(F.col("failures") >= min_failures))
        _ATTEMPTS.add(snapshot, attempts)

    events = read_stream(spark, source, "account_events", options)
    signins = events.where(is_op("signin")).select(*_LOGIN_FIELDS)
    return ALERTS.read(
        run_stream(signins, process_batch, target, options, once_per=["seq"])
    )


def _build_credentials_lookup(users: DataFrame) -> StaticTable:
    """Build an email-keyed lookup of the verified accounts, which are eligible to sign in."""
    return _deduplicate_users_by_email(
        users.where(F.col("status") == accounts.VERIFIED), "password", "status"
    )


def _deduplicate_users_by_email(users: DataFrame, *extra_keys: str) -> StaticTable:
    """Deduplicate users by normalized email and ``extra_keys``, keeping the lowest id."""
    deduplicated = users.groupBy(email_key().alias("email"), *extra_keys).agg(
        F.min("id").alias("id")
    )
    return StaticTable(deduplicated, "email")


def _union_existing_signups(signups: DataFrame, held: DataFrame | None) -> DataFrame:
    """Union new sign-ups with previously accepted ones (``held``) to validate them together."""
    if held is None:
        return signups
    existing_signups = held.select(
        *_SIGNUP_FIELDS,
        F.col("password").alias("cpassword"),
        F.lit("signup").alias("op"),
    )
    return union_by_name(signups.join(held, "seq", "anti"), existing_signups)


def _split_new_and_replacement_signups(
    validated: DataFrame, held: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split accepted sign-ups into new ones and replacements that reuse a user id from ``held``."""
    accepted = filter_accepted(validated).select("email_key", *_SIGNUP_FIELDS)
    if held is None:
        return accepted, None
    superseded = held.join(accepted, "seq", "anti").select(
        "email_key", "status", "user_id"
    )
    return accepted.join(held, "email_key", "anti"), accepted.join(
        superseded, "email_key"
    )
