"""Bulk updates to the account table. Each update takes a snapshot and returns a new one.

Emails are matched lower-cased and untrimmed, tokens and password hashes are matched exactly, and
null or empty values never match. When accounts share an email or a token, lookups return the
lowest id and updates apply to all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import (
    email_key,
    first_matching_rule,
    is_blank,
    concat_as_text,
)
from tillworks.operators.forms import (
    filter_accepted,
    get_validated_requests,
    is_op,
    apply_validation_rules,
)
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.ranking import add_row_numbers

# Account status values and the profile photo directory.
UNVERIFIED = "0"
VERIFIED = "1"
PHOTO_FOLDER = "uploads/"

# Operations that update an existing account.
UPDATE_OPS = ("verify", "reset", "profile")


def user_profiles(users: DataFrame) -> DataFrame:
    """Select the profile page fields for each account, excluding the password hash and token."""
    photo_path = concat_as_text(PHOTO_FOLDER, F.col("photo"))
    return users.select("id", "full_name", "email", photo_path.alias("photo_path"))


def user_profile(users: DataFrame, user_id: int) -> DataFrame:
    """Return the profile of one account, or an empty DataFrame if it does not exist."""
    return get_profile_by_id(user_profiles(users), user_id)


def get_profile_by_id(profiles: DataFrame, user_id: int) -> DataFrame:
    """Return the published profile with this id, or an empty DataFrame if there is none."""
    return profiles.where(F.col("id") == user_id)


def token_holders(users: DataFrame) -> DataFrame:
    """Return the lowest account id (``first_holder``) and account count (``holders``) per token."""
    return (
        users.where(~is_blank("token"))
        .groupBy("token")
        .agg(F.min("id").alias("first_holder"), F.count("*").alias("holders"))
    )


def resolve_tokens(events: DataFrame, users: DataFrame) -> DataFrame:
    """Match each verification and reset request to the account that owns its token, if any."""
    requests = events.where(is_op("verify", "reset")).select(
        "seq", "session_id", "op", "token"
    )
    return lookup_join(requests.distinct(), token_holders(users), "token").select(
        "seq",
        "session_id",
        "op",
        F.col("first_holder").alias("user_id"),
        F.zeroifnull("holders").alias("holders"),
    )


def resolve_reset_requests(events: DataFrame, users: DataFrame) -> DataFrame:
    """Look up the account id, name and stored token for each forgot-password request."""
    account = F.struct(F.col("id").alias("user_id"), "full_name", "token")
    owners = users.groupBy(email_key().alias("email_key")).agg(
        F.min(account).alias("owner")
    )
    requests = events.where(is_op("forgot")).select(
        "seq", "session_id", "ts", "op", "email"
    )
    joined = lookup_join(
        requests.distinct().withColumn("email_key", email_key()), owners, "email_key"
    )
    outcome = first_matching_rule(email_not_found=F.col("owner").isNull())
    return joined.select(*requests.columns, outcome.alias("outcome"), "owner.*")


def validate_signups(events: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate and validate sign-ups, adding ``email_key`` and ``outcome``.

    Form rules are applied first. Among valid sign-ups for an unregistered email, the one with the
    lowest seq is 'ok'; all other valid sign-ups get 'email_exists'. To keep log replay idempotent,
    a sign-up referenced by an existing account's ``signup_seq`` is also 'ok'.
    """
    signups = get_validated_requests(events, "signup").withColumn(
        "email_key", email_key()
    )
    signup_seq = (
        F.col("signup_seq")
        if "signup_seq" in users.columns
        else F.lit(None).cast("bigint")
    )
    candidates = union_by_name(
        filter_accepted(signups).select("email_key", "seq"),
        users.select(
            email_key().alias("email_key"), "id", signup_seq.alias("signup_seq")
        ),
    )
    accepted_seq = F.when(F.count("id") == 0, F.min("seq")).otherwise(
        F.min("signup_seq")
    )
    accepted = candidates.groupBy("email_key").agg(
        accepted_seq.alias("seq"), F.lit(True).alias("won")
    )
    flagged = signups.distinct().join(accepted, ["seq", "email_key"], "left")
    return apply_validation_rules(flagged, email_exists=F.col("won").isNull()).drop(
        "won"
    )


def validate_updates(
    events: DataFrame, users: DataFrame, token_users: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and validate verifications, resets and profile updates, adding ``outcome``.

    Form rules are applied first. A profile update's user must then exist in ``users``, and a token
    must belong to an account in ``token_users``, which defaults to ``users``.
    """
    requests = get_validated_requests(events, *UPDATE_OPS).distinct()
    tokens = token_holders(users if token_users is None else token_users)
    user_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    by_token = lookup_join(requests.where(~is_op("profile")), tokens, "token")
    by_id = lookup_join(requests.where(is_op("profile")), user_ids, "user_id")
    return union_by_name(
        apply_validation_rules(by_token, unknown_token=F.col("holders").isNull()),
        apply_validation_rules(by_id, unknown_user=F.col("known").isNull()),
    ).select(*requests.columns)


def get_max_user_id(users: DataFrame) -> int:
    """Return the highest user id, or 0 if there is no positive id."""
    return max(users.agg(F.max("id")).first()[0] or 0, 0)


def new_accounts(signups: DataFrame, after_id: int) -> DataFrame:
    """Assign accepted sign-ups an unverified ``status`` and consecutive ids in ``seq`` order."""
    return add_row_numbers(signups, ["seq"], "id", after_id + 1).withColumn(
        "status", F.lit(UNVERIFIED)
    )


def register_users(users: DataFrame, validated_signups: DataFrame) -> DataFrame:
    """Append an account for each accepted sign-up, recording its ``signup_seq``.

    ``is_new`` is true if the account's sign-up is in this batch, even if an earlier run created
    the account. Each account keeps the token sent in its verification email.
    """
    signups = filter_accepted(validated_signups).select(
        "seq", "full_name", "email", "password", "token"
    )
    existing_users = users.withColumn("is_new", F.lit(False))
    if "signup_seq" in users.columns:
        join_keys = ["signup_seq", "email"]
        batch_signups = signups.select("seq", "email", F.lit(True)).toDF(
            *join_keys, "is_new"
        )
        existing_users = lookup_join(users, batch_signups, join_keys).fillna(
            False, "is_new"
        )
        signups = signups.join(
            users.select(*join_keys).toDF("seq", "email"), ["seq", "email"], "anti"
        )
    new_users = new_accounts(signups, get_max_user_id(users)).withColumn(
        "is_new", F.lit(True)
    )
    return union_by_name(
        existing_users, new_users.withColumnRenamed("seq", "signup_seq")
    )


def verify_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Mark accounts as verified if a 'verify' event has their token. Tokens stay valid after use.

    Adds ``newly_verified`` and ``verify_seq``, the seq of the first matching event.
    """
    verifications = (
        events.where(is_op("verify") & ~is_blank("token"))
        .groupBy("token")
        .agg(F.min("seq").alias("verify_seq"))
    )
    has_verification = F.col("verify_seq").isNotNull()
    return lookup_join(users, verifications, "token").withColumns(
        {
            "newly_verified": has_verification & ~F.col("status").eqNullSafe(VERIFIED),
            "status": F.when(has_verification, VERIFIED).otherwise(F.col("status")),
        }
    )


def reset_passwords(users: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the latest valid password reset per token. Adds ``reset_seq`` and ``reset_count``."""
    resets = (
        filter_accepted(get_validated_requests(events, "reset"))
        .select("token", "seq", "password")
        .distinct()
        .groupBy("token")
        .agg(
            F.max_by("password", "seq").alias("new_password"),
            F.max("seq").alias("reset_seq"),
            F.count("*").alias("reset_count"),
        )
    )
    return (
        lookup_join(users, resets, "token")
        .withColumn("password", F.coalesce("new_password", "password"))
        .withColumn("reset_count", F.zeroifnull("reset_count"))
        .drop("new_password")
    )


def update_profiles(users: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the latest valid profile update per account. Adds its ``profile_seq``.

    The name, password hash and photo are updated together. The email is never updated.
    """
    latest_changes = (
        filter_accepted(get_validated_requests(events, "profile"))
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.max(_profile_change_struct()).alias("change"))
    )
    updated_columns = {
        name: F.coalesce(f"change.{name}", name)
        for name in ("full_name", "password", "photo")
    }
    return (
        users.join(latest_changes, "id", "left")
        .withColumns({**updated_columns, "profile_seq": F.col("change.seq")})
        .drop("change")
    )


def aggregate_user_changes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate a batch of valid verifications, resets and profile updates per account.

    Requests are pre-aggregated by token before the join to accounts, so a widely shared token
    produces only one row per account.
    """
    requests = filter_accepted(get_validated_requests(events, *UPDATE_OPS)).select(
        "op",
        "token",
        F.col("user_id").alias("id"),
        F.col("seq").alias("change_seq"),
        is_op("verify").alias("verified"),
        F.when(is_op("reset", "profile"), F.struct("seq", "password")).alias("digest"),
        F.when(is_op("profile"), _profile_change_struct()).alias("profile"),
    )
    max_aggs = [
        F.max(name).alias(name)
        for name in ("change_seq", "verified", "digest", "profile")
    ]
    per_token = requests.where(is_op("verify", "reset")).groupBy("token").agg(*max_aggs)
    per_user = lookup_join(users.select("id", "token"), per_token, "token", "inner")
    return (
        union_by_name(per_user, requests.where(is_op("profile")))
        .groupBy("id")
        .agg(*max_aggs)
    )


def merge_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``aggregate_user_changes`` into the accounts, in any batch order.

    Each account stores the ``password_seq`` and ``profile_seq`` that last set those fields, so
    a late-arriving request never overwrites a newer one.
    """
    missing_seq_columns = [
        name
        for name in ("password_seq", "profile_seq", "last_seq")
        if name not in users.columns
    ]
    users = users.withColumns(
        {name: F.lit(None).cast("bigint") for name in missing_seq_columns}
    )

    def get_if_newer(change_col: str, seq_col: str) -> Column:
        is_newer = F.col(seq_col).isNull() | (F.col(change_col)["seq"] > F.col(seq_col))
        return F.when(is_newer, F.col(change_col))

    password_change = get_if_newer("digest", "password_seq")
    profile_change = get_if_newer("profile", "profile_seq")
    merged_columns = {
        "status": F.when(F.col("verified"), VERIFIED).otherwise(F.col("status")),
        "password": F.coalesce(password_change["password"], "password"),
        "password_seq": F.coalesce(password_change["seq"], "password_seq"),
        "full_name": F.coalesce(profile_change["full_name"], "full_name"),
        "photo": F.coalesce(profile_change["photo"], "photo"),
        "profile_seq": F.coalesce(profile_change["seq"], "profile_seq"),
        "last_seq": F.greatest("last_seq", "change_seq"),
    }
    return (
        users.join(changes, "id", "left")
        .withColumns(merged_columns)
        .select(*users.columns)
    )


def _profile_change_struct() -> Column:
    # Prefix the file name with the request's seq so it is unique and deterministic across reruns.
    photo = concat_as_text(F.col("seq"), "_", F.col("photo_name"))
    return F.struct("seq", "full_name", "password", photo.alias("photo"))
