"""Rebuild the account table as if the request log had been replayed sequentially.

Sign-ups, verifications and resets depend only on emails and tokens, which are immutable, so joins
resolve them. Sign-ins and profile changes depend on each other: a profile change sets the password
of the signed-in account (its owner), and that password determines whether later sign-ins succeed.
Shared devices connect most accounts, so the log cannot be split into independent partitions either.

Owners are therefore resolved by fixed-point iteration: estimate them, validate the sign-ins against
the estimate, derive the owners again, and repeat until convergence. Requests depend only on earlier
ones, so each pass corrects at least the earliest error and the unique fixed point is the correct
result. A pass may resolve only one link in a chain of password changes, so each chain that has not
converged after a few passes is resolved with a sequential fold, which the next pass verifies.

A sign-in depends only on the accounts with its email. Passes after the first are therefore
incremental: they reprocess only the sessions that sign in with the email of a changed owner, and
only against those accounts.

Most of the log is excluded from the iteration, which reads only the requests that precede a profile
change and the accounts they reference. Once the owners are known, an account with a unique email
and token has an independent history, and one ordered scan of that history counts its sign-ins.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import email_key, null_if_empty
from tillworks.operators.accounts import UNVERIFIED, VERIFIED
from tillworks.operators.forms import MAX_PHOTO_BYTES, is_op, is_password_confirmed
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.password_chains import resolve_profile_change_owners
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.timeline import SkewProfile, Timeline, last_non_null
from tillworks.sources.folders import SMALL_PAGE_OPTIONS, materialize

# Most logs converge within this many passes and never need the sequential fold.
MAX_PASSES_BEFORE_FOLD = 3

_CREDENTIAL_COLUMNS = ["email_key", "password"]
_ACCOUNT_KEY_COLUMNS = ["account", "account.email_key", "account.token"]
_IDENTITY_COLUMNS = ["account.origin_id", "account.is_new"]


def replay_account_history(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return each account's final name, password hash, status and successful sign-in count.

    Only server-side validation is applied; client-side form rules are not.
    """
    requests = _materialize_by_op(_filter_valid_requests(events))
    accounts = materialize(_build_initial_accounts(requests, users))
    token_uses = requests.where(is_op("verify", "reset") & F.col("token").isNotNull())
    token_uses = token_uses.select("token", "seq", "op", "password")
    shared_hashes = materialize(_shared_email_hashes(accounts))
    ambiguous_signins = _filter_by_key_hash(
        _filter_signins(requests), "email_key", shared_hashes
    ).withColumn("contested", F.lit(True))
    scoped_requests = materialize(
        union_by_name(_requests_until_last_profile_change(requests), ambiguous_signins)
    )

    scoped_signins = _filter_signins(scoped_requests)
    scoped_accounts = materialize(
        _filter_by_key_hash(
            accounts,
            "account.email_key",
            _distinct_key_hashes(scoped_signins, "email_key"),
        )
    )
    scoped_token_uses = materialize(
        _filter_by_key_hash(
            token_uses, "token", _distinct_key_hashes(scoped_accounts, "account.token")
        )
    )
    reset_digests = materialize(
        _reset_digests(
            union_by_name(scoped_signins, scoped_token_uses), scoped_accounts
        )
    )
    attempts = materialize(
        _find_candidate_signins(scoped_requests, scoped_accounts, reset_digests)
    )
    estimated_logins = attempts.where(F.col("contested").isNull()).drop("contested")
    steps = materialize(
        _build_session_steps(scoped_requests, accounts, estimated_logins)
    )

    validator = _SigninValidator(
        scoped_token_uses, scoped_accounts, reset_digests, attempts
    )
    session_skew = SkewProfile.measure(steps, ["session_id"], ["seq"])
    profiles, pending_steps = (
        materialize(_attribute_profile_changes(steps, session_skew)),
        steps,
    )
    previous_profiles = profiles
    unaffected_profiles = None
    for pass_number in itertools.count(1):
        logins = validator.successes(pending_steps.where(is_op("signin")), profiles)
        validated_steps = union_by_name(pending_steps.where(~is_op("signin")), logins)
        updated_profiles = materialize(
            _attribute_profile_changes(validated_steps, session_skew)
        )
        if (
            changed_owners := materialize(
                _find_changed_owners(previous_profiles, updated_profiles)
            )
        ).isEmpty():
            break
        profiles = (
            updated_profiles
            if unaffected_profiles is None
            else materialize(union_by_name(unaffected_profiles, updated_profiles))
        )
        if pass_number == MAX_PASSES_BEFORE_FOLD:
            owners = materialize(
                resolve_profile_change_owners(
                    session_skew.line_up(steps),
                    scoped_accounts,
                    scoped_token_uses,
                    changed_owners,
                )
            )
            resolved_profiles = (
                steps.drop("account")
                .join(owners.dropna(), "seq")
                .select(*profiles.columns)
            )
            changed_owners = union_by_name(
                changed_owners, profiles.join(owners, "seq", "semi"), owners
            )
            profiles = materialize(
                union_by_name(profiles.join(owners, "seq", "anti"), resolved_profiles)
            )
        pending_steps = materialize(_find_dependent_sessions(changed_owners, steps))
        previous_profiles, unaffected_profiles = (
            profiles.join(pending_steps, "seq", how) for how in ("semi", "anti")
        )

    logins = union_by_name(
        _resolve_unshared_logins(
            _filter_signins(requests), accounts, shared_hashes, token_uses, profiles
        ),
        validator.successes(attempts.where("contested"), profiles).select(
            *_IDENTITY_COLUMNS
        ),
    )
    return _build_final_accounts(token_uses, accounts, profiles, logins)


class _SigninValidator:
    """Validates sign-ins against point-in-time account state, given each profile change's owner."""

    def __init__(
        self,
        token_uses: DataFrame,
        accounts: DataFrame,
        reset_digests: DataFrame,
        like: DataFrame,
    ):
        self._token_uses = token_uses
        self._accounts = accounts
        self._reset_digests = reset_digests
        token_events = union_by_name(
            self._token_uses, like.select("account.token", "seq")
        )
        self._by_token = SkewProfile.measure(token_events, ["token"], ["seq"])
        self._by_account = SkewProfile.measure(like, ["account"], ["seq"])

    def successes(self, attempts: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the successful attempts, each with the lowest ``account`` it authenticates as."""
        emails = attempts.select("email_key").distinct()
        records = union_by_name(self._accounts, profiles).select(
            *_ACCOUNT_KEY_COLUMNS, "seq", "op", "password"
        )
        records = materialize(lookup_join(records, emails, "email_key", "semi"))
        token_uses = lookup_join(
            self._token_uses, records.select("token").distinct(), "token", "semi"
        )
        profiles = records.where(is_op("profile")).drop("email_key", "token")
        accounts = records.groupBy("account").agg((F.count("op") > 0).alias("changed"))
        candidates = self._candidates(accounts, profiles)
        matched_attempts = lookup_join(
            attempts.drop("account"), candidates, _CREDENTIAL_COLUMNS, "inner"
        )
        matched_attempts = (
            self._by_token.line_up(
                union_by_name(matched_attempts.drop("email_key"), token_uses)
            )
            .running(
                verify=last_non_null(_request_struct("verify")),
                reset=last_non_null(_request_struct("reset")),
            )
            .rows()
            .where(is_op("signin"))
        )
        return (
            self._by_account.line_up(union_by_name(matched_attempts, profiles))
            .running(profile=last_non_null(_request_struct("profile")))
            .rows()
            .where(
                is_op("signin")
                & (F.col("password") == _current_password())
                & (_current_status() == VERIFIED)
            )
            .groupBy("session_id", "seq", "op")
            .agg(_min_account())
        )

    def _candidates(self, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
        """Map each email and password hash to the accounts it could match at any point in time.

        Accounts with the same email, token, status and password hash are equivalent until one has
        a profile change, so those without a change are deduplicated to the lowest account.
        """
        changed_account = F.when(F.col("changed"), F.col("account"))

        def deduplicate_accounts(*extra_keys: str) -> DataFrame:
            group_keys = (
                f"account.{name}"
                for name in ("email_key", "token", "status", *extra_keys)
            )
            return (
                accounts.groupBy(*group_keys, changed_account)
                .agg(_min_account())
                .select(*_ACCOUNT_KEY_COLUMNS)
            )

        initial_passwords = deduplicate_accounts("password").select(
            "account", "account.password"
        )
        reset_passwords = lookup_join(
            deduplicate_accounts(), self._reset_digests, ["email_key", "token"], "inner"
        )
        return (
            union_by_name(initial_passwords, reset_passwords, profiles)
            .select(*_ACCOUNT_KEY_COLUMNS, "password")
            .distinct()
        )


def _materialize_by_op(requests: DataFrame) -> DataFrame:
    """Deduplicate and materialize requests sorted by ``op``, so filters on it can skip data pages.

    Deduplication uses the same sort, so tasks do not also hold their rows in a hash table.
    """
    deduplicated = top_n_per_group(
        requests, ["op", *requests.drop("op").columns], ["seq"], 1
    ).drop("place")
    return materialize(
        deduplicated.sortWithinPartitions("op"), options=SMALL_PAGE_OPTIONS
    )


def _filter_valid_requests(events: DataFrame) -> DataFrame:
    """Return the requests that pass server-side validation. Duplicates are preserved."""
    is_photo_size_valid = F.zeroifnull("photo_size") <= MAX_PHOTO_BYTES
    sets_password = is_op("signup", "reset") | (is_op("profile") & is_photo_size_valid)
    is_valid = is_op("signin", "verify", "logout") | (
        sets_password & is_password_confirmed()
    )
    return events.where(is_valid).select(
        "session_id",
        "seq",
        "op",
        "full_name",
        email_key().alias("email_key"),
        *(null_if_empty(F.col(name)).alias(name) for name in ("password", "token")),
    )


def _build_initial_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Build the initial state of existing and new accounts. ``account`` structs sort like ids."""

    def build_account_struct(is_new: bool, origin_id_column: str) -> Column:
        identity = F.lit(is_new).alias("is_new"), F.col(origin_id_column).alias(
            "origin_id"
        )
        return F.struct(*identity, "email_key", "token", "password", "status").alias(
            "account"
        )

    users = users.withColumns(
        {"email_key": email_key(), "token": null_if_empty(F.col("token"))}
    )
    signups = (
        requests.where(is_op("signup") & F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.min(F.struct("seq", "full_name", "token", "password")).alias("first"))
        .join(users.select("email_key").distinct(), "email_key", "anti")
        .select("email_key", "first.*", F.lit(UNVERIFIED).alias("status"))
    )
    return union_by_name(
        users.select(build_account_struct(False, "id"), "full_name"),
        signups.select(build_account_struct(True, "seq"), "full_name"),
    )


def _filter_signins(requests: DataFrame) -> DataFrame:
    """Return the sign-ins that have both an email and a password hash."""
    signins = requests.where(is_op("signin")).dropna(subset=_CREDENTIAL_COLUMNS)
    return signins.select("session_id", "seq", "op", *_CREDENTIAL_COLUMNS)


def _distinct_key_hashes(df: DataFrame, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .select(F.xxhash64(key).alias("_hash"))
        .distinct()
    )


def _filter_by_key_hash(
    df: DataFrame, key: str, hashes: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter rows by joining on the hash of ``key``, which is far cheaper than joining on strings.

    This is only a prefilter. Collisions add false positives, which later exact comparisons resolve.
    """
    return df.join(hashes, F.xxhash64(key) == F.col("_hash"), how)


def _requests_until_last_profile_change(requests: DataFrame) -> DataFrame:
    """Return profile changes and the earlier requests that may alter the session's login state."""
    profiles = requests.where(is_op("profile")).dropna(subset=["session_id", "seq"])
    last_profiles = profiles.groupBy("session_id").agg(F.max("seq").alias("until"))
    auth_requests = requests.where(is_op("signin", "verify", "logout"))
    relevant = lookup_join(auth_requests, last_profiles, "session_id", "inner")
    return union_by_name(
        profiles, relevant.where(F.col("seq") <= F.col("until")).drop("until")
    )


def _shared_email_hashes(accounts: DataFrame) -> DataFrame:
    """Return the email hashes of accounts that share an email or token with another account."""

    def find_duplicate_hashes(key: str) -> DataFrame:
        grouped = accounts.where(F.col(key).isNotNull()).groupBy(
            F.xxhash64(key).alias("_hash")
        )
        return grouped.count().where(F.col("count") > 1).drop("count")

    shared_token_accounts = _filter_by_key_hash(
        accounts, "account.token", find_duplicate_hashes("account.token")
    )
    return union_by_name(
        find_duplicate_hashes("account.email_key"),
        _distinct_key_hashes(shared_token_accounts, "account.email_key"),
    )


def _reset_digests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find password hashes that were both set with an account's token and tried with its email.

    Each (email, token) pair is joined first on whichever key has fewer password hashes, so a
    widely shared email or token does not fan out across all the requests that reference it.
    """
    signin_passwords = (
        requests.where(is_op("signin")).select(*_CREDENTIAL_COLUMNS).distinct()
    )
    reset_passwords = (
        requests.where(is_op("reset")).select("token", "password").distinct()
    )
    key_pairs = accounts.groupBy("account.email_key", "account.token").agg(
        _min_account("holder")
    )
    for passwords, key in ((signin_passwords, "email_key"), (reset_passwords, "token")):
        counts = passwords.groupBy(key).agg(F.count("*").alias(f"per_{key}"))
        key_pairs = lookup_join(key_pairs, counts, key, "inner")
    is_email_more_selective = F.col("per_email_key") <= F.col("per_token")
    by_email = lookup_join(
        key_pairs.where(is_email_more_selective), signin_passwords, "email_key", "inner"
    )
    by_token = lookup_join(
        key_pairs.where(~is_email_more_selective), reset_passwords, "token", "inner"
    )
    return union_by_name(
        lookup_join(by_email, reset_passwords, ["token", "password"], "semi"),
        lookup_join(by_token, signin_passwords, _CREDENTIAL_COLUMNS, "semi"),
    ).select("token", *_CREDENTIAL_COLUMNS, "holder")


def _find_candidate_signins(
    requests: DataFrame, accounts: DataFrame, reset_digests: DataFrame
) -> DataFrame:
    """Return the sign-ins that could succeed, each with an initial estimate of its ``account``."""
    credentials = union_by_name(
        accounts.select("account", "account.email_key", "account.password"),
        reset_digests.withColumnRenamed("holder", "account"),
    )
    by_credentials = credentials.groupBy(*_CREDENTIAL_COLUMNS).agg(
        _min_account("exact")
    )
    by_email = accounts.groupBy("account.email_key").agg(_min_account("lowest"))
    password_first_set = (
        requests.where(is_op("profile"))
        .groupBy("password")
        .agg(F.min("seq").alias("chosen"))
    )
    signins = lookup_join(
        requests.where(is_op("signin")), by_email, "email_key", "inner"
    )
    signins = lookup_join(
        lookup_join(signins, by_credentials, _CREDENTIAL_COLUMNS),
        password_first_set,
        "password",
    )
    estimated_account = F.coalesce(
        "exact", F.when(F.col("chosen") < F.col("seq"), F.col("lowest"))
    )
    candidates = signins.select(
        "session_id",
        "seq",
        "op",
        *_CREDENTIAL_COLUMNS,
        "contested",
        estimated_account.alias("account"),
    )
    return candidates.where(F.col("account").isNotNull())


def _build_session_steps(
    requests: DataFrame, accounts: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Union profile changes with earlier login state changes and the ``account`` each logs in."""
    verifications = requests.where(is_op("verify"))
    token_accounts = _filter_by_key_hash(
        accounts, "account.token", _distinct_key_hashes(verifications, "token")
    )
    min_account_by_token = token_accounts.groupBy("account.token").agg(_min_account())
    verifications = lookup_join(
        verifications, min_account_by_token, "token"
    ).withColumn("account", F.when(_exists_at(F.col("seq")), F.col("account")))
    return union_by_name(
        attempts, verifications, requests.where(is_op("logout", "profile"))
    ).drop("token")


def _attribute_profile_changes(
    steps: DataFrame, session_skew: SkewProfile
) -> DataFrame:
    """Return the profile changes made while logged in, each attributed to that ``account``."""
    return (
        session_skew.line_up(steps)
        .running(login=last_non_null(F.when(~is_op("profile"), F.struct("account"))))
        .rows()
        .where(is_op("profile") & F.col("login.account").isNotNull())
        .select("seq", "op", "login.account", "full_name", "password")
    )


def _find_changed_owners(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the symmetric difference of two passes' (``seq``, ``account``) attributions."""
    counts = union_by_name(previous, updated).groupBy("seq", "account").count()
    return counts.where(F.col("count") == 1).drop("count")


def _find_dependent_sessions(owners: DataFrame, steps: DataFrame) -> DataFrame:
    """Return all steps of the sessions that attempt a sign-in with an email in ``owners``."""
    emails = owners.select("account.email_key").distinct()
    signins = lookup_join(steps.where(is_op("signin")), emails, "email_key", "semi")
    return lookup_join(
        steps, signins.select("session_id").distinct(), "session_id", "semi"
    )


def _resolve_unshared_logins(
    signins: DataFrame,
    accounts: DataFrame,
    shared_hashes: DataFrame,
    token_uses: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return the account of each successful sign-in, for accounts with a unique email and token."""
    unshared_accounts = _filter_by_key_hash(
        accounts, "account.email_key", shared_hashes, "anti"
    )
    token_accounts = unshared_accounts.select(
        "account.email_key", "account.token", _signup_seq().alias("created")
    )
    matched_uses = lookup_join(token_uses, token_accounts, "token", "inner")
    matched_uses = matched_uses.where(
        F.coalesce(F.col("created") < F.col("seq"), F.col("seq").isNotNull())
    )
    requests = union_by_name(
        materialize(matched_uses.select(*_CREDENTIAL_COLUMNS, "seq", "op")),
        profiles.select("account.email_key", "password", "seq", "op"),
        signins.drop("session_id"),
    )

    def build_history(initial_accounts: DataFrame) -> DataFrame:
        initial_states = initial_accounts.select(
            *(f"account.{name}" for name in (*_CREDENTIAL_COLUMNS, "status")),
            _signup_seq().alias("seq"),
            F.struct(*_IDENTITY_COLUMNS).alias("account"),
        )
        history = union_by_name(initial_states, requests).where(
            F.col("email_key").isNotNull()
        )
        return history.withColumn("_hash", F.xxhash64("email_key"))

    sets_password = F.col("op").isNull() | is_op("reset", "profile")
    return (
        # Many emails share a prefix, so sorting by their hash first is much faster.
        Timeline.of(
            build_history(unshared_accounts),
            ["_hash", "email_key"],
            ["seq", "op"],
            like=build_history(accounts),
        )
        .running(
            opened=last_non_null("account"),
            digest=last_non_null(F.when(sets_password, F.col("password"))),
            state=last_non_null(
                F.when(is_op("verify"), VERIFIED).otherwise(F.col("status"))
            ),
        )
        .rows()
        .where(is_op("signin") & (F.col("password") == F.col("digest")))
        .where(F.col("state") == VERIFIED)
        .select("opened.*")
    )


def _build_final_accounts(
    token_uses: DataFrame, accounts: DataFrame, profiles: DataFrame, logins: DataFrame
) -> DataFrame:
    latest_token_uses = token_uses.groupBy("token").agg(
        *(F.max(_request_struct(op)).alias(op) for op in ("verify", "reset"))
    )
    latest_profiles = profiles.groupBy(*_IDENTITY_COLUMNS).agg(
        F.max(_request_struct("profile", "full_name")).alias("profile")
    )
    per_account = (
        accounts.select("*", *_IDENTITY_COLUMNS, "account.token")
        .join(latest_profiles, logins.columns, "left")
        .join(logins.groupBy(*logins.columns).count(), logins.columns, "left")
        .withColumn("signins", F.zeroifnull("count"))
    )
    initial_name = F.when(F.col("profile").isNull(), F.col("full_name"))
    return lookup_join(per_account, latest_token_uses, "token").select(
        F.when(F.col("account.is_new"), "signup").otherwise("existing").alias("origin"),
        "account.origin_id",
        initial_name.otherwise(F.col("profile.full_name")).alias("full_name"),
        _current_password().alias("password"),
        _current_status().alias("status"),
        "signins",
    )


def _min_account(alias: str = "account") -> Column:
    return F.min("account").alias(alias)


def _request_struct(op: str, *fields: str) -> Column:
    return F.when(is_op(op), F.struct("seq", "password", *fields))


def _signup_seq() -> Column:
    """Return the ``seq`` of an account's sign-up, or null if the account predates the log."""
    return F.when(F.col("account.is_new"), F.col("account.origin_id"))


def _exists_at(seq: Column) -> Column:
    return seq.isNotNull() & (
        ~F.col("account.is_new") | (F.col("account.origin_id") < seq)
    )


def _current_status() -> Column:
    """Return an account's status, given its token's latest ``verify`` request."""
    return F.when(_exists_at(F.col("verify.seq")), VERIFIED).otherwise(
        F.col("account.status")
    )


def _current_password() -> Column:
    """Return an account's password hash after its token's last ``reset`` and its last ``profile``."""
    reset = F.when(_exists_at(F.col("reset.seq")), F.col("reset"))
    return F.when(reset["seq"] > F.col("profile.seq"), reset["password"]).otherwise(
        F.coalesce("profile.password", reset["password"], "account.password")
    )
