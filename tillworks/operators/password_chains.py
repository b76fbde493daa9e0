"""Resolve each chain of dependent password changes with a single sequential replay.

A verification or a logout determines who is logged in, so it splits a session into independent
segments (the ``stretch`` column). Segments and the emails that sign in during them form connected
components (the ``group`` column), and events in one group cannot affect another.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.accounts import VERIFIED
from tillworks.operators.forms import is_op
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.timeline import Timeline, last_non_null, running_count
from tillworks.sources.folders import materialize

# Limits on the rows and sign-in/account comparisons of a group replayed in a single task.
MAX_GROUP_ROWS = 200_000
MAX_GROUP_COMPARISONS = 100_000_000


def resolve_profile_change_owners(
    events: Timeline,
    accounts_df: DataFrame,
    token_uses_df: DataFrame,
    unresolved_df: DataFrame,
) -> DataFrame:
    """Resolve the ``account``, or null, of each profile change in groups with unresolved rows.

    A group that is too large for one task returns no rows and must be resolved iteratively.
    """
    events = materialize(
        events.running(
            stretch=last_non_null(F.when(is_op("verify", "logout"), F.col("seq")))
        )
        .running(
            within=["stretch"],
            backwards=True,
            profiles_ahead=running_count(is_op("profile")),
        )
        .rows()
        .where(F.col("profiles_ahead") > 0)
        .withColumn("node", F.xxhash64("session_id", "stretch"))
    )
    logins_df = events.where(F.col("account").isNotNull())
    components_df = connected_components(
        logins_df.select("node", _email_node().alias("email"))
    )

    def assign_group(df: DataFrame) -> DataFrame:
        return lookup_join(df, components_df, "node").withColumn(
            "group", F.coalesce("root", "node")
        )

    target_groups_df = (
        assign_group(events.join(unresolved_df, "seq", "semi"))
        .select("group")
        .distinct()
    )
    account_nodes_df = accounts_df.select("account", _email_node().alias("node"))
    group_rows_df = materialize(
        lookup_join(
            assign_group(union_by_name(events, account_nodes_df)),
            target_groups_df,
            "group",
            "semi",
        )
    )
    tokens_df = (
        group_rows_df.where(F.col("op").isNull())
        .select("group", "account.token")
        .distinct()
    )
    small_groups_df = _find_small_groups(
        group_rows_df,
        lookup_join(tokens_df, token_uses_df.groupBy("token").count(), "token"),
    )
    group_token_uses_df = lookup_join(
        token_uses_df,
        lookup_join(tokens_df, small_groups_df, "group", "semi"),
        "token",
        "inner",
    )
    return _replay_groups(
        union_by_name(
            lookup_join(group_rows_df, small_groups_df, "group", "semi"),
            group_token_uses_df,
        )
    )


def _email_node() -> Column:
    email = F.col("account.email_key")
    return F.when(email.isNull(), F.xxhash64("account")).otherwise(F.xxhash64(email))


def _find_small_groups(
    group_rows_df: DataFrame, token_counts_df: DataFrame
) -> DataFrame:
    per_email_df = group_rows_df.groupBy("group", "account.email_key").agg(
        F.count("*").alias("count"),
        (F.count_if(is_op("signin")) * F.count_if(F.col("op").isNull())).alias("tries"),
    )
    within_limits = (F.sum("count") <= MAX_GROUP_ROWS) & (
        F.sum("tries") <= MAX_GROUP_COMPARISONS
    )
    groups_df = (
        union_by_name(per_email_df, token_counts_df)
        .groupBy("group")
        .agg(within_limits.alias("fits"))
    )
    return materialize(groups_df.where("fits").select("group"))


def _replay_groups(df: DataFrame) -> DataFrame:
    """Replay each group from its accounts (null seq), token uses (null node) and session events."""

    def replay_group(group: pa.Table) -> pa.Table:
        accounts_by_email = {}
        token_uses = {}
        profile_changes = {}
        logged_in = {}
        owners = []

        def get_account_key(account: dict) -> tuple:
            return account["is_new"], account["origin_id"]

        def can_sign_in(account: dict, signin: dict) -> bool:
            created_seq = account["origin_id"] if account["is_new"] else -(2**64)
            verify, reset = (
                token_uses.get((op, account["token"])) for op in ("verify", "reset")
            )
            if created_seq > signin["seq"]:
                return False
            if account["status"] != VERIFIED and not (
                verify and verify["seq"] > created_seq
            ):
                return False
            password_updates = [
                r
                for r in (reset, profile_changes.get(get_account_key(account)))
                if r and r["seq"] > created_seq
            ]
            latest = max(
                password_updates, key=lambda request: request["seq"], default=account
            )
            return latest["password"] == signin["password"]

        accounts = group.filter(group["seq"].is_null())["account"].to_pylist()
        for account in sorted(accounts, key=get_account_key):
            accounts_by_email.setdefault(account["email_key"], []).append(account)
        for event in group.filter(group["seq"].is_valid()).sort_by("seq").to_pylist():
            segment_id = event["node"]
            if segment_id is None:
                token_uses[event["op"], event["token"]] = event
            elif event["op"] == "signin":
                matching_accounts = (
                    a
                    for a in accounts_by_email[event["email_key"]]
                    if can_sign_in(a, event)
                )
                logged_in[segment_id] = next(
                    matching_accounts, logged_in.get(segment_id)
                )
            elif event["op"] == "profile":
                owners.append(
                    {"seq": event["seq"], "account": logged_in.get(segment_id)}
                )
                if logged_in.get(segment_id):
                    profile_changes[get_account_key(logged_in[segment_id])] = event
            else:
                logged_in[segment_id] = event["account"]
        return pa.Table.from_pylist(owners, group.select(["seq", "account"]).schema)

    df = df.select(
        "group", "node", "seq", "op", "email_key", "token", "password", "account"
    )
    return df.groupBy("group").applyInArrow(
        replay_group, df.select("seq", "account").schema
    )
