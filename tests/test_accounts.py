"""Tests for bulk account updates. All names, emails, password hashes and tokens are synthetic."""

import pytest

from tests.support import account_event, make_df, values
from tillworks.operators.accounts import user_profile
from tillworks.plans import access

ANN_USER = {
    "id": 7,
    "full_name": "Ann",
    "email": "ann@x.test",
    "password": "d1",
    "token": "t1",
    "status": "1",
}


def signup(seq: int, email: str, **fields) -> dict:
    return account_event(
        seq, "signup", **{"full_name": "Bo", "email": email, "password": "d2"} | fields
    )


def profile(seq: int, user_id: int, **fields) -> dict:
    form = {
        "full_name": f"Name {seq}",
        "password": "d3",
        "photo_name": "me.png",
        "photo_type": "image/png",
    }
    return account_event(seq, "profile", user_id=user_id, **form | fields)


def test_unknown_token_logs_out_but_failed_signin_does_not(spark, shop):
    events = [
        profile(1, 7),
        account_event(2, "signin", email="ANN@x.test", password="d1"),
        account_event(3, "signin", email="ann@x.test", password="wrong"),
        account_event(4, "verify", token="unknown"),
    ]
    access_df = access.session_access(
        spark, shop(users=[ANN_USER], account_events=events)
    )
    assert values(access_df, "user_before", "user_after", "redirect", by="seq") == [
        (None, None, "index.php"),
        (None, 7, None),
        (7, 7, "welcome.php"),
        (7, None, None),
    ]


def test_user_profile_excludes_credentials(spark):
    users_df = make_df(spark, "users", [ANN_USER])
    profile_df = user_profile(users_df, 7)
    assert values(profile_df, *profile_df.columns) == [
        (7, "Ann", "ann@x.test", "uploads/")
    ]
    assert user_profile(users_df, 8).isEmpty()
