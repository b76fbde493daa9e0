"""Test that streams match the batch result regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.crowded_shop import generate_shop_tables
from tests.support import (
    REFERENCE_SQL,
    account_event,
    assert_matches_sql,
    at,
    cart_event,
    make_df,
    product,
    request,
    values,
    write_part,
)
from tillworks.jobs import JOBS
from tillworks.sources.folders import Folder
from tillworks.sources.snapshots import (
    open_snapshot,
    list_published_versions,
    publishing,
)
from tillworks.streaming import accounts, carts, live_tables, traffic
from tillworks.streaming.runner import StreamOptions

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("requests", "cart_events", "account_events", "catalog_feeds")
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.fixture
def stops(monkeypatch) -> dict[str, str]:
    """Return a dict for injecting a failure 'before' or 'after' a target's next manifest commit."""
    failure_points = {}
    original_rename = Folder.rename

    def interruptible_rename(manifest_dir: Folder, name: str, new_name: str) -> None:
        failure_point = failure_points.pop(
            manifest_dir.path.removesuffix("/_snapshots"), None
        )
        if failure_point != "before":
            original_rename(manifest_dir, name, new_name)
        if failure_point:
            raise InterruptedError

    monkeypatch.setattr(Folder, "rename", interruptible_rename)
    return failure_points


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batching_and_restarts_do_not_change_results(
    spark, shop, stops, monkeypatch, side_by_side, name
):
    monkeypatch.setattr(live_tables, "FOLD_EVERY", 3)
    side_by_side(partial(run_in_pieces, spark, shop, stops), name)


def run_in_pieces(spark, shop, stops, name: str) -> None:
    tables, job = generate_shop_tables(8), JOBS[name]
    source = shop(**tables | {table: tables[table][0::4] for table in STREAMED_TABLES})
    target = f"{source}-target"
    job(spark, source, target)
    for part in (1, 2, 3):
        for table in STREAMED_TABLES:
            write_part(source, table, tables[table][part::4], part)
    for failure_point in ("before", "after"):
        stops[target] = failure_point
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, source, target, options=ONE_FILE_PER_BATCH)
    result_df = job(spark, source, target, options=ONE_FILE_PER_BATCH)
    reference_sql = REFERENCE_SQL[name]

    assert len(list_published_versions(spark, target)) == 4
    if name == "stream_signups":
        # User ID assignment is the only output that depends on arrival order.
        first_new_id = max(user["id"] for user in tables["users"]) + 1
        assert values(result_df, "user_id") == list(
            range(first_new_id, first_new_id + result_df.count())
        )
        result_df = result_df.drop("user_id")
        reference_sql = f"SELECT * EXCLUDE (user_id) FROM ({reference_sql})"
    assert_matches_sql(result_df, source, reference_sql, min_rows=1)


def test_late_request_merges_two_visits(spark, shop, target):
    source = shop(
        requests=[request(1, ts=at(minutes=0)), request(2, ts=at(minutes=60))]
    )
    assert values(traffic.stream_visits(spark, source, target), "request_count") == [
        1,
        1,
    ]
    write_part(source, "requests", [request(3, ts=at(minutes=30))], part=1)
    merged_df = traffic.stream_visits(spark, source, target)
    assert values(merged_df, "started_at", "ended_at", "request_count") == [
        (at(), at(minutes=60), 3)
    ]


def test_other_sessions_trigger_cart_expiry_and_late_event_retracts_it(
    spark, shop, target
):
    source = shop(
        products=[product(1)], cart_events=[cart_event(1, "add", 1, 2, ts=at())]
    )
    arrivals = [
        (cart_event(2, "wish", session_id=2, ts=at(hours=24)), []),
        (cart_event(3, "wish", session_id=2, ts=at(hours=30)), [(at(hours=24), 20)]),
        (cart_event(4, "wish", ts=at(hours=12)), []),
    ]
    for part, (event, expected) in enumerate(arrivals, 1):
        write_part(source, "cart_events", [event], part)
        assert (
            values(
                carts.stream_expired_carts(spark, source, target),
                "expired_at",
                "subtotal",
            )
            == expected
        )


def test_late_arriving_earlier_signup_supersedes_existing_signup(spark, shop, target):
    # Synthetic sign-ups with the same email address.
    first_signup, second_signup = (
        account_event(
            seq,
            "signup",
            full_name="Bo",
            email="bo@x.test",
            password="d1",
            token=f"n{seq}",
        )
        for seq in (1, 2)
    )
    source = shop(account_events=[second_signup])
    accounts.stream_signups(spark, source, target)
    write_part(source, "account_events", [first_signup, second_signup], part=1)
    assert values(
        accounts.stream_signups(spark, source, target), "seq", "user_id", "token"
    ) == [(1, 1, "n1")]
    snapshot = open_snapshot(spark, target)
    assert values(snapshot.read("outbox"), "message_id") == ["verification-1"]
    assert values(snapshot.read("quarantine"), "seq", "reason") == [(2, "email_exists")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_source_directory_returns_empty_table(spark, shop, side_by_side, name):
    def run_on_empty_source(name: str) -> None:
        source = Path(shop(), "unborn")
        for table in STREAMED_TABLES:
            (source / f"{table}.parquet").mkdir(parents=True)
        for table in ("products", "users"):
            write_part(source, table, [])
        result_df = JOBS[name](spark, str(source))
        assert_matches_sql(result_df, source.parent, REFERENCE_SQL[name])

    side_by_side(run_on_empty_source, name)


def test_week_late_row_is_counted_once_without_state_store(spark, shop, target):
    early_request = request(1, ts=at())
    late_request = request(3, ts=at(minutes=1))
    source = shop(requests=[early_request, request(2, ts=at(days=7))])
    traffic.stream_page_traffic(spark, source, target)
    for part in (1, 2):
        write_part(
            source, "requests", [early_request, late_request, late_request], part
        )
    hourly_df = traffic.stream_page_traffic(
        spark, source, target, options=ONE_FILE_PER_BATCH
    )
    assert values(hourly_df, "hour_start", "request_count", "sessions") == [
        (at(), 2, 1),
        (at(days=7), 1, 1),
    ]
    assert not Path(target, "_stream", "state").exists()


def test_date_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, target, monkeypatch
):
    monkeypatch.setattr(live_tables, "FOLD_EVERY", 3)
    table = live_tables.LiveTable("log", dated_by="ts", sorted_by="seq")
    for seq, day in enumerate([0, 1, 1, 1]):
        batch_df = make_df(spark, "requests", [request(seq, ts=at(days=day))]).select(
            "seq", "ts"
        )
        with publishing(spark, target) as snapshot:
            table.add(snapshot, batch_df)
    assert snapshot.folders("log") == [
        "version=1/day=2025-03-03",
        "version=4/day=2025-03-04",
    ]
    last_day_df = table.read(snapshot, days=live_tables.get_epoch_days(batch_df, "ts"))
    assert values(last_day_df, "seq") == [1, 2, 3]
    assert all("day=2025-03-04" in file for file in last_day_df.inputFiles())


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, shop, target
):
    source = shop(requests=[request(1)])

    def wait_for_snapshots(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list_published_versions(spark, target)) < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = StreamOptions(every="200 milliseconds")
        future = pool.submit(
            traffic.stream_visits, spark, source, target, options=options
        )
        try:
            wait_for_snapshots(1)
            new_file = Path(
                shop(requests=[request(2)]), "requests.parquet", "part-0.parquet"
            )
            Path(source, "requests.parquet", "part-1.parquet").hardlink_to(new_file)
            wait_for_snapshots(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result(), "request_count") == [2]


def test_live_table_compaction_preserves_rows(spark, target, monkeypatch):
    monkeypatch.setattr(live_tables, "FOLD_EVERY", 2)
    keyed_table = live_tables.LiveTable("keyed", ["id"])
    append_only_table = live_tables.LiveTable("appended")
    for batch_id in range(8):
        with publishing(spark, target) as snapshot:
            snapshot.marks["batch_id"] = batch_id
            batch_df = spark.range(batch_id, batch_id + 3).withColumn(
                "value", F.lit(batch_id // 2)
            )
            keyed_table.replace(snapshot, keyed_table.matching(snapshot), batch_df)
            append_only_table.add(snapshot, spark.range(batch_id, batch_id + 1))
        assert values(keyed_table.read(snapshot), "id", "value") == values(
            batch_df, "id", "value"
        )
        assert values(append_only_table.read(snapshot), "id") == list(
            range(batch_id + 1)
        )
        assert len(snapshot.folders("keyed")) == (batch_id + 1).bit_count()
