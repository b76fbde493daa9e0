"""Tests for materializing intermediate tables, including concurrent writes in one session."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from tests.support import values
from tillworks.llm import steps
from tillworks.sources.folders import Folder, discarding_steps


def test_concurrent_writes_restore_session_config(spark, monkeypatch):
    first_df = spark.range(1)
    second_df = spark.range(2)
    started, can_finish = (
        {id(df): Event() for df in (first_df, second_df)} for _ in range(2)
    )

    def blocking_materialize(df, outlive_block):
        started[id(df)].set()
        assert can_finish[id(df)].wait(30)
        return spark.conf.get(steps._FREE_SHUFFLES)

    monkeypatch.setattr(steps, "materialize", blocking_materialize)
    original_value = spark.conf.get(steps._FREE_SHUFFLES)
    futures = []
    observed_values = []
    with ThreadPoolExecutor(2) as pool:
        for df in (first_df, second_df):
            futures.append(pool.submit(steps.stored, df))
            assert started[id(df)].wait(30)
        for df, future in zip((first_df, second_df), futures):
            can_finish[id(df)].set()
            observed_values.append(future.result())
    assert (observed_values, spark.conf.get(steps._FREE_SHUFFLES)) == (
        ["true", "true"],
        original_value,
    )


def test_bucketed_table_leaves_no_catalog_entry_and_is_cleaned_up(spark):
    tables_before = spark.catalog.listTables()
    with discarding_steps(spark):
        df = steps.materialize_bucketed(spark.range(3), "id", 1)
        folder = Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        assert spark.catalog.listTables() == tables_before
        assert values(df, "id") == [0, 1, 2]
        assert folder.exists()
    assert not folder.exists()
