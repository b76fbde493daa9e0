"""Tests that every job expressible in SQL matches its reference query."""

from functools import partial

import pytest

from tests.crowded_shop import generate_shop_tables
from tests.support import REFERENCE_SQL, assert_matches_sql, write_shop
from tillworks.jobs import JOBS


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("crowded"), **generate_shop_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


def compare(spark, source: str, name: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, source), source, REFERENCE_SQL[name], min_rows=1
    )


def compare_empty(spark, source: str, name: str) -> None:
    result_df = JOBS[name](spark, source)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, source, REFERENCE_SQL[name])
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_sample_data(spark, data_dir, side_by_side, name):
    side_by_side(partial(compare, spark, str(data_dir / "sf0.01")), name)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_with_key_collisions_and_hot_key_slicing(
    spark, crowded, sliced, side_by_side, name
):
    side_by_side(partial(compare, spark, crowded), name)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, side_by_side, name):
    side_by_side(partial(compare_empty, spark, empty), name)
