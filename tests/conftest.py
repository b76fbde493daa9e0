"""Shared fixtures for the Spark session, the supplied datasets and small test shop datasets."""

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import settings, write_shop
from tillworks.operators.timeline import MIN_HOT_KEY_ROWS_CONF
from tillworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillworks-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. This one has a DST change during the logs.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the supplied tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes a source directory from row lists. Omitted tables are empty."""
    return lambda **tables: write_shop(Path(tempfile.mkdtemp(dir=tmp_path)), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def sliced(spark) -> Iterator[None]:
    """Disable the minimum row count so hot keys are detected by their share of rows alone."""
    with settings(spark, {MIN_HOT_KEY_ROWS_CONF: "1"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def sliced_or_not(request) -> None:
    """Run a test twice: without and with hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def finished_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Return a function that runs the cases of a parametrised test concurrently.

    A Spark job on small tables uses only one core, so the first case runs the check for all
    selected cases in a thread pool. Each case then reports its own cached result.
    """

    def run_case(check: Callable[..., None], *params) -> None:
        if request.function not in finished_cases:
            items = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            cases = (tuple(item.callspec.params.values()) for item in items)
            with ThreadPoolExecutor(6) as pool:
                futures = {case: pool.submit(check, *case) for case in cases}
            finished_cases[request.function] = futures
        finished_cases[request.function][params].result()

    return run_case
