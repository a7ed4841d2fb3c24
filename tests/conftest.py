"""Shared pytest fixtures for the Spark session and raw tables."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dialmart import build_session
from dialmart.plans.warehouse.activations import sales_activations
from tests.messy import MessyTableGenerator
from tests.support import Sandbox, write_sources

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a `side_by_side` test concurrently when pytest reaches the first one.

    Small jobs spend most of their time waiting for Spark's scheduler.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(4) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[OUTCOME_KEY] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local SparkSession. Its time zone has a half-hour offset and DST, neither of which should affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Realistic raw tables with about 18,000 sales."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample, tmp_path_factory) -> str:
    """A warehouse preloaded with the sample's activations, as it would be before the reports run."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    sales_activations(spark, sample, warehouse_dir=warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """A dataset ten times the size of `sample`, large enough for model evaluation."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    """Small raw tables with many nulls, duplicates, ties and malformed values."""
    return MessyTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def messy(messy_rows, tmp_path_factory) -> str:
    """The source directory containing `messy_rows`."""
    return write_sources(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A source directory of empty raw tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sandbox(spark, tmp_path) -> Sandbox:
    """Empty raw tables and an empty warehouse for a single test to populate."""
    return Sandbox(spark, tmp_path)
