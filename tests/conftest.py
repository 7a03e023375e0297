"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from tarry.session import build_session
from tarry.sources.inputs import scan_table
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The test data spans a DST transition in this time zone. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail on a missing join condition instead of computing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Limit UI history, or thousands of small queries would exhaust the default heap.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "10",
        "spark.ui.retainedStages": "10",
    }
    session = build_session("tarry-tests", "local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with a realistic data distribution."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables with ties, nulls, duplicates and malformed messages."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows as input tables in a new directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def table(
    spark: SparkSession, tables: Callable[..., str]
) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from rows using the named table's schema."""
    return lambda name, rows: scan_table(spark, tables(**{name: rows}), name)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
