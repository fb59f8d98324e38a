"""Fixtures for the shared Spark session, the sample data and small test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskframe-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with daylight saving exposes any step that treats local times as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def generated_data_dir(name):
    """Return the path of a data directory under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """About ten thousand generated payments, with their exports, label updates and models."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """The same tables as ``sample_dir``, with about a thousand payments."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A few hundred edge-case rows with ties, duplicates, missing data and boundary values."""
    return datasets.write_data_dir(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Saved models, but no payments, CSV lines, label updates or runs."""
    return datasets.write_data_dir(
        tmp_path_factory.mktemp("empty"), datasets.make_model_tables()
    )


@pytest.fixture
def data_dir(request):
    """Resolve a data directory fixture by name, for indirect parametrization."""
    return request.getfixturevalue(request.param)
