"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowgate.operators.skew import MIN_SLICE_SETTING
from rowgate.plans.storage import Storage
from rowgate.session import build_session, default_settings
from rowgate.workspace import BROADCAST_LIMIT_SETTING
from tests.made_up import generate_edge_case_tables, write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session with task retries, in a time zone with a DST transition in March."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("rowgate-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample tables, with a few thousand rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small synthetic tables with ties, boundary values, duplicates, cycles and malformed JSON."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def storage(spark, tmp_path) -> Storage:
    """An empty storage root."""
    return Storage(spark, str(tmp_path))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable broadcasts and split hot keys."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        MIN_SLICE_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield
