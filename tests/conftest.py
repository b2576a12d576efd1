"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.session import start_session
from tests.samples import SMALL_BUSINESS, make_edge_case_rows
from tests.support import setting, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use different session and JVM time zones to expose any dependence on either.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Kolkata",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, with edge-case rows added to each."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_rows(),
        on_top_of=data_dir / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("small"), SMALL_BUSINESS)


@pytest.fixture
def business_with(tmp_path_factory):
    """Return a factory that writes the `SMALL_BUSINESS` inputs with tables added or overridden."""

    def write(**overrides) -> str:
        return write_inputs(
            tmp_path_factory.mktemp("in"), {**SMALL_BUSINESS, **overrides}
        )

    return write


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
