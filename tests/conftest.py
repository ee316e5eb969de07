"""Shared test fixtures."""

import os

import pytest

from tallyhouse.runtime import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.support.events import EVENT_LOG_SETTINGS
from tests.support.exports import write_export
from tests.support.settings import settings
from tests.support.unruly import write_fuzzed_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with daylight saving time, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        # Spark measures skew in bytes, and compressing a few thousand duplicate rows would hide it.
        "spark.shuffle.compress": "false",
        # The defaults for these three settings add significant per-query overhead on small tables.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Some tests inject stage failures more often than they would occur on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session(
        "tallyhouse-tests", "local[*]", **spark_conf, **EVENT_LOG_SETTINGS
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and partition coalescing to get the query plans used for large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    empty_warehouse.create()
    return empty_warehouse


@pytest.fixture(scope="session")
def samples():
    """The root directory of the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    """The directory of a realistic sample export."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large_dir(samples, request):
    """An export directory, parametrized over the samples large enough for model evaluation."""
    return os.path.join(samples, request.param)


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory):
    """The directory of a small fuzzed export made up mostly of edge cases."""
    return write_fuzzed_export(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """The directory of an export whose tables are all empty."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "unruly_dir", "empty_dir"])
def data_dir(request):
    """An export directory, parametrized over the sample, fuzzed and empty exports."""
    return request.getfixturevalue(request.param)
