"""Shared fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_data_dir
from vanewatch.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    SESSION_SETTINGS,
    default_settings,
)
from vanewatch.sources.messages import MessageFolder

LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.shuffle.partitions", "8")
        # On a local filesystem, the default checkpoint file manager spawns a process for each rename.
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", LOCAL_CHECKPOINT_MANAGER
        )
        # A time zone with DST and a 45-minute offset exposes any result that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds to force large-table plans on small inputs: disable broadcasts and split groups."""
    with default_settings(spark, {BROADCAST_BYTES.key: "0", GROUP_ROWS.key: "7"}):
        yield


@pytest.fixture(params=["usual_limits", "tight_limits"])
def either_plan(request):
    """Run a test once with the default thresholds and once with `tight_limits`."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def place(tmp_path):
    """Return a function that maps a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def topic(tmp_path) -> MessageFolder:
    """Return a message source backed by an empty directory."""
    (tmp_path / "topic").mkdir()
    return MessageFolder(str(tmp_path / "topic"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which has realistic volume and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory of small edge-case tables with ties, nulls, boundary values and malformed JSON."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))
