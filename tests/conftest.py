"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from clickgrove.session import build_session, session_settings
from clickgrove.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession shared by all tests.

    The session time zone is far from UTC to expose time zone dependencies. Shuffle compression is disabled so that a
    few thousand duplicate rows are enough to make a partition look skewed.
    """
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.shuffle.compress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the test tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, output_dir, Path(small_dir) / "forest_trees.parquet")
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans on small inputs: more shuffle partitions, no coalescing and no auto-broadcast."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
