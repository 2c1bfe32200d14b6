import os
import uuid
from pathlib import Path

import pytest

from smeltery.session import get_session
from smeltery.storage import Database
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            # Retry each failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # A half-hour UTC offset with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A directory of realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """A directory of small edge-case datasets with nulls, ties, duplicates and extreme values."""
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A directory of empty datasets."""
    return write_tables(
        dict.fromkeys(generate_edge_case_tables(), []), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))
