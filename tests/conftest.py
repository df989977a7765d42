"""Shared pytest fixtures."""

import os

import pytest

from storelens.session import CHECKPOINT_DIR, build_session
from tests.landing import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and a DST transition within the test data expose any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory containing all sample input tables for 40 stores."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def new_landing(spark, tmp_path_factory):
    """Return a factory for empty landing zones, for use in fixtures shared across tests."""
    return lambda: LandingZone(tmp_path_factory.mktemp("landed"))


@pytest.fixture
def landing(new_landing):
    return new_landing()


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
