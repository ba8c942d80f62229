"""Shared test fixtures. TEST_DATA_DIR points to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from flightmart.runtime import CHECKPOINT_SETTING, build_session
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """A session with auto-broadcast and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a temporary source directory."""

    def _make_sources(**tables):
        return Sources(spark, write_tables(tmp_path_factory.mktemp("sources"), tables))

    return _make_sources
