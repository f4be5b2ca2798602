"""Shared test fixtures. Set TEST_DATA_DIR to the folder containing the sample tables."""

import os
from pathlib import Path

import pytest

from ordermill.session import build_session, session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.local_session import SMALL_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A fractional-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            **SMALL_DATA_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def large_data_plans(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
