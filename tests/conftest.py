"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from dosetally.session import build_local_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # A time zone with DST exposes any job whose arrival times depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Rome",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to the directories of the shared, edge-case and empty tables."""
    return {
        "sf0.001": data_dir("sf0.001"),
        "sf0.01": data_dir("sf0.01"),
        "sf0.1": data_dir("sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
