"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import samples
from vitalake.operators.lookup import BROADCAST_LIMIT_SETTING
from vitalake.session import start_session
from vitalake.sources.catalogs import load_catalogs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "odd"])
def any_tables(request, data_dir, odd_tables):
    """Parametrize a test over the smallest sample dataset and the edge-case tables."""
    return str(data_dir / "sf0.001") if request.param == "supplied" else odd_tables


@pytest.fixture(scope="session")
def catalogs(spark, empty_tables):
    return load_catalogs(spark, empty_tables)


@pytest.fixture
def tables(tmp_path_factory):
    """Provide a factory that writes input tables and small catalogs and returns their directory."""
    return lambda **rows: samples.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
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
def as_if_large(configure):
    """Force the large-data code paths by disabling broadcasts and partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
