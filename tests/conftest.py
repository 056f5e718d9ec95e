"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests.awkward import write_edge_case_datasets, write_empty_datasets
from tripline.plans.lake import Lake
from tripline.session import start_session
from tripline.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session in a time zone with DST to expose time-zone-dependent behaviour."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.mktemp("default-warehouse")
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def lake(warehouse):
    return Lake(warehouse)
