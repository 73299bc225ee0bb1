"""Shared fixtures: the Spark session, sample data directories and empty warehouses."""

import os
import uuid

import pytest

from railstar.plans.warehouse import Warehouse
from railstar.session import build_session, get_local_mode_settings
from railstar.sources.landing import LandingZone
from tests.samples import generate_edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **get_local_mode_settings(os.cpu_count()),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("railstar-tests", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_exports(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))
