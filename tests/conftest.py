"""Fixtures shared by all tests."""

import uuid

import pytest

from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.tables import RetailTables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import get_test_data_dir, create_local_session, write_source_tables
from tests.worked_example import make_example_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def realistic(spark):
    return RetailTables(spark, get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return RetailTables(
        spark,
        write_source_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    return RetailTables(
        spark,
        write_source_tables(tmp_path_factory.mktemp("example"), make_example_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return RetailTables(
        spark, write_source_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.fixture(params=["realistic", "awkward", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing área"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
