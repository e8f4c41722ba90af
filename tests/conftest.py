import os

import pytest

from tests.samples import generate_edge_case_tables, write_data_folder
from tripatlas.session import get_or_create_session
from tripatlas.sources.data_folder import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    session = get_or_create_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data(request, spark):
    """Parametrize a test over the realistic and edge-case datasets."""
    return DataFolder(spark, request.getfixturevalue(request.param))


@pytest.fixture(params=["tiny_dir", "small_dir"])
def city(request, spark):
    """Parametrize a test over realistic datasets at two scale factors."""
    return DataFolder(spark, request.getfixturevalue(request.param))


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
