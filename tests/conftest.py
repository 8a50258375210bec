"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_data_folder
from textwarden.session import build_session
from textwarden.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a zone far from UTC with daylight saving to expose any dependence on local time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and auto broadcast joins so small data runs like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize over the sample and edge-case data, the latter with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)
