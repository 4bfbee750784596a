"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from dialtally.session import build_session
from tests import odd_tables

TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Provide a function that returns ``action(name)`` for a test parametrized by ``name``.

    The first case runs the action concurrently for all selected names. Small queries mostly wait
    for Spark's planner, so this is several times faster, and each case still fails independently.
    """
    test_func = request.function

    def get_result(action):
        if test_func not in outcomes:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                outcomes[test_func] = {
                    name: pool.submit(action, name) for name in names
                }
        return outcomes[test_func][request.node.callspec.params["name"]].result()

    return get_result


@pytest.fixture
def cluster_like(spark):
    """Disable partition coalescing and auto-broadcast to plan small tables like large ones."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key in conf_overrides:
        spark.conf.unset(key)
