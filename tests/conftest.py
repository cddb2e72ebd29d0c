"""Fixtures for a shared local SparkSession and for forcing the large-input code paths."""

import os
from contextlib import contextmanager

import pytest

from ballspark.limits import CONFIG_PREFIX
from ballspark.session import build_session

TINY_LIMITS = {
    "broadcast_rows": 8,
    "task_rows": 25,
    "solver_rows": 20,
    "tile_rows": 20,
    "max_tiles": 4,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT or a large young generation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("ballspark-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the standard tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_limits(spark, **limits):
    return configured(
        spark, {CONFIG_PREFIX + name: value for name, value in limits.items()}
    )


@pytest.fixture
def tiny_limits(spark):
    """Lower the limits so that a few hundred rows exceed the task and broadcast thresholds."""
    with override_limits(spark, **TINY_LIMITS):
        yield


@pytest.fixture(params=["within_limits", "beyond_limits"])
def either_route(request):
    """Run a test once with the default limits and once with ``tiny_limits``."""
    if request.param == "beyond_limits":
        request.getfixturevalue("tiny_limits")
