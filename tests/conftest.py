"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os

import pytest

from stoplag.session import build_session
from tests.awkward import EdgeCaseTables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        # Use an unusual session time zone to verify that no result depends on it.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
