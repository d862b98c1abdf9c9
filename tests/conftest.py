"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from airtide.session import build_session
from airtide.sources.store import TableStore

# Neither UTC nor the stations' time zone, so code that depends on the session time zone fails.
SESSION_TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
