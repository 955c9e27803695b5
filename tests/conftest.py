"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from openslip.session import start_session
from openslip.sinks.namespace import Namespace
from tests.support import made_up
from tests.support.compare import STRESS_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session with task retries and a DST time zone. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in reversed(original_settings.items()):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def strained(configure) -> None:
    """Force small tables through the code paths used for large, skewed tables."""
    configure(STRESS_SETTINGS)


@pytest.fixture
def namespace(spark) -> Namespace:
    return Namespace.fresh(spark, "test")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of small edge-case tables: nulls, duplicates, hot keys, boundary times and corrupt files."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
