"""Shared pytest fixtures for the Spark session and sample data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from matchloom.session import build_session
from matchloom.storage.lake import Lake
from tests.support import get_test_data_dir, make_landing_zone, table

ALIASES = [
    {"alias_name": "ash united", "canonical_name": "ash"},
    {"alias_name": "fc birch", "canonical_name": "birch"},
    {"alias_name": "old ash", "canonical_name": "ash united"},
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_feeds() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_feeds() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def aliases(spark: SparkSession) -> DataFrame:
    return table(spark, "team_aliases", ALIASES)


@pytest.fixture
def feeds_with(spark: SparkSession, tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given feed rows and `ALIASES` to a landing zone and returns its path."""
    return lambda **feeds: make_landing_zone(
        spark, tmp_path / "feeds", team_aliases=ALIASES, **feeds
    ).folder
