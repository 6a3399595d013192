"""Fixtures: a shared Spark session, sample tables, and a small market dataset with edge cases."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from chartrhyme.operators import running
from chartrhyme.operators.series import BLOCK_SIZE_SETTING
from chartrhyme.operators.skew import BROADCAST_SETTING
from chartrhyme.session import session_builder
from tests.market import write_market
from tests.support import NO_COALESCE_CONF, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("chartrhyme-tests")
        .master("local[3]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        # The market fixture spans this time zone's DST gap, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_market(tmp_path_factory.mktemp("market"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: series span partitions and blocks; probes are not broadcast."""
    with settings(
        spark, {BLOCK_SIZE_SETTING: 47, BROADCAST_SETTING: 0, **NO_COALESCE_CONF}
    ):
        yield


@pytest.fixture
def thin_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Split running aggregates every few rows, so even keys with few rows span several slices."""
    monkeypatch.setattr(running, "_SLICES_PER_TASK", 30)
    monkeypatch.setattr(running, "_SAMPLED_PER_SLICE", 2)
