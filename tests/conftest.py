"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from redeemcast.session import build_session
from tests.awkward_tables import LARGE_DATA_CONF, make_edge_case_tables, write_tables

# Keep max_examples low: each example covers a whole list of rows and triggers Spark jobs.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Cap the young generation: tiny datasets run faster when the JVM reuses memory.
            "spark.driver.extraJavaOptions": "-Xmn400m",
            # Just under the heap region size, so the object header does not waste a second region.
            "spark.buffer.pageSize": "2047k",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone. Some test times fall in this zone's DST gap.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-data code paths: split hot keys and disable automatic broadcast joins."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_scale(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def fixed_partitions(spark) -> Iterator[None]:
    """Disable AQE so small shuffle partitions are not coalesced and their sizes can be checked."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Set the given Spark config options, and unset them on exit."""
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)
