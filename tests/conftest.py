"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os

import pytest
from hypothesis import settings as property_settings

from listwright import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import LARGE_TABLE_CONF, settings, write_tables

property_settings.register_profile(
    "spark", max_examples=5, deadline=None, database=None, derandomize=True
)
property_settings.load_profile("spark")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "messy"])
def folder(request) -> str:
    """Provide the sample dataset with default config, then the messy one with large-table config."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(params=["large", "messy", "empty"])
def any_size_folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")
