"""Spark configuration for the corpus operator tests."""

import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
