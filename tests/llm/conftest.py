"""Use few shuffle partitions, since each task of these operators starts a Python worker."""

from __future__ import annotations

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
