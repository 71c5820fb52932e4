"""Shared fixtures: the Spark session, extract directories, and warehouses."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.samples import make_adversarial_sources, make_valid_sources, write_extracts
from tillhouse.plans.bronze import ingest_all
from tillhouse.plans.fact import load_gold
from tillhouse.plans.layers import DerivedLayers
from tillhouse.plans.silver import clean_all
from tillhouse.session import build_session
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On inputs this small, the overhead of the optimising JIT compiler, large memory pages,
            # per-stream class caches and verbose query plans exceeds the actual processing time.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("hostile"), make_adversarial_sources(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_folder) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest_all(warehouse, Extracts(spark, sample_folder))
    clean_all(warehouse)
    load_gold(warehouse)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def layers(spark, tmp_path):
    """Return a factory for Bronze and Silver layers over valid sources, with optional overrides."""

    def build_layers(**overrides) -> DerivedLayers:
        folder = write_extracts(
            tmp_path / uuid.uuid4().hex, make_valid_sources(**overrides)
        )
        return DerivedLayers(Extracts(spark, folder))

    return build_layers
