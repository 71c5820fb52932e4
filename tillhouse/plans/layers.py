"""Medallion layers as lazy views over extracts, for analysing source data without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopFolder
from tillhouse.plans.dimensions import DIMENSION_BUILDERS
from tillhouse.plans.silver import SILVER_TRANSFORMS, build_silver_table
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.run_log import RUN_LOG
from tillhouse.storage.warehouse import TableProvider, Warehouse


class DerivedLayers:
    """Provides the tables an initial load of the extracts would produce, without surrogate keys."""

    def __init__(self, extracts: Extracts):
        self._extracts = extracts
        self._plans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Return a lazy DataFrame for a Bronze table, a Silver table, a dimension or the run log."""
        if name not in self._plans:
            self._plans[name] = self._derive(name)
        return self._plans[name]

    def _derive(self, name: str) -> DataFrame:
        if name in DIMENSION_BUILDERS:
            return DIMENSION_BUILDERS[name](self)
        if name in SILVER_TRANSFORMS:
            return build_silver_table(self, name)
        if name == RUN_LOG:
            return self._extracts.run_log()
        return self._extracts.lines(name.removeprefix("bronze_"))


def open_tables(spark: SparkSession, path: str) -> TableProvider:
    """Open `path` as derived layers if it contains extracts, otherwise as an existing warehouse."""
    if HadoopFolder(spark, path).matching("{raw_*,run_log}.parquet"):
        return DerivedLayers(Extracts(spark, path))
    return Warehouse.existing(spark, path)
