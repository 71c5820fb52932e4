"""A warehouse: one folder containing the tables of all layers and the run log."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import RUN_TABLES, TABLES
from tillhouse.files import HadoopFolder
from tillhouse.session import new_scratch_path
from tillhouse.storage.run_log import RUN_LOG, RunLog
from tillhouse.storage.table import Batch, Table, TableVersion


class NoWarehouseError(FileNotFoundError):
    """Raised when a folder does not contain a warehouse."""


class TableProvider(Protocol):
    """Interface for reading warehouse tables by name, whether stored or derived on demand."""

    def read(self, name: str) -> DataFrame:
        """Return the rows of the named table."""


class Warehouse:
    """The tables under one folder. Each table expects one writer at a time.

    If `batch` is set, every table records it on publish, so the table can be skipped when the
    batch is retried.
    """

    def __init__(self, spark: SparkSession, folder: str, batch: Batch | None = None):
        self.spark = spark
        self.folder = folder
        self.root = HadoopFolder(spark, folder)
        self.batch = batch
        self.run_log = RunLog(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open a warehouse that must have tables, so a mistyped path is not treated as empty."""
        warehouse = cls(spark, folder)
        if not warehouse.table_names():
            raise NoWarehouseError(f"There is no warehouse in {folder}")
        return warehouse

    def table(self, name: str) -> Table:
        """Return the catalog table with the given name."""
        return Table(self.spark, self.root, TABLES[name], self.batch)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or the run log; empty if it was never loaded."""
        return self.run_log.read() if name == RUN_LOG else self.table(name).read()

    def table_names(self) -> list[str]:
        """Return the names of the tables that have been created."""
        version_folders = self.root.matching("*/versions")
        return [name for name in TABLES if f"{name}/versions" in version_folders]

    def create_tables(self) -> None:
        """Create any missing tables of the three layers, empty and with their declared schemas."""
        for spec in RUN_TABLES:
            table = Table(self.spark, self.root, spec)
            if table.version().number == 0:
                table.publish(TableVersion())

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register current table snapshots as temporary SQL views; defaults to all tables."""
        for name in (*self.table_names(), RUN_LOG) if names is None else names:
            rows = (
                self.read(name)
                if name == RUN_LOG
                else self.table(name).read(extras=True)
            )
            rows.createOrReplaceTempView(name)
