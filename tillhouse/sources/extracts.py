"""Readers for Parquet extracts: raw copies of the source files and later revisions to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog import (
    CSV_RECORD_COLUMNS,
    RUN_LOG_COLUMNS,
    SOURCES,
    TEXT,
    Columns,
    to_ddl,
)
from tillhouse.functions.numbers import whole_number
from tillhouse.functions.text import markers_to_null
from tillhouse.operators.joins import union_all
from tillhouse.operators.sieve import anti_join_keys
from tillhouse.sources.csv_records import parse_records

# Export numbers used as cutoffs to replay incremental loads before reading the full extracts.
EARLIER_EXPORTS = (1, 2)


@dataclass(frozen=True)
class Extracts:
    """A folder containing `raw_<source>.parquet` for each source.

    If `last_export` is set, incremental sources are read as of that export.
    """

    spark: SparkSession
    folder: str
    last_export: int | None = None

    def cells(self, source: str) -> DataFrame:
        """Read the source's raw rows exactly as extracted."""
        raw_df = self._read(f"raw_{source}", SOURCES[source])
        if self.last_export is not None and "export_no" in SOURCES[source]:
            return raw_df.filter(col("export_no") <= self.last_export)
        return raw_df

    def lines(self, source: str) -> DataFrame:
        """Read the source's rows, converting missing-value markers to null."""
        return markers_to_null(self.cells(source))

    def revised_lines(self, source: str) -> DataFrame:
        """Read the new and re-extracted rows for orders, customers or products."""
        return markers_to_null(self._read(f"revised_{source}", SOURCES[source]))

    def revised_items(self) -> DataFrame:
        """Read all current items of re-extracted orders. A non-integer `order_item_id` is null."""
        raw_df = self._read(
            "revised_order_items", {**SOURCES["order_items"], "order_item_id": TEXT}
        )
        return markers_to_null(raw_df).withColumn(
            "order_item_id", whole_number("order_item_id")
        )

    def redated_orders(self) -> DataFrame:
        """Read corrections to orders booked in the wrong period, delivered after the revisions."""
        return markers_to_null(self._read("redated_orders", SOURCES["orders"]))

    def seller_records(self) -> DataFrame:
        """Read the next full snapshot of the seller file, one unparsed record per row."""
        return self._read("revised_sellers_csv", CSV_RECORD_COLUMNS)

    def run_log(self) -> DataFrame:
        """Read the load history exported from an earlier installation."""
        return self._read("run_log", RUN_LOG_COLUMNS)

    def _read(self, name: str, schema: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )


class RevisedExtracts(Extracts):
    """The input to the next load after the revisions have arrived."""

    def lines(self, source: str) -> DataFrame:
        """Return the source rows to upsert.

        Dimensions need only their changed rows. The fact table is joined against all orders, so
        revised orders replace their earlier rows and all other orders are retained.
        """
        if source in ("customers", "products"):
            return self.revised_lines(source)
        if source == "sellers":
            records_df = parse_records(self.seller_records(), source)
            return records_df.filter("NOT malformed").select(*SOURCES[source])
        if source == "orders":
            return _drop_superseded_lines(
                super().lines(source), self.revised_lines(source)
            )
        return super().lines(source)


class CorrectedExtracts(Extracts):
    """The sources with all order and item corrections, using each order's latest extract."""

    def lines(self, source: str) -> DataFrame:
        """Return the source rows used to restate the fact table."""
        df = super().lines(source)
        if source == "orders":
            return _drop_superseded_lines(
                df, self.revised_lines(source), self.redated_orders()
            )
        return (
            _drop_superseded_lines(df, self.revised_items())
            if source == "order_items"
            else df
        )


def get_extract_snapshots(spark: SparkSession, folder: str) -> list[Extracts]:
    """Return a snapshot of the extracts as of each earlier export, followed by the current one."""
    return [
        Extracts(spark, folder, last_export) for last_export in (*EARLIER_EXPORTS, None)
    ]


def _drop_superseded_lines(base_df: DataFrame, *revision_dfs: DataFrame) -> DataFrame:
    """Union successive deliveries, dropping rows whose `order_id` appears in a later one."""
    if not revision_dfs:
        return base_df
    revised_ids_df = union_all(df.select("order_id") for df in revision_dfs).distinct()
    return _drop_superseded_lines(*revision_dfs).unionByName(
        anti_join_keys(base_df, revised_ids_df)
    )
