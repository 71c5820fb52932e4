"""Reports on incremental load watermarks and the records a purchase-time watermark misses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from tillhouse.functions.text import markers_to_null
from tillhouse.functions.times import (
    readable_time,
    seconds_between,
    timestamp_ntz_literal,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.watermark import past_watermark
from tillhouse.plans.bronze import WATERMARK_COLUMN
from tillhouse.plans.layers import open_tables
from tillhouse.plans.silver import clean_orders
from tillhouse.sources.extracts import EARLIER_EXPORTS, Extracts
from tillhouse.storage.run_log import RUN_LOG


def get_latest_successes(run_log: DataFrame) -> DataFrame:
    """Return each table's latest successful run and its watermark.

    Runs are ordered by finish time, and a null finish time counts as the latest.
    """
    latest_success_sql = """
        max_by((id, run_finished_at, watermark_value),
               (isnull(run_finished_at), run_finished_at, id))
        FILTER (WHERE status = 'success')"""
    return (
        run_log.groupBy("table_name")
        .agg(expr(latest_success_sql).alias("last"))
        .selectExpr(
            "table_name",
            "last.id AS run_id",
            "last.run_finished_at",
            "last.watermark_value",
            "last.watermark_value IS NULL AS full_load",
        )
    )


def get_logged_watermark(run_log: DataFrame, table_name: str) -> datetime | None:
    """Return the watermark of the table's latest successful run, if any."""
    latest_run = get_latest_successes(
        run_log.filter(col("table_name") == table_name)
    ).first()
    return latest_run.watermark_value if latest_run else None


def find_skipped_orders(orders: DataFrame, loaded_exports: Sequence[int]) -> DataFrame:
    """Return the lines of a growing order file that incremental loads never ingest.

    Assumes one load after each of `loaded_exports` (ascending), then one of the complete file.
    Watermarks only advance, so a line skipped by its first load is skipped permanently.
    """
    lines = orders.select(
        "order_id", "export_no", readable_time(WATERMARK_COLUMN).alias("purchased_at")
    )
    export_no = col("export_no")
    watermarks = lines.agg(
        *(
            F.max(when(export_no <= cutoff, col("purchased_at")))
            for cutoff in loaded_exports
        )
    ).first()
    active_watermark = timestamp_ntz_literal(None)
    for cutoff, watermark in zip(loaded_exports, watermarks, strict=True):
        active_watermark = when(
            export_no > cutoff, timestamp_ntz_literal(watermark)
        ).otherwise(active_watermark)
    lines = lines.withColumn("watermark", active_watermark)

    is_ingested = expr("watermark IS NULL OR (purchased_at > watermark) IS TRUE")
    bronze_ids = (
        lines.filter(is_ingested).selectExpr("order_id", "true AS in_bronze").distinct()
    )
    return lookup_join(
        lines.filter(~is_ingested), bronze_ids, "order_id", "left"
    ).select(
        *lines.columns,
        expr("IF(purchased_at IS NULL, 'unreadable_time', 'late') AS reason"),
        seconds_between("purchased_at", "watermark")
        .cast("bigint")
        .alias("seconds_behind"),
        isnotnull("in_bronze").alias("order_in_bronze"),
    )


def find_missed_updates(loaded_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return orders whose status or delay changed but that have no line past the watermark."""
    watermark = loaded_df.agg(F.max(readable_time(WATERMARK_COLUMN))).scalar()
    order_state = F.max(struct("order_status", "delivery_delay_days"))
    old_df = clean_orders(loaded_df).groupBy("order_id").agg(order_state.alias("old"))
    new_df = (
        clean_orders(revised_df)
        .groupBy("order_id")
        .agg(order_state.alias("new"), F.max(WATERMARK_COLUMN).alias("purchased_at"))
    )
    return (
        old_df.join(new_df, "order_id")
        .filter("NOT old <=> new")
        .filter(coalesce("purchased_at", watermark) <= watermark)
        .selectExpr(
            "order_id",
            "old.order_status AS old_status",
            "new.order_status AS new_status",
            "old.delivery_delay_days AS old_delay_days",
            "new.delivery_delay_days AS new_delay_days",
        )
    )


def watermark_last_success(spark: SparkSession, folder: str) -> DataFrame:
    """Report the watermark that each table in the run log will resume loading from."""
    return get_latest_successes(open_tables(spark, folder).read(RUN_LOG))


def orders_past_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted order lines to append when resuming from the extracted run log."""
    extracts = Extracts(spark, folder)
    watermark = get_logged_watermark(extracts.run_log(), "bronze_orders")
    pending = past_watermark(extracts.cells("orders"), WATERMARK_COLUMN, watermark)
    return markers_to_null(pending).withColumn(
        "watermark_used", timestamp_ntz_literal(watermark)
    )


def watermark_lost_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report the order lines skipped when loading export 1, export 2 and then all extracts."""
    return find_skipped_orders(Extracts(spark, folder).lines("orders"), EARLIER_EXPORTS)


def missed_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Report updates to existing orders that a purchase-time watermark will never pick up."""
    extracts = Extracts(spark, folder)
    return find_missed_updates(
        extracts.lines("orders"), extracts.revised_lines("orders")
    )
