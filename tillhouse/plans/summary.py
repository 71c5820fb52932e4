"""Daily sales per seller, stored as an aggregate table so dashboards avoid scanning the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from tillhouse.catalog import DAILY_SELLER_SALES, FACT
from tillhouse.operators.merge import find_changed_groups
from tillhouse.plans.star import with_revenue
from tillhouse.reports.measures import order_totals, aggregate_per_order
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.table import Table, TableVersion
from tillhouse.storage.upsert import restate
from tillhouse.storage.warehouse import Warehouse


def aggregate_daily_seller_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate totals and late orders by day and seller. Multi-seller orders count for each seller."""
    return (
        aggregate_per_order(with_revenue(fact_df), *DAILY_SELLER_SALES.key)
        .groupBy(*DAILY_SELLER_SALES.key)
        .agg(*order_totals(), count_if(col("delay_days") > 0).alias("late_orders"))
    )


def refresh_seller_sales(warehouse: Warehouse) -> LoadAttempt:
    """Recompute only the days whose fact rows have changed since the last refresh.

    Change detection reads only added and removed files. If any removed files have expired, all days
    in the affected year partitions are recomputed.
    """
    fact = warehouse.table(FACT.name)
    summary = warehouse.table(DAILY_SELLER_SALES.name)
    with warehouse.run_log.attempt(summary.spec.name) as attempt:
        fact_version = fact.version()
        base = summary.version()
        is_changed_day = _build_changed_days_filter(
            fact, fact.version(base.source_version), fact_version
        )
        attempt.rows_loaded = restate(
            warehouse,
            summary.spec.name,
            aggregate_daily_seller_totals(
                fact.read_files(fact_version.files).filter(is_changed_day)
            ),
            stored=summary.read_files(base.files).filter(is_changed_day),
            source_version=fact_version.number,
        ).offered
    return attempt


def _build_changed_days_filter(
    fact: Table, old_version: TableVersion, new_version: TableVersion
) -> Column:
    """Return a predicate for the days that differ between two versions of the fact table."""
    removed_files = sorted(set(old_version.files) - set(new_version.files))
    added_files = sorted(set(new_version.files) - set(old_version.files))
    partition_filter = col("order_year").isin(
        fact.partitions([*removed_files, *added_files])
    )
    if not (old_version.files and fact.retains(removed_files)):
        return partition_filter
    # Rows copied unchanged into a new file appear on both sides of the diff.
    old_df, new_df = (
        fact.read_files(files).select(*FACT.columns)
        for files in (removed_files, added_files)
    )
    # Safe to collect: the number of days is bounded by the calendar.
    changed_days = [
        day
        for (day,) in find_changed_groups(
            old_df, new_df, col("order_date_key")
        ).collect()
    ]
    return partition_filter & col("order_date_key").isin(changed_days)
