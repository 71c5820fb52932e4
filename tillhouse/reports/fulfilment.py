"""Fulfilment reports: order funnel, stage durations and late shipments by seller.

These reports read Silver because the fact table does not store the required timestamps.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillhouse.functions.times import month_start_from_timestamp, seconds_between
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.layers import open_tables

# Order milestones in chronological order, mapped to their Silver timestamp columns.
MILESTONES = {
    "placed": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def compute_order_milestones(orders: DataFrame) -> DataFrame:
    """Return one row per order with each milestone's earliest timestamp and a `was_late` flag."""
    return orders.groupBy("order_id").agg(
        *(F.min(column).alias(milestone) for milestone, column in MILESTONES.items()),
        (F.max("delivery_delay_days") > 0).alias("was_late"),
    )


def compute_monthly_funnel(orders: DataFrame) -> DataFrame:
    """Compute order counts per milestone and mean hours per stage, by purchase month.

    Negative durations are data errors and are excluded from the mean.
    """
    mean_hours = (
        avg(_hours_between(start, end, col(end) >= col(start))).alias(f"hours_to_{end}")
        for start, end in pairwise(MILESTONES)
    )
    return (
        compute_order_milestones(orders)
        .filter("placed IS NOT NULL")
        .groupBy(month_start_from_timestamp("placed").alias("month_start"))
        .agg(*(count(name).alias(f"{name}_orders") for name in MILESTONES), *mean_hours)
    )


def summarize_handover_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize overdue carrier handovers and late deliveries per seller.

    A shipment is one seller's items in an order, due by the latest of their deadlines. Shipments
    with no deadline or no handover timestamp are excluded.
    """
    shipments = (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
        .filter("deadline IS NOT NULL")
    )
    is_overdue = col("shipped") > col("deadline")
    return (
        lookup_join(
            shipments,
            compute_order_milestones(orders).filter("shipped IS NOT NULL"),
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(is_overdue).alias("overdue_shipments"),
            avg(_hours_between("deadline", "shipped", is_overdue)).alias(
                "mean_hours_overdue"
            ),
            count_if("was_late").alias("late_deliveries"),
            count_if(is_overdue & col("was_late")).alias("late_after_overdue"),
        )
    )


def order_fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly purchase-to-delivery funnel, with order counts and stage durations."""
    return compute_monthly_funnel(open_tables(spark, folder).read("silver_orders"))


def seller_handover_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed shipping deadlines per seller, to distinguish seller from carrier delays."""
    tables = open_tables(spark, folder)
    return summarize_handover_delays(
        tables.read("silver_order_items"), tables.read("silver_orders")
    )


def _hours_between(start: str, end: str, condition: Column) -> Column:
    return when(condition, seconds_between(start, end).cast("double") / 3600)
