"""Detect orders with inconsistent timestamps or status. Silver cleaning does not reject them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillhouse.operators.flags import flag_rows
from tillhouse.plans.layers import open_tables

# Maps each violation type to a SQL predicate on Silver orders.
TIMELINE_VIOLATIONS = {
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "shipped_before_purchase": "order_delivered_carrier_date < order_purchase_timestamp",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_before_shipped": "order_delivered_customer_date < order_delivered_carrier_date",
    "due_before_purchase": "date(order_estimated_delivery_date) < date(order_purchase_timestamp)",
    "delivery_undated": "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
    "status_behind_delivery": """
        order_status IN ('created', 'processing', 'shipped')
        AND order_delivered_customer_date IS NOT NULL""",
}


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count the violating rows per order and violation type (`kind`)."""
    checks = {kind: expr(condition) for kind, condition in TIMELINE_VIOLATIONS.items()}
    return (
        flag_rows(orders, checks)
        .groupBy("order_id", "kind")
        .agg(count("*").alias("line_count"))
    )


def order_timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders with invalid timelines, which distort delivery metrics unless corrected."""
    return find_timeline_violations(open_tables(spark, folder).read("silver_orders"))
