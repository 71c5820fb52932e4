"""Payment reports: monthly payment type mix and allocation of payments to order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.catalog import FACT, TOTAL
from tillhouse.functions.numbers import total
from tillhouse.functions.times import month_start_from_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_preceding_sums
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.reports.measures import aggregate_per_order
from tillhouse.session import materialize


def compute_payment_mix(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate orders and amount paid by month and dominant payment type (null if unpaid)."""
    # Payment types are free text (unbounded cardinality), so monthly totals use a join, not a window.
    payment_mix = materialize(
        aggregate_per_order(
            items, month_start_from_key("order_date_key").alias("month_start")
        )
        .join(payments.select("order_id", "payment_type"), "order_id", "left")
        .groupBy("month_start", "payment_type")
        .agg(count("*").alias("order_count"), total("paid").alias("paid"))
    )
    monthly_totals = payment_mix.groupBy("month_start").agg(
        F.sum("order_count").alias("month_orders")
    )
    return lookup_join(payment_mix, monthly_totals, "month_start").selectExpr(
        *payment_mix.columns, "order_count / month_orders AS order_share"
    )


def allocate_payments(items: DataFrame) -> DataFrame:
    """Add `allocated`: each item's share of its order's payment, prorated by revenue.

    Negative revenue has zero weight. If an order's total weight is zero, items are weighted equally.
    Each item gets the difference between consecutive cumulative shares truncated to whole cents, so
    allocations sum exactly to the payment and each has a rounding error of less than one cent.
    """
    weighted = materialize(
        items.selectExpr(
            "*", "bigint(greatest(revenue, 0) * 100) AS weight", "1 AS item"
        )
    )

    def cumulative_cents_sql(weight_sql: str, count_sql: str) -> str:
        numerator = f"paid_cents * IF(weight_overall = 0, {count_sql}, {weight_sql})"
        return f"({numerator} DIV IF(weight_overall = 0, item_overall, weight_overall))"

    previous_total = cumulative_cents_sql("weight_before", "item_before")
    running_total = cumulative_cents_sql("weight_before + weight", "item_before + item")
    return (
        with_preceding_sums(
            weighted, ["order_id"], ["order_item_id"], ["weight", "item"]
        )
        .withColumn("paid_cents", expr("CAST(payment_value * 100 AS decimal(18,0))"))
        .selectExpr(
            *items.columns,
            f"CAST(({running_total} - {previous_total}) * 0.01 AS {TOTAL}) AS allocated",
        )
    )


def item_payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each item's allocated payment, which is additive across products and sellers."""
    items = read_sales(open_tables(spark, folder), "product_id", "seller_id").select(
        *FACT.key,
        "product_id",
        "seller_id",
        "order_date_key",
        "revenue",
        "payment_value",
    )
    return allocate_payments(items).withColumnRenamed("payment_value", "order_paid")


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly order counts and amount paid by dominant payment type."""
    tables = open_tables(spark, folder)
    return compute_payment_mix(read_sales(tables), tables.read("silver_payments"))
