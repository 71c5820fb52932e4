"""Revenue by month, day, category, customer location and order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lead,
    lit,
    year,
)

from tillhouse.catalog import TOTAL
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.times import date_from_key, month_index, month_start_from_key
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.reports.measures import order_totals, aggregate_per_order
from tillhouse.session import materialize
from tillhouse.sources.calendar import day_attributes


def compute_monthly_revenue(items: DataFrame) -> DataFrame:
    """Compute totals, year-to-date revenue and month-over-month growth for months with sales."""
    # Window input is bounded: one row per month, and the calendar has 372 months.
    ytd_window = Window.partitionBy(year("full_date")).orderBy("full_date")
    previous_month_window = Window.orderBy(month_index("full_date")).rangeBetween(
        -1, -1
    )
    previous_revenue = F.sum("revenue").over(previous_month_window)
    return (
        aggregate_per_order(
            items, month_start_from_key("order_date_key").alias("full_date")
        )
        .groupBy("full_date")
        .agg(*order_totals(), total("paid").alias("paid"))
        .select(
            *day_attributes("year", "month", "quarter", "month_name"),
            "item_count",
            "order_count",
            "revenue",
            "paid",
            F.sum("revenue").over(ytd_window).cast(TOTAL).alias("year_to_date"),
            safe_divide(col("revenue") - previous_revenue, previous_revenue).alias(
                "growth"
            ),
        )
    )


def compute_daily_revenue(items: DataFrame) -> DataFrame:
    """Compute daily totals and rolling 7-day revenue from first to last sale, zero-filling gaps."""
    # Window input is bounded: one row per day, and the calendar has 11,323 days.
    date_window = Window.orderBy("full_date")
    days_to_next_sale = datediff(lead("full_date").over(date_window), "full_date")
    return (
        aggregate_per_order(items, "order_date_key")
        .groupBy(date_from_key("order_date_key").alias("full_date"))
        .agg(*order_totals())
        .withColumn("span", coalesce(days_to_next_sale, lit(1)))
        .withColumn("days_after", expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "date_add(full_date, days_after) AS full_date",
            *(
                f"IF(days_after = 0, {measure}, 0) AS {measure}"
                for measure in ("item_count", "order_count", "revenue")
            ),
        )
        .select(
            "full_date",
            *day_attributes("day_of_week", "is_weekend"),
            "item_count",
            "order_count",
            "revenue",
            F.sum("revenue")
            .over(date_window.rowsBetween(-6, 0))
            .cast(TOTAL)
            .alias("revenue_7d"),
        )
    )


def compute_revenue_by_category(items: DataFrame) -> DataFrame:
    """Compute totals and share of overall revenue per product category."""
    category_totals = materialize(
        items.groupBy("category_english").agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
            total("revenue").alias("revenue"),
            total("freight_value").alias("freight"),
        )
    )
    total_revenue = category_totals.agg(F.sum("revenue")).scalar()
    return category_totals.withColumn(
        "revenue_share", safe_divide(col("revenue"), total_revenue)
    )


def compute_revenue_by_location(items: DataFrame) -> DataFrame:
    """Roll up totals by customer state and city. `level` distinguishes subtotals from null keys."""
    location_cols = [
        col("customer_state").alias("state"),
        col("customer_city").alias("city"),
    ]
    customer_totals = (
        aggregate_per_order(items, "customer_id", *location_cols)
        .groupBy("customer_id", "state", "city")
        .agg(*order_totals())
    )
    # Add a zero-sales placeholder row so the rollup returns a grand total even for empty input.
    padded = customer_totals.unionByName(
        items.sparkSession.sql("SELECT 0L AS item_count, 0L AS order_count"),
        allowMissingColumns=True,
    )
    return (
        padded.rollup("state", "city")
        .agg(
            expr("decode(grouping_id(), 0, 'city', 1, 'state', 'all') AS level"),
            F.sum("item_count").alias("item_count"),
            F.sum("order_count").alias("order_count"),
            count("customer_id").alias("customer_count"),
            total("revenue").alias("revenue"),
        )
        .filter("item_count > 0 OR level = 'all'")
        .select(
            "level",
            "state",
            "city",
            "item_count",
            "order_count",
            "customer_count",
            "revenue",
        )
    )


def compute_revenue_by_status(items: DataFrame) -> DataFrame:
    """Compute totals, payments and average order value per order status."""
    return (
        aggregate_per_order(items, "order_status")
        .groupBy("order_status")
        .agg(*order_totals(), total("paid").alias("paid"))
        .withColumn("mean_order_value", safe_divide(col("revenue"), col("order_count")))
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue, payments, year-to-date revenue and growth."""
    return compute_monthly_revenue(read_sales(open_tables(spark, folder)))


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report a gap-filled daily revenue series with a rolling 7-day total."""
    return compute_daily_revenue(read_sales(open_tables(spark, folder)))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue, freight and revenue share per product category."""
    return compute_revenue_by_category(
        read_sales(open_tables(spark, folder), "product_id", "category_english")
    )


def revenue_by_customer_place(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue by customer city, with state subtotals and a grand total."""
    tables = open_tables(spark, folder)
    return compute_revenue_by_location(
        read_sales(tables, "customer_id", "customer_state", "customer_city")
    )


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders, revenue and payments per order status."""
    return compute_revenue_by_status(read_sales(open_tables(spark, folder)))
