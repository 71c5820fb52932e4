"""Forecast monthly revenue per product category using a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillhouse.functions.times import month_index, month_start_from_key
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.session import materialize


def forecast_revenue(items: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Fit a least-squares trend to each category's monthly revenue and extrapolate it.

    The fit covers the fact table's full month range, with months without sales counted as 0.
    Those months never need to be generated: they add nothing to the two sums the fit uses, and
    the sum of squared deviations of n consecutive months is (n^3 - n) / 12.
    """
    category_totals = materialize(
        items.withColumn("month_start", month_start_from_key("order_date_key"))
        .withColumn("month", month_index("month_start"))
        .groupBy("category_english")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(col("revenue") * col("month")).alias("moment"),
            F.min("month").alias("first_sale"),
            F.max("month").alias("last_sale"),
        )
    )
    month_bounds = {
        "first_month": category_totals.agg(F.min("first_sale")).scalar(),
        "last_month": category_totals.agg(F.max("last_sale")).scalar(),
    }
    # Subtract the nearly equal covariation terms as exact decimals to avoid losing precision.
    trends = category_totals.withColumns(month_bounds).selectExpr(
        "*",
        "double(last_month - first_month + 1) AS n",
        "double(moment + moment - revenue * (first_month + last_month)) / 2 AS covariation",
        "IF(n = 1, 0D, covariation / ((n * n * n - n) / 12)) AS monthly_trend",
    )
    month_offset = explode(sequence(lit(1), lit(months_ahead)))
    return trends.withColumn("ahead", month_offset).selectExpr(
        "category_english",
        "add_months(make_date(last_month DIV 12, last_month % 12 + 1, 1), ahead) AS month_start",
        "monthly_trend",
        "revenue / n + monthly_trend * ((n - 1) / 2 + ahead) AS forecast_revenue",
    )


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly trend and revenue forecast for the next three months."""
    return forecast_revenue(read_sales(open_tables(spark, folder), "category_english"))
