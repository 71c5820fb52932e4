"""Delivery reports: on-time performance per route, and time from purchase to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx

from tillhouse.functions.times import month_start_from_timestamp, seconds_between
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.reports.measures import aggregate_per_order

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def summarize_route_delays(items: DataFrame) -> DataFrame:
    """Aggregate delays by seller state and customer state, counting each order once per route."""
    route_cols = ("seller_state", "customer_state")
    # The exact median keeps one counter per distinct delay in days, not one entry per order.
    return (
        aggregate_per_order(
            items.filter("delivery_delay_days IS NOT NULL"), *route_cols
        )
        .groupBy(*route_cols)
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(delay_days > 0) AS late_orders"),
            expr("count_if(delay_days > 0) / count(*) AS late_share"),
            expr("avg(delay_days) AS mean_delay_days"),
            expr("median(delay_days) AS median_delay_days"),
            expr("max(delay_days) AS max_delay_days"),
        )
    )


def estimate_delivery_time_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery time, in seconds, per purchase month."""
    seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        orders.select(
            month_start_from_timestamp("order_purchase_timestamp").alias("month_start"),
            seconds.cast("bigint").alias("seconds"),
        )
        .groupBy("month_start")
        .agg(
            count("seconds").alias("delivery_count"),
            percentile_approx("seconds", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter("delivery_count > 0")
        .selectExpr(
            "month_start",
            "delivery_count",
            *(
                f"quantiles[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def delivery_delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery delays for each route from seller state to customer state."""
    return summarize_route_delays(
        read_sales(open_tables(spark, folder), "seller_state", "customer_state")
    )


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate median and tail purchase-to-delivery times per month."""
    return estimate_delivery_time_quantiles(
        open_tables(spark, folder).read("silver_orders")
    )
