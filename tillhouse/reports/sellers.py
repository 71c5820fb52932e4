"""Seller scorecard report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from tillhouse.operators.running import rank_within
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.reports.measures import order_totals, aggregate_per_order


def score_sellers(items: DataFrame) -> DataFrame:
    """Compute each seller's totals, order-level delivery metrics and revenue rank in its state."""
    state = col("seller_state").alias("state")
    seller_metrics = (
        aggregate_per_order(items, "seller_id", state)
        .groupBy("seller_id", "state")
        .agg(
            *order_totals(),
            count("delay_days").alias("delivered_orders"),
            count_if(col("delay_days") > 0).alias("late_orders"),
            avg("delay_days").alias("mean_delay_days"),
        )
    )
    return rank_within(seller_metrics, ["state"], "revenue", "state_rank")


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales and late deliveries per seller, ranked by revenue within the seller's state."""
    return score_sellers(
        read_sales(open_tables(spark, folder), "seller_id", "seller_state")
    )
