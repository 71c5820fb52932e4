"""Customer reports per person (`customer_unique_id`), combining all of their customer IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
)

from tillhouse.functions.numbers import total
from tillhouse.functions.times import date_from_key, month_index, month_start_from_key
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import person_sales
from tillhouse.reports.measures import order_totals, aggregate_per_order
from tillhouse.session import materialize

# 2**15 HyperLogLog (HLL) registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def compute_lifetime_values(items: DataFrame) -> DataFrame:
    """Compute totals and order dates per person, with recency as of the dataset's latest order."""
    person_totals = materialize(
        aggregate_per_order(
            items, "customer_unique_id", date_from_key("order_date_key").alias("day")
        )
        .groupBy("customer_unique_id")
        .agg(
            *order_totals(),
            total("paid").alias("paid"),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
        )
    )
    as_of_date = person_totals.agg(F.max("last_order_date")).scalar()
    return person_totals.withColumn(
        "recency_days", datediff(as_of_date, "last_order_date")
    )


def compute_cohort_retention(items: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    # Both windows have at most one row per calendar month in each partition.
    person_window = Window.partitionBy("customer_unique_id")
    cohort_window = Window.partitionBy("cohort_month")
    months_since = month_index("month") - month_index("cohort_month")
    return (
        items.groupBy(
            "customer_unique_id", month_start_from_key("order_date_key").alias("month")
        )
        .agg(total("revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(person_window))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_persons"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", min_by("active_persons", "months_since").over(cohort_window)
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_persons",
            "cohort_size",
            "active_persons / cohort_size AS retention",
            "revenue",
        )
    )


def estimate_distinct_buyers(items: DataFrame) -> DataFrame:
    """Estimate buyers per category and month. Rollups merge HLL sketches to avoid a rescan."""
    return (
        items.groupBy(
            "category_english",
            month_start_from_key("order_date_key").alias("month_start"),
        )
        .agg(
            count("*").alias("item_count"),
            hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"),
        )
        .rollup("category_english", "month_start")
        .agg(
            expr("decode(grouping_id(), 0, 'month', 1, 'category', 'all') AS level"),
            F.sum("item_count").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(
            "level", "category_english", "month_start", "item_count", "approx_buyers"
        )
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Report recency, frequency and monetary value (RFM) per person."""
    return compute_lifetime_values(person_sales(open_tables(spark, folder)))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly customer retention by first purchase month."""
    return compute_cohort_retention(person_sales(open_tables(spark, folder)))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct buyers per category and month, per category, and overall."""
    return estimate_distinct_buyers(
        person_sales(open_tables(spark, folder), "category_english")
    )
