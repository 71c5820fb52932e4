"""Product reports: daily sales, top products, revenue concentration and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lit,
    row_number,
)

from tillhouse.catalog import TOTAL
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.times import date_from_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.running import with_preceding_sums
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.reports.measures import order_totals, aggregate_per_order
from tillhouse.session import materialize


def compute_daily_product_sales(items: DataFrame) -> DataFrame:
    """Compute daily totals per product, with running revenue and days since the previous sale."""
    # Each window partition has at most one row per calendar day, regardless of sales volume.
    product_window = Window.partitionBy("product_id").orderBy("order_date_key")
    order_date = date_from_key("order_date_key")
    return (
        aggregate_per_order(items, "order_date_key", "product_id")
        .groupBy("order_date_key", "product_id")
        .agg(*order_totals())
        .select(
            "*",
            F.sum("revenue").over(product_window).cast(TOTAL).alias("running_revenue"),
            datediff(order_date, lag(order_date).over(product_window)).alias(
                "days_since_previous"
            ),
        )
    )


def rank_top_products(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per year and category, breaking ties by lowest ID."""
    # Spark also applies the limit on `place` before the shuffle, so large categories shuffle few rows.
    rank_window = Window.partitionBy("year", "category_english").orderBy(
        desc("revenue"), "product_id"
    )
    year = expr("CAST(order_date_key DIV 10000 AS int) AS year")
    return (
        items.groupBy(year, "category_english", "product_id")
        .agg(count("*").alias("item_count"), total("revenue").alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "year", "category_english", "place", "product_id", "item_count", "revenue"
        )
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue into class A (first 80% of revenue), B (to 95%) or C."""
    products = (
        items.groupBy("product_id")
        .agg(total("revenue").alias("revenue"), lit(1).alias("products"))
        .filter("revenue > 0")
    )
    ranked = with_preceding_sums(
        products, [], [desc("revenue"), "product_id"], ["products", "revenue"]
    )
    cumulative_revenue = expr(f"CAST(revenue_before + revenue AS {TOTAL})")
    abc_class_sql = """
        CASE WHEN revenue_before < 0.80 * revenue_overall THEN 'A'
             WHEN revenue_before < 0.95 * revenue_overall THEN 'B'
             ELSE 'C'
        END"""
    return ranked.select(
        "product_id",
        expr("products_before + 1 AS place"),
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, col("revenue_overall")).alias(
            "cumulative_share"
        ),
        expr(abc_class_sql).alias("abc_class"),
    )


def find_co_purchases(items: DataFrame) -> DataFrame:
    """Find product pairs in at least two orders. Lift above 1 means above-chance co-occurrence."""
    basket_items = materialize(
        items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    item_counts = basket_items.groupBy("item").count()
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items)
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        "orders_a",
        "orders_b",
        safe_divide(
            col("baskets").cast("double") * total_orders,
            col("orders_a").cast("double") * col("orders_b"),
        ).alias("lift"),
    )


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily sales per product, with running revenue and days since the previous sale."""
    return compute_daily_product_sales(
        read_sales(open_tables(spark, folder), "product_id")
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten products by revenue per category and year."""
    return rank_top_products(
        read_sales(open_tables(spark, folder), "product_id", "category_english")
    )


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Report products ranked by revenue, with their ABC classification."""
    return assign_abc_classes(read_sales(open_tables(spark, folder), "product_id"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Report product pairs that occur in the same orders, with their lift."""
    return find_co_purchases(read_sales(open_tables(spark, folder), "product_id"))
