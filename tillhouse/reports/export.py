"""Export the star schema as one denormalized table, for reporting tools that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import GOLD
from tillhouse.plans.fact import load_gold
from tillhouse.plans.layers import open_tables
from tillhouse.session import new_scratch_path
from tillhouse.storage.warehouse import Warehouse

DENORMALIZED_STAR_SQL = """
    SELECT f.order_id, f.order_item_id, f.order_status, f.delivery_delay_days,
           CAST(f.price + f.freight_value AS decimal(18,2)) AS revenue,
           d.full_date, d.year, d.quarter, d.week, d.is_weekend,
           c.customer_id, c.city AS customer_city, c.state AS customer_state,
           p.product_id, p.category_english, p.weight_g,
           s.seller_id, s.city AS seller_city, s.state AS seller_state
    FROM fact_order_items f
    JOIN dim_date d ON d.date_key = f.order_date_key
    JOIN dim_customers c USING (customer_key)
    JOIN dim_products p USING (product_key)
    JOIN dim_sellers s USING (seller_key)
"""


def export_denormalized_star(warehouse: Warehouse, target_folder: str) -> DataFrame:
    """Register the Gold tables as views, write the joined result to a new folder, and return it."""
    warehouse.register_views(spec.name for spec in GOLD)
    denormalized = warehouse.spark.sql(DENORMALIZED_STAR_SQL)
    denormalized.write.parquet(target_folder)
    return warehouse.spark.read.schema(denormalized.schema).parquet(target_folder)


def star_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export fact rows with date, customer, product and seller attributes to a scratch folder."""
    tables = warehouse = open_tables(spark, folder)
    if not isinstance(tables, Warehouse):
        warehouse = Warehouse.scratch(spark)
        load_gold(warehouse, tables)
    return export_denormalized_star(warehouse, new_scratch_path(spark, "flat-star"))
