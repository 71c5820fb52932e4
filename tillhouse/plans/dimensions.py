"""Gold dimensions (SCD Type 1). Loads overwrite attributes, keep surrogate keys and never delete."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.catalog import DIMENSIONS, PRODUCT_MEASURES
from tillhouse.operators.dedup import keep_last
from tillhouse.plans.loads import NO_RETRIES, Retries, load_tables
from tillhouse.sources.calendar import build_date_dimension
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import TableProvider, Warehouse


def customer_members(silver: TableProvider) -> DataFrame:
    """Return one row per `customer_id`, keeping the one with the highest `customer_unique_id`."""
    customers = silver.read("silver_customers").withColumnRenamed(
        "zip_code_prefix", "zip_prefix"
    )
    return keep_last(customers, ["customer_id"], ["customer_unique_id"])


def product_members(silver: TableProvider) -> DataFrame:
    """Return one row per product, keeping the highest-ranked version by category and measures."""
    return keep_last(
        silver.read("silver_products"),
        ["product_id"],
        ["category_english", *PRODUCT_MEASURES],
    )


def seller_members(silver: TableProvider) -> DataFrame:
    """Return one row per seller."""
    return silver.read("silver_sellers").withColumnRenamed(
        "zip_code_prefix", "zip_prefix"
    )


DIMENSION_BUILDERS = {
    "dim_customers": customer_members,
    "dim_products": product_members,
    "dim_sellers": seller_members,
}


def load_dimension(
    warehouse: Warehouse, name: str, silver: TableProvider | None = None
) -> LoadAttempt:
    """Upsert a dimension from `silver` (default: the warehouse), or `dim_date` from the calendar."""
    with warehouse.run_log.attempt(name) as attempt:
        if name == "dim_date":
            dimension_df = build_date_dimension(warehouse.spark)
        else:
            dimension_df = DIMENSION_BUILDERS[name](silver or warehouse)
        attempt.rows_loaded = upsert(warehouse, name, dimension_df).offered
    return attempt


def load_dimensions(
    warehouse: Warehouse,
    silver: TableProvider | None = None,
    retries: Retries = NO_RETRIES,
) -> None:
    """Upsert all four dimensions."""
    table_names = (spec.name for spec in DIMENSIONS)
    load_tables(
        warehouse,
        table_names,
        partial(load_dimension, warehouse, silver=silver),
        retries,
    )
