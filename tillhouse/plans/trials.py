"""Dry runs: execute a job on Parquet extracts in a scratch warehouse and return its output.

These preview the effect of a new batch or a rule change using the production code path, without
modifying a real warehouse. Each takes a Spark session and the folder containing the extracts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from tillhouse.catalog import (
    ADDRESS_HISTORY,
    DAILY_SELLER_SALES,
    FACT,
    RESOLVED_FACT,
    TABLES,
)
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.monitoring.history import appended_lines
from tillhouse.monitoring.inventory import (
    summarize_fact_partitions,
    summarize_gold,
    summarize_silver,
)
from tillhouse.operators.merge import classify_changes
from tillhouse.plans.addresses import ADDRESS_COLUMNS, record_addresses
from tillhouse.plans.bronze import (
    ALL_HISTORY,
    ingest_all,
    ingest_new_orders,
    refresh_sellers_from_records,
)
from tillhouse.plans.dimensions import load_dimension, load_dimensions
from tillhouse.plans.fact import (
    load_fact,
    load_gold,
    load_resolved_fact,
    reload_fact_years,
    restate_fact,
)
from tillhouse.plans.layers import DerivedLayers
from tillhouse.plans.matching import FACT_SOURCES
from tillhouse.plans.silver import clean_all, clean_new_orders, refresh_silver_table
from tillhouse.plans.star import (
    ITEM_COLUMNS,
    read_fact_items,
    with_attributes,
    with_natural_ids,
)
from tillhouse.plans.summary import refresh_seller_sales
from tillhouse.quality.drift import find_stale_items
from tillhouse.quality.gates import check_layer
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import (
    CorrectedExtracts,
    Extracts,
    RevisedExtracts,
    get_extract_snapshots,
)
from tillhouse.storage.warehouse import Warehouse


def bronze_orders_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each export in turn with a full-history lookback and return the stored orders."""
    warehouse = Warehouse.scratch(spark)
    for extracts in get_extract_snapshots(spark, folder):
        ingest_new_orders(warehouse, extracts, lookback=ALL_HISTORY)
    return appended_lines(warehouse.table("bronze_orders"))


def bronze_sellers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the next seller file and return stored rows plus quarantined rows flagged malformed."""
    warehouse = Warehouse.scratch(spark)
    refresh_sellers_from_records(warehouse, Extracts(spark, folder).seller_records())
    valid_df = warehouse.read("bronze_sellers").selectExpr("*", "false AS malformed")
    quarantined_df = warehouse.read("quarantine_seller_records").selectExpr(
        "line_no", "true AS malformed"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a normalized status, parsed timestamps and the delivery delay."""
    return _load_and_read_silver(spark, folder, "silver_orders")


def silver_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver orders one export at a time and tag each row with the load that cleaned it."""
    warehouse = Warehouse.scratch(spark)
    for extracts in get_extract_snapshots(spark, folder):
        ingest_new_orders(warehouse, extracts)
        clean_new_orders(warehouse)
    return appended_lines(warehouse.table("silver_orders")).drop("watermark_after")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items with numeric amounts, excluding items with a negative price."""
    return _load_and_read_silver(spark, folder, "silver_order_items")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per unique customer, with a normalized address."""
    return _load_and_read_silver(spark, folder, "silver_customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with English category names and numeric measurements."""
    return _load_and_read_silver(spark, folder, "silver_products")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its payment total and dominant payment type."""
    return _load_and_read_silver(spark, folder, "silver_payments")


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record for each seller, with a normalized address."""
    return _load_and_read_silver(spark, folder, "silver_sellers")


def silver_clean_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest Bronze, rebuild all Silver tables, and return input and output row counts."""
    warehouse = Warehouse.scratch(spark)
    ingest_all(warehouse, Extracts(spark, folder))
    clean_all(warehouse)
    return summarize_silver(warehouse)


def silver_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver and return the results of the quality checks that gate the Gold load."""
    return check_layer(_build_silver_warehouse(spark, folder), "silver")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after its initial load."""
    return _build_dimension_warehouse(spark, folder, "dim_customers").read(
        "dim_customers"
    )


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after its initial load."""
    return _build_dimension_warehouse(spark, folder, "dim_products").read(
        "dim_products"
    )


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller dimension after its initial load."""
    return _build_dimension_warehouse(spark, folder, "dim_sellers").read("dim_sellers")


def dim_customers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customer dimension revisions, updating addresses but not unique ids or keys."""
    return _apply_dimension_revisions(spark, folder, "dim_customers")


def dim_products_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert product dimension revisions. Any attribute may change; keys are preserved."""
    return _apply_dimension_revisions(spark, folder, "dim_products")


def dim_sellers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the next seller file into the dimension, retaining sellers absent from the file."""
    return _apply_dimension_revisions(spark, folder, "dim_sellers")


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer id's SCD Type 2 address history across the exports and revisions.

    `to_load` is the load that superseded the address and may equal `from_load`. It is null for the
    current address.
    """
    warehouse = Warehouse.scratch(spark)
    batches = [*get_extract_snapshots(spark, folder), RevisedExtracts(spark, folder)]
    loads = [
        record_addresses(warehouse, DerivedLayers(extracts)) for extracts in batches
    ]
    start_times = array(*(timestamp_ntz_literal(load.run_started_at) for load in loads))
    return warehouse.read(ADDRESS_HISTORY.name).select(
        "customer_id",
        array_position(start_times, col("valid_from")).cast("int").alias("from_load"),
        array_position(start_times, col("valid_to")).cast("int").alias("to_load"),
        *ADDRESS_COLUMNS,
    )


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after its initial load, with both surrogate and natural keys."""
    warehouse = Warehouse.scratch(spark)
    load_gold(warehouse, _derive_layers(spark, folder))
    return read_fact_items(warehouse).select(
        FACT.surrogate, "customer_key", "product_key", "seller_key", *ITEM_COLUMNS
    )


def fact_order_items_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table from the first export, then upsert all exports with revised orders."""
    warehouse = Warehouse.scratch(spark)
    load_dimensions(warehouse, _derive_layers(spark, folder))
    load_fact(warehouse, DerivedLayers(Extracts(spark, folder, last_export=1)))
    before_df = warehouse.read(FACT.name)
    load_fact(warehouse, DerivedLayers(RevisedExtracts(spark, folder)))
    return _get_fact_changes(warehouse, before_df)


def fact_late_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items a second fact load inserts once late-arriving dimension rows are loaded."""
    warehouse = prepare_fact_warehouse(spark, folder)
    load_fact(warehouse)

    # Surrogate keys increase monotonically, so later inserts have keys above the current maximum.
    def is_new_row(table_name: str) -> Column:
        table = warehouse.table(table_name)
        return col(table.spec.surrogate) > table.version().last_key

    is_inserted = is_new_row(FACT.name)
    late_arrival_flags = [
        is_new_row(f"dim_{dimension}s").alias(f"late_{dimension}")
        for dimension in ("customer", "product", "seller")
    ]
    load_dimensions(warehouse, DerivedLayers(RevisedExtracts(spark, folder)))
    load_fact(warehouse)
    return (
        read_fact_items(warehouse)
        .filter(is_inserted)
        .select(*ITEM_COLUMNS, *late_arrival_flags)
    )


def fact_resolved_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with repeat buyers' orders kept under their surviving customer id."""
    warehouse = Warehouse.scratch(spark)
    layers = _derive_layers(spark, folder)
    load_dimensions(warehouse, layers)
    load_resolved_fact(warehouse, layers)
    return read_fact_items(warehouse, RESOLVED_FACT.name).select(
        *ITEM_COLUMNS, "ordered_as", "customer_unique_id"
    )


def fact_yearly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, reprocess its latest year, and report the rewritten partitions."""
    warehouse = prepare_fact_warehouse(spark, folder)
    load_fact(warehouse)
    fact_table = warehouse.table(FACT.name)
    initial_version = fact_table.version()
    if initial_version.files:
        reload_fact_years(warehouse, fact_table.partitions(initial_version.files)[-1:])
    return summarize_fact_partitions(warehouse, since=initial_version)


def fact_stale_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return loaded items that order and item corrections have removed, redated or changed."""
    warehouse = Warehouse.scratch(spark)
    load_gold(warehouse, _derive_layers(spark, folder))
    return find_stale_items(warehouse, DerivedLayers(CorrectedExtracts(spark, folder)))


def fact_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, restate it from corrected orders and items, and return row outcomes."""
    warehouse = Warehouse.scratch(spark)
    load_gold(warehouse, _derive_layers(spark, folder))
    before_df = warehouse.read(FACT.name)
    restate_fact(warehouse, DerivedLayers(CorrectedExtracts(spark, folder)))
    return _get_fact_changes(warehouse, before_df)


def daily_seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per seller, refreshed after an initial and a revised fact load."""
    warehouse = Warehouse.scratch(spark)
    load_dimensions(warehouse, _derive_layers(spark, folder))
    for extracts in (
        Extracts(spark, folder, last_export=1),
        RevisedExtracts(spark, folder),
    ):
        load_fact(warehouse, DerivedLayers(extracts))
        refresh_seller_sales(warehouse)
    summary_df = with_attributes(
        warehouse.read(DAILY_SELLER_SALES.name), warehouse, ["seller_id"]
    )
    return summary_df.select(
        "order_date_key", "seller_id", *DAILY_SELLER_SALES.attributes
    )


def gold_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver and all Gold tables, then count rows, keys and referenced dimension members."""
    return summarize_gold(_build_gold_warehouse(spark, folder))


def gold_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load Gold and report its checks for empty tables, orphan keys and duplicate items."""
    return check_layer(_build_gold_warehouse(spark, folder), "gold")


def prepare_fact_warehouse(
    spark: SparkSession, folder: str, silver_tables: Iterable[str] = FACT_SOURCES
) -> Warehouse:
    """Build a scratch warehouse with the dimensions and Silver tables that fact loads require."""
    warehouse = Warehouse.scratch(spark)
    layers = _derive_layers(spark, folder)
    run_concurrently(
        spark,
        [
            partial(clean_all, warehouse, layers, silver_tables),
            partial(load_dimensions, warehouse, layers),
        ],
    )
    return warehouse


def _derive_layers(spark: SparkSession, folder: str) -> DerivedLayers:
    return DerivedLayers(Extracts(spark, folder))


def _load_and_read_silver(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh_silver_table(warehouse, table_name, _derive_layers(spark, folder))
    return warehouse.read(table_name)


def _build_silver_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    clean_all(warehouse, _derive_layers(spark, folder))
    return warehouse


def _build_gold_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = _build_silver_warehouse(spark, folder)
    load_gold(warehouse)
    return warehouse


def _build_dimension_warehouse(
    spark: SparkSession, folder: str, table_name: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_dimension(warehouse, table_name, _derive_layers(spark, folder))
    return warehouse


def _apply_dimension_revisions(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    warehouse = _build_dimension_warehouse(spark, folder, table_name)
    spec = TABLES[table_name]
    before_df = warehouse.read(table_name)
    load_dimension(warehouse, table_name, DerivedLayers(RevisedExtracts(spark, folder)))
    changes_df = classify_changes(
        before_df, warehouse.read(table_name), spec.key, spec.surrogate
    )
    return changes_df.select(
        spec.surrogate, "key_before", *spec.key, *spec.attributes, "outcome"
    )


def _get_fact_changes(warehouse: Warehouse, before_df: DataFrame) -> DataFrame:
    after_df = warehouse.read(FACT.name)
    changes_df = classify_changes(before_df, after_df, FACT.key, FACT.surrogate)
    return with_natural_ids(
        changes_df, warehouse, before_df.unionByName(after_df)
    ).select(FACT.surrogate, "key_before", *ITEM_COLUMNS, "outcome")
