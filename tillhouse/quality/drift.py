"""Detect data quality drift between exports and fact rows that are out of sync with the sources."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    nullif,
    sqrt,
    when,
    xxhash64,
)

from tillhouse.catalog import FACT, LOAD_NO, SOURCES, content_columns
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import date_key
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.sieve import prefilter_by_hashes
from tillhouse.plans.layers import open_tables
from tillhouse.plans.matching import FactInputs, fact_rows
from tillhouse.plans.star import with_revenue
from tillhouse.quality.profile import TYPED_COLUMNS
from tillhouse.session import PARQUET_CODEC, materialize
from tillhouse.sources.calendar import in_calendar
from tillhouse.storage.warehouse import TableProvider, Warehouse

INCREMENTAL_SOURCES = [
    source for source, columns in SOURCES.items() if "export_no" in columns
]

# An export has drifted when its invalid-value rate differs from earlier exports by more than both
# thresholds: the z-score (statistical significance) and the absolute change (effect size).
DRIFT_Z_SCORE_THRESHOLD = 3
DRIFT_RATE_THRESHOLD = 0.01

# Fact columns that an upsert never updates.
IMMUTABLE_COLUMNS = [name for name in FACT.attributes if name not in FACT.updatable]


def detect_export_drift(bronze: TableProvider) -> DataFrame:
    """Compare each export's missing or unparseable rate per column with all earlier exports.

    `z_score` comes from a two-proportion z-test and is null for the first export or zero variance.
    In a warehouse, rows without an export number fall back to their load number, so a full-refresh
    table is compared with its previous version for as long as that version is retained.
    """
    # The window's input is already aggregated to one row per export.
    baseline_window = (
        Window.partitionBy("source_table", "column_name")
        .orderBy("export_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("line_count")
    invalid_count = col("unusable_cells")
    baseline_count = F.sum(row_count).over(baseline_window)
    baseline_invalid = F.sum(invalid_count).over(baseline_window)
    pooled_rate = safe_divide(
        invalid_count + baseline_invalid, row_count + baseline_count
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_count)
    )
    rate_delta = col("unusable_share") - col("earlier_share")
    has_drifted = (F.abs("z_score") > DRIFT_Z_SCORE_THRESHOLD) & (
        F.abs(rate_delta) > DRIFT_RATE_THRESHOLD
    )
    return (
        union_all(
            _count_invalid_cells(bronze, source) for source in INCREMENTAL_SOURCES
        )
        .withColumn("unusable_share", safe_divide(invalid_count, row_count))
        .withColumn("earlier_share", safe_divide(baseline_invalid, baseline_count))
        .withColumn("z_score", safe_divide(rate_delta, standard_error))
        .withColumn("drifted", has_drifted.eqNullSafe(True))
    )


def find_stale_items(
    warehouse: Warehouse, silver: TableProvider | None = None
) -> DataFrame:
    """Return stored fact rows that differ from a full rebuild in ways an upsert cannot fix.

    `reason` is 'unmatched' if `silver` no longer produces the item. Otherwise it is 'changed', and
    `changed_columns` lists the immutable columns that differ. The stored and recomputed date keys
    indicate which yearly partitions to reload.

    Every order is compared with its sources by checksum, and only mismatches are recomputed.
    """
    inputs, fact_df = FactInputs.keyed(silver or warehouse, warehouse), warehouse.read(
        FACT.name
    )
    mismatched_df = materialize(_find_mismatched_orders(fact_df, inputs), PARQUET_CODEC)
    fact_df, items_df, orders_df = (
        prefilter_by_hashes(df, ["order_id"], mismatched_df)
        for df in (fact_df, inputs.items, inputs.orders)
    )
    expected_df = with_revenue(
        fact_rows(replace(inputs, items=items_df, orders=orders_df))
    ).alias("fresh")
    stored_df = with_revenue(fact_df).alias("stored")
    changed_columns = (
        when(expr(f"stored.{name} <> fresh.{name}"), name) for name in IMMUTABLE_COLUMNS
    )
    return (
        stored_df.join(expected_df, list(FACT.key), "left")
        .select(
            *FACT.key,
            "stored.order_date_key",
            col("fresh.order_date_key").alias("fresh_date_key"),
            expr("IF(fresh.revenue IS NULL, 'unmatched', 'changed') AS reason"),
            nullif(concat_ws(", ", *changed_columns), lit("")).alias("changed_columns"),
            col("stored.revenue").alias("stored_revenue"),
            col("fresh.revenue").alias("fresh_revenue"),
        )
        .filter("reason = 'unmatched' OR changed_columns IS NOT NULL")
    )


def export_quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag columns where an export has unusually many or few missing and unparseable values."""
    return detect_export_drift(open_tables(spark, folder))


def _find_mismatched_orders(fact_df: DataFrame, inputs: FactInputs) -> DataFrame:
    """Return the hashed ids of stored orders whose fact rows differ from their source rows.

    An order is in sync if its source items match its stored items one to one, and it has source
    order rows that all carry the stored customer and date. Recomputing it would reproduce the
    stored rows. Both comparisons use 64-bit hashes, so only a collision within one order could hide
    a difference. Shuffling hashes instead of ids greatly reduces the shuffle size.
    """

    def hash_item(is_loadable: Column) -> Column:
        order_item_id = col("order_item_id").cast("bigint")
        return xxhash64(
            is_loadable, "order_id", order_item_id, "price", "freight_value"
        )

    # xxhash64 skips nulls. Flag stored rows that have nulls or are unloadable so they never match.
    has_null = greatest(*map(isnull, (*FACT.key, *IMMUTABLE_COLUMNS)))
    order_id_hash = xxhash64("order_id").alias("_id")
    stored_df = fact_df.select(
        order_id_hash,
        hash_item(~has_null & in_calendar("order_date_key")).alias("_item"),
        col("order_date_key").alias("_order"),
        "product_key",
        "seller_key",
        "customer_key",
    )
    source_checksums = {
        "_item": hash_item(lit(True)),
        "_order": date_key("order_purchase_timestamp"),
    }
    # Join customers last to co-locate an order's items for partial aggregation before the shuffle.
    for dimension, dim_df, checksum_column in (
        ("product", inputs.products, "_item"),
        ("seller", inputs.sellers, "_item"),
        ("customer", inputs.customers, "_order"),
    ):
        join_key = f"{dimension}_key"
        natural_key_hash = xxhash64(f"{dimension}_id")
        stored_df = lookup_join(
            stored_df,
            dim_df.select(join_key, natural_key_hash.alias("_member")),
            join_key,
            "left",
        )
        stored_df = stored_df.withColumn(
            checksum_column, xxhash64(checksum_column, "_member")
        ).drop(join_key, "_member")
        source_checksums[checksum_column] = xxhash64(
            source_checksums[checksum_column], natural_key_hash
        )

    items_df = inputs.items.filter("order_item_id IS NOT NULL")
    item_hashes_df = items_df.select(
        order_id_hash, source_checksums["_item"].alias("_item"), expr("-1 AS _side")
    )
    order_hashes_df = inputs.orders.select(
        order_id_hash, source_checksums["_order"].alias("_order")
    )
    return (
        stored_df.selectExpr("*", "1 AS _side")
        .unionByName(item_hashes_df, allowMissingColumns=True)
        .unionByName(order_hashes_df, allowMissingColumns=True)
        .groupBy("_id")
        .agg(
            expr("bool_or(_side = 1) AS _is_stored"),
            expr("bool_or(_side IS NULL) AS _has_order"),
            expr("min(_order) = max(_order) AS _same_order"),
            expr("sum(CAST(_item AS decimal(19,0)) * _side) = 0 AS _same_items"),
        )
        .filter("_is_stored AND NOT (_has_order AND _same_order AND _same_items)")
        .select("_id")
    )


def _read_with_export_no(bronze: TableProvider, table_name: str) -> DataFrame:
    if not isinstance(bronze, Warehouse):
        return bronze.read(table_name)
    table = bronze.table(table_name)
    current_version = table.version()
    df = table.read_files(current_version.files)
    removed_files = sorted(
        set(table.version(max(current_version.number - 1, 0)).files)
        - set(current_version.files)
    )
    if removed_files and table.retains(removed_files):
        # Compaction also removes files, but their loads remain in the current version.
        min_load_no = df.agg(F.min(LOAD_NO)).scalar()
        is_overwritten = isnull("export_no") & (col(LOAD_NO) < min_load_no)
        df = df.unionByName(table.read_files(removed_files).filter(is_overwritten))
    return df.withColumn("export_no", coalesce("export_no", LOAD_NO))


def _count_invalid_cells(bronze: TableProvider, source: str) -> DataFrame:
    columns = content_columns(source)
    parsers = TYPED_COLUMNS.get(source, {})
    invalid_counts = (
        count_if(parsers.get(name, col)(name).isNull()).alias(name) for name in columns
    )
    return (
        _read_with_export_no(bronze, f"bronze_{source}")
        .groupBy("export_no")
        .agg(count("*").alias("line_count"), *invalid_counts)
        .unpivot(["export_no", "line_count"], columns, "column_name", "unusable_cells")
        .select(
            lit(f"raw_{source}").alias("source_table"),
            "column_name",
            "export_no",
            "line_count",
            "unusable_cells",
        )
    )
