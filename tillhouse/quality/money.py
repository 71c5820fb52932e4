"""Reconcile billed and paid amounts, and monetary totals from the sources to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, struct

from tillhouse.catalog import TOTAL
from tillhouse.functions.numbers import number_or_zero, total
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.storage.warehouse import TableProvider


def reconcile_payments(items_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return billed and paid amounts and reconciliation status per order in either Silver table."""
    billed_df = items_df.groupBy("order_id").agg(
        count("*").alias("item_count"), total("price + freight_value").alias("billed")
    )
    status_sql = """
        CASE WHEN billed IS NULL THEN 'no_items'
             WHEN payment_value IS NULL THEN 'no_payment'
             WHEN payment_value > billed THEN 'overpaid'
             WHEN payment_value < billed THEN 'underpaid'
             ELSE 'balanced'
        END AS verdict"""
    return billed_df.join(payments_df, "order_id", "full").selectExpr(
        "order_id",
        "zeroifnull(item_count) AS item_count",
        "billed",
        "payment_value AS paid",
        f"CAST(zeroifnull(payment_value) - zeroifnull(billed) AS {TOTAL}) AS difference",
        status_sql,
    )


def summarize_layer_totals(tables: TableProvider) -> DataFrame:
    """Return payment and item totals per layer, including payments overcounted at item grain."""
    raw_payments_df = tables.read("bronze_payments").select(
        number_or_zero("payment_value").alias("amount")
    )
    order_totals_df = (
        read_sales(tables)
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.max("payment_value").alias("paid"),
            total("payment_value").alias("paid_per_item"),
            total("revenue").alias("revenue"),
        )
    )
    return union_all(
        [
            _aggregate_totals(raw_payments_df, raw_payments=("1", "amount")),
            _aggregate_totals(
                tables.read("silver_payments"), silver_payments=("1", "payment_value")
            ),
            _aggregate_totals(
                tables.read("silver_order_items"),
                silver_items=("1", "price + freight_value"),
            ),
            _aggregate_totals(
                order_totals_df,
                fact_payments_per_order=("1", "paid"),
                fact_payments_per_item=("items", "paid_per_item"),
                fact_items=("items", "revenue"),
            ),
        ]
    )


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's billed amount against its payments."""
    tables = open_tables(spark, folder)
    return reconcile_payments(
        tables.read("silver_order_items"), tables.read("silver_payments")
    )


def money_by_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Report monetary totals from source to fact table, showing what cleaning and joins drop."""
    return summarize_layer_totals(open_tables(spark, folder))


def _aggregate_totals(df: DataFrame, **measures: tuple[str, str]) -> DataFrame:
    """Return one row per measure by summing its (row count, amount) pair of SQL expressions."""
    measure_structs = (
        struct(
            lit(measure).alias("measure"),
            expr(f"zeroifnull(sum({count_sql})) AS row_count"),
            total(amount_sql).alias("amount"),
        )
        for measure, (count_sql, amount_sql) in measures.items()
    )
    return df.agg(array(*measure_structs).alias("results")).selectExpr(
        "inline(results)"
    )
