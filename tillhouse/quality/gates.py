"""Quality checks per layer. Silver checks gate the Gold load; Gold checks validate its output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import negative_number_sql
from tillhouse.quality.checks import (
    Check,
    enforce_checks,
    evaluate_checks,
    orphan_count,
    repeated_keys,
    row_count,
)
from tillhouse.storage.warehouse import TableProvider


def _expect_non_empty(table: str) -> Check:
    return Check(f"{table}: has rows", row_count(table), "gt")


def _expect_not_null(table: str, column: str) -> Check:
    return Check(f"{table}: no null {column}", row_count(table, f"{column} IS NULL"))


def _expect_non_negative(table: str, column: str) -> Check:
    return Check(f"{table}: no negative {column}", row_count(table, f"{column} < 0"))


def _expect_non_negative_text(table: str, column: str) -> Check:
    return Check(
        f"{table}: no negative {column}", row_count(table, negative_number_sql(column))
    )


CHECKS = {
    # Bronze is an exact copy of its sources, so these checks are informational and non-blocking.
    "bronze": (
        _expect_non_empty("bronze_orders"),
        _expect_non_empty("bronze_payments"),
        _expect_not_null("bronze_orders", "order_id"),
        _expect_not_null("bronze_orders", "customer_id"),
        _expect_not_null("bronze_customers", "customer_id"),
        _expect_not_null("bronze_products", "product_id"),
        _expect_non_negative_text("bronze_order_items", "price"),
        _expect_non_negative_text("bronze_payments", "payment_value"),
        Check(
            "bronze_orders: one row per order_id",
            repeated_keys("bronze_orders", "order_id", where="order_id IS NOT NULL"),
        ),
    ),
    "silver": (
        _expect_not_null("silver_orders", "order_id"),
        _expect_not_null("silver_orders", "customer_id"),
        _expect_non_negative("silver_order_items", "price"),
        _expect_not_null("silver_order_items", "order_id"),
        _expect_not_null("silver_customers", "customer_id"),
        _expect_not_null("silver_products", "product_id"),
        _expect_non_negative("silver_payments", "payment_value"),
        Check(
            "silver_payments: one row per order_id",
            repeated_keys("silver_payments", "order_id"),
        ),
    ),
    "gold": (
        _expect_non_empty("fact_order_items"),
        _expect_non_empty("dim_customers"),
        _expect_non_empty("dim_products"),
        _expect_non_empty("dim_date"),
        Check(
            "fact: no orphan customer_key",
            orphan_count("fact_order_items", "customer_key", "dim_customers"),
        ),
        Check(
            "fact: no orphan product_key",
            orphan_count("fact_order_items", "product_key", "dim_products"),
        ),
        Check(
            "fact: no duplicate order_item rows",
            repeated_keys("fact_order_items", "order_id", "order_item_id"),
        ),
    ),
}


def check_layer(tables: TableProvider, layer: str) -> DataFrame:
    """Evaluate a layer's checks and return every result, whether passed or failed."""
    return evaluate_checks(CHECKS[layer], tables)


def enforce_quality_gate(tables: TableProvider, layer: str) -> None:
    """Raise a `QualityGateError` unless all of a layer's checks pass."""
    enforce_checks(layer, CHECKS[layer], tables)
