"""Tests for the data quality check framework, quality gate failures and quarantine."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from tests.samples import make_customer, item, make_valid_sources, write_extracts
from tests.support import assert_rows, make_df
from tillhouse.catalog import TABLES, to_ddl
from tillhouse.plans.layers import open_tables
from tillhouse.quality.checks import (
    Check,
    Metric,
    QualityGateError,
    evaluate_checks,
    row_count,
)
from tillhouse.quality.drift import detect_export_drift
from tillhouse.quality.gates import CHECKS, enforce_quality_gate
from tillhouse.quality.profile import find_hot_keys
from tillhouse.quality.rejects import quarantine_rejected_lines


def make_tables(spark, **table_rows):
    """Return a stub table reader over the given unvalidated rows. Other tables are empty."""
    return SimpleNamespace(
        read=lambda name: make_df(
            spark, table_rows.get(name, []), to_ddl(TABLES[name].columns)
        )
    )


def test_silver_gate_reports_all_failed_checks_in_one_error(spark):
    invalid_tables = make_tables(
        spark,
        silver_orders=[{}],
        silver_order_items=[{"price": -1}],
        silver_customers=[{}],
        silver_products=[{}],
        silver_payments=[
            {"order_id": "o1", "payment_value": value} for value in (-1, 1, 2)
        ],
    )
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality_gate(invalid_tables, "silver")
    assert exc_info.value.failures == {check.name: 1 for check in CHECKS["silver"]}
    assert all(
        f"{check.name} (observed 1)" in str(exc_info.value)
        for check in CHECKS["silver"]
    )


def test_gold_gate_detects_orphan_keys_duplicates_and_empty_tables(spark):
    fact_row = {"order_id": "o1", "order_item_id": 1, "product_key": 1}
    invalid_tables = make_tables(
        spark,
        fact_order_items=[{**fact_row, "customer_key": key} for key in (1, 2, None)],
        dim_customers=[{"customer_key": 1}],
    )
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality_gate(invalid_tables, "gold")
    assert exc_info.value.failures == {
        "dim_products: has rows": 0,
        "dim_date: has rows": 0,
        "fact: no orphan customer_key": 2,
        "fact: no orphan product_key": 3,
        "fact: no duplicate order_item rows": 1,
    }


def test_custom_checks_are_supported(spark):
    checks = [
        Check(
            "few late", row_count("silver_orders", "delivery_delay_days > 0"), "le", 1
        ),
        Check("it's sold", Metric("silver_order_items", "sum(price)"), "gt", 0),
    ]
    assert_rows(
        evaluate_checks(
            checks, make_tables(spark, silver_orders=[{"delivery_delay_days": 3}, {}])
        ),
        [("few late", 1, "le", 1, True), ("it's sold", None, "gt", 0, False)],
    )
    with pytest.raises(ValueError, match="Unknown comparison"):
        Check("typo", row_count("silver_orders"), "equals")


def test_all_but_one_duplicate_customer_row_is_quarantined(spark, warehouse, tmp_path):
    rows = [
        make_customer("c2"),
        make_customer("c2"),
        make_customer("c2"),
        make_customer("c1", city=" Old "),
    ]
    bronze = open_tables(
        spark, write_extracts(tmp_path, make_valid_sources(customers=rows))
    )
    counts = quarantine_rejected_lines(warehouse, bronze)
    assert_rows(
        counts.filter("rejected_rows > 0"), [("raw_customers", "superseded", 3)]
    )
    rejected = [
        json.loads(row.line)
        for row in warehouse.read("quarantine_source_lines").collect()
    ]
    assert sorted(rejected, key=str) == sorted(rows[1:], key=str)


def test_hot_keys_are_detected_in_high_cardinality_column(spark):
    key_sql = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 200 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(50_000, numPartitions=7).selectExpr(
        f"{key_sql} AS key", "string(NULL) AS unset"
    )
    assert_rows(find_hot_keys(df, ["key", "unset"]), [("key", "hot", 500, 50_000)])


def test_number_format_change_between_exports_is_flagged_as_drift(layers):
    # The decimal commas are synthetic: a single outlier in export 2 and many in export 3.
    malformed_counts = {1: 0, 2: 1, 3: 30}
    items = [
        item(price="9,50" if i < count else "9.50", export_no=export_no)
        for export_no, count in malformed_counts.items()
        for i in range(100)
    ]
    drifted = detect_export_drift(layers(order_items=items)).filter("drifted")
    assert_rows(
        drifted.select("column_name", "export_no", "unusable_cells"), [("price", 3, 30)]
    )


def test_drift_is_detected_between_loads_when_export_numbers_are_missing(
    spark, warehouse
):
    table = warehouse.table("bronze_order_items")
    # The decimal commas are synthetic.
    for malformed_count in (0, 30):
        prices = ["9,50" if i < malformed_count else "9.50" for i in range(100)]
        items = [item(price=price, export_no=None) for price in prices]
        table.replace(make_df(spark, items, to_ddl(table.spec.columns)))
    drifted = detect_export_drift(warehouse).filter("drifted")
    assert_rows(
        drifted.select("column_name", "export_no", "unusable_cells"), [("price", 2, 30)]
    )
    table.compact()
    assert_rows(
        detect_export_drift(warehouse).select("export_no", "line_count").distinct(),
        [(2, 100)],
    )
