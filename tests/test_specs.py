"""Compare every job that has an exact result with its SQL spec on typical, adversarial and empty data."""

from __future__ import annotations

import pytest

from tests.support import assert_results_equal, run_spec_sql
from tillhouse.cli import REPORTS
from tillhouse.plans import trials
from tillhouse.reports.export import star_wide_export
from tillhouse.sql_specs import read_specs

EXACT_REPORTS = [
    *(REPORTS[name] for name in REPORTS if name in read_specs()),
    star_wide_export,
]

# These need raw source values, revisions or the extracted run log, which a warehouse does not store.
EXTRACT_ONLY_REPORTS = ("source_column_profile", "customer_identity_groups")

WAREHOUSE_REPORTS = [
    report
    for report in EXACT_REPORTS
    if report.__name__ not in EXTRACT_ONLY_REPORTS
    and ".monitoring." not in report.__module__
]

TRIALS = [
    trials.bronze_orders_lookback,
    trials.bronze_sellers_refresh,
    trials.silver_orders,
    trials.silver_orders_incremental,
    trials.silver_order_items,
    trials.silver_customers,
    trials.silver_products,
    trials.silver_payments,
    trials.silver_sellers,
    trials.silver_clean_all,
    trials.silver_quality_checks,
    trials.customer_address_history,
    trials.fact_late_dimensions,
    trials.fact_resolved_customers,
    trials.fact_yearly_partitions,
    trials.fact_stale_items,
    trials.daily_seller_sales,
    trials.gold_load_all,
    trials.gold_quality_checks,
]

# Loads with unspecified surrogate key values, mapped to (spec for the other columns, key column).
KEYED_TRIALS = {
    trials.dim_customers: ("customer_members", "customer_key"),
    trials.dim_products: ("product_members", "product_key"),
    trials.dim_sellers: ("seller_members", "seller_key"),
    trials.dim_customers_upsert: ("customer_changes", "customer_key"),
    trials.dim_products_upsert: ("product_changes", "product_key"),
    trials.dim_sellers_upsert: ("seller_changes", "seller_key"),
    trials.fact_order_items: ("fact_items", "order_item_key"),
    trials.fact_order_items_upsert: ("fact_changes", "order_item_key"),
    trials.fact_restatement: ("restated_fact", "order_item_key"),
}


def named(job) -> str:
    return job.__name__


@pytest.mark.parametrize("report", WAREHOUSE_REPORTS, ids=named)
def test_report_on_stored_warehouse_matches_spec(
    spark, sample_folder, sample_warehouse, report
):
    assert_results_equal(
        report(spark, sample_warehouse.folder),
        run_spec_sql(sample_folder, report.__name__),
    )
