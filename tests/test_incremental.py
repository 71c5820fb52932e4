"""Tests that incremental loads process only changed data and match a full rebuild."""

from __future__ import annotations

import pytest

from tests.samples import make_customer, item, order
from tests.support import assert_rows, inject_publish_failure, make_source_df
from tillhouse.plans.addresses import record_addresses
from tillhouse.plans.fact import load_fact, load_gold, reload_fact_years, restate_fact
from tillhouse.plans.silver import clean_new_orders, clean_orders, refresh_silver_table
from tillhouse.plans.summary import refresh_seller_sales
from tillhouse.quality.drift import find_stale_items


@pytest.fixture
def ingest(spark, warehouse):
    def append_orders(*order_ids: str) -> None:
        source_df = make_source_df(
            spark, "orders", [order(order_id) for order_id in order_ids]
        )
        warehouse.table("bronze_orders").append(source_df)

    return append_orders


def get_silver_order_ids(warehouse) -> str:
    return "".join(
        sorted(row.order_id for row in warehouse.read("silver_orders").collect())
    )


def test_bronze_orders_are_processed_exactly_once_after_publish_failure(
    warehouse, ingest
):
    ingest("a", "a")
    assert clean_new_orders(warehouse).rows_loaded == 2
    ingest("b")
    with inject_publish_failure("silver_orders"), pytest.raises(OSError):
        clean_new_orders(warehouse)
    ingest("c")
    warehouse.table("silver_orders").compact()
    assert [clean_new_orders(warehouse).rows_loaded for _ in range(2)] == [2, 0]
    assert get_silver_order_ids(warehouse) == "aabc"


def test_orders_are_rebuilt_after_source_or_target_is_rewritten(warehouse, ingest):
    ingest("a")
    clean_new_orders(warehouse)
    ingest("b")
    refresh_silver_table(warehouse, "silver_orders")
    assert clean_new_orders(warehouse).rows_loaded == 2
    ingest("c")
    warehouse.table("bronze_orders").compact()
    assert clean_new_orders(warehouse).rows_loaded == 3
    assert get_silver_order_ids(warehouse) == "abc"


def test_incremental_load_does_not_duplicate_streamed_orders(spark, warehouse, ingest):
    ingest("a")
    clean_new_orders(warehouse)
    ingest("b")
    streamed_df = clean_orders(make_source_df(spark, "orders", [order("b")]))
    warehouse.table("silver_orders").append(streamed_df)
    clean_new_orders(warehouse)
    assert get_silver_order_ids(warehouse) == "ab"


def test_seller_sales_are_recomputed_only_for_changed_years(warehouse, layers):
    summary = warehouse.table("daily_seller_sales")
    orders = [order("o0", purchased="2023-12-31 23:59:59"), order()]
    load_gold(warehouse, layers(orders=orders, order_items=[item("o0"), item()]))
    assert [refresh_seller_sales(warehouse).rows_loaded for _ in range(2)] == [2, 0]
    prior_year_files = summary.partition_files(summary.version(), [2023])

    load_fact(warehouse, layers(orders=orders, order_items=[item(position=2)]))
    assert refresh_seller_sales(warehouse).rows_loaded == 1
    assert summary.partition_files(summary.version(), [2023]) == prior_year_files
    columns = ("order_date_key", "item_count", "order_count", "revenue")
    assert_rows(
        summary.read().select(*columns), [(20231231, 1, 1, 12), (20240301, 2, 1, 24)]
    )

    reload_fact_years(warehouse, [2023], layers())
    refresh_seller_sales(warehouse)
    assert_rows(summary.read().select(*columns), [(20240301, 2, 1, 24)])


def test_seller_sales_are_recomputed_only_for_changed_days(warehouse, layers):
    orders = [
        order(f"o{day}", purchased=f"2024-03-0{day} 10:00:00") for day in (1, 2, 3)
    ]
    items = [item(row["order_id"]) for row in orders]
    load_gold(warehouse, layers(orders=orders, order_items=items))
    assert refresh_seller_sales(warehouse).rows_loaded == 3
    restate_fact(
        warehouse,
        layers(orders=orders, order_items=[item("o1"), item("o2", price="20")]),
    )
    assert refresh_seller_sales(warehouse).rows_loaded == 1
    daily_revenue = warehouse.read("daily_seller_sales").select(
        "order_date_key", "revenue"
    )
    assert_rows(daily_revenue, [(20240301, 12), (20240302, 22)])


def test_items_an_upsert_cannot_correct_are_stale_until_their_year_is_reloaded(
    warehouse, layers
):
    load_gold(warehouse, layers(order_items=[item(position=n) for n in (1, 2, 3)]))
    corrected = layers(
        orders=[order(order_status="returned", purchased="2025-01-02 00:00:00")],
        order_items=[item(position=1), item(position=2, price="20", freight_value="3")],
    )
    assert_rows(
        find_stale_items(warehouse, corrected).drop("order_id", "order_date_key"),
        [
            (1, 20250102, "changed", "order_date_key", 12, 12),
            (2, 20250102, "changed", "order_date_key, price, freight_value", 12, 23),
            (3, None, "unmatched", None, 12, None),
        ],
    )
    reload_fact_years(warehouse, [2024], corrected)
    assert find_stale_items(warehouse, corrected).isEmpty()


def test_address_validity_periods_are_contiguous(warehouse, layers):
    batches = [
        [make_customer(city="alba"), make_customer("leaves", "u2")],
        [make_customer(city=" ALBA ")],
        [make_customer(city=None)],
        [make_customer(city="alba")],
    ]
    loads = [record_addresses(warehouse, layers(customers=batch)) for batch in batches]
    first_ts, _, third_ts, fourth_ts = (load.run_started_at for load in loads)
    assert [load.rows_loaded for load in loads] == [2, 0, 2, 2]
    assert_rows(
        warehouse.read("customer_address_history").drop(
            "address_id", "state", "zip_prefix"
        ),
        [
            ("c1", first_ts, third_ts, "alba"),
            ("c1", third_ts, fourth_ts, None),
            ("c1", fourth_ts, None, "alba"),
            ("leaves", first_ts, None, "alba"),
        ],
    )


@pytest.mark.parametrize("exports", [(1, 2), (None, None)])
def test_history_keeps_superseded_ids_and_lower_sorting_updates(
    warehouse, layers, exports
):
    initial = [make_customer("c1", city="zeta", export_no=exports[0])]
    updates = [
        make_customer(customer_id, city=city, export_no=exports[1])
        for customer_id, city in (("c1", "alba"), ("c2", "borda"), ("c2", "mira"))
    ]
    batches = [initial, initial + updates, initial + updates]
    loads = [record_addresses(warehouse, layers(customers=batch)) for batch in batches]
    first_ts, second_ts, _ = (load.run_started_at for load in loads)
    assert_rows(
        warehouse.read("customer_address_history").drop(
            "address_id", "state", "zip_prefix"
        ),
        [
            ("c1", first_ts, second_ts, "zeta"),
            ("c1", second_ts, None, "alba"),
            ("c2", second_ts, second_ts, "borda"),
            ("c2", second_ts, None, "mira"),
        ],
    )
