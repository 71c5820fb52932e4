"""Tests for fact loads: row quarantine, batch rejection and year partition reloads."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.samples import make_customer, item, order
from tests.support import (
    assert_rows,
    row_multiset,
    inject_publish_failure,
    force_multiple_files,
    run_spec_sql,
)
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.fact import (
    BatchRejectedError,
    audit_batch,
    load_fact,
    load_fact_strictly,
    load_gold,
    load_resolved_fact,
    reload_fact_years,
    restate_fact,
)
from tillhouse.plans.layers import DerivedLayers
from tillhouse.plans.matching import FactInputs, match_items, match_items_unvalidated
from tillhouse.plans.star import read_fact_items
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.table import FILE
from tillhouse.storage.upsert import ConstraintError


def test_items_with_null_item_number_or_out_of_range_date_are_quarantined(
    warehouse, layers
):
    too_early = "1999-12-31 23:59:59"
    silver = layers(
        orders=[order(), order(purchased=too_early), order("old", purchased=too_early)],
        order_items=[item(), item(position=None), item("old")],
    )
    load_gold(warehouse, silver)
    assert_rows(
        warehouse.read("fact_order_items").select(
            "order_id", "order_date_key", "payment_value"
        ),
        [("o1", 20240301, 12)],
    )
    assert_rows(
        warehouse.read("quarantine_order_items").select("order_id", "reason"),
        [("o1", "no_item_number"), ("old", "bad_date")],
    )


def test_invalid_batch_is_rejected_atomically_and_logged(warehouse, layers):
    load_gold(warehouse, layers())
    version_before = warehouse.table("fact_order_items").version()
    silver = layers(
        orders=[order(), order(), order("far", purchased="2031-01-01 00:00:00")],
        order_items=[item(), item(position=2), item(position=None), item("far")],
    )
    inputs = FactInputs.keyed(silver, warehouse)
    with pytest.raises(BatchRejectedError) as exc_info:
        load_fact_strictly(warehouse, match_items_unvalidated(inputs))
    assert exc_info.value.audit == (7, 2, 1, 2)

    unknown_seller = match_items(inputs).withColumn("seller_key", lit(-1))
    with pytest.raises(
        ConstraintError, match="1 rows whose seller_key is not in dim_sellers"
    ):
        load_fact_strictly(warehouse, unknown_seller)

    assert warehouse.table("fact_order_items").version() == version_before
    rejected_filter = "status = 'failed' AND error_message LIKE '%refused%'"
    assert warehouse.run_log.read().filter(rejected_filter).count() == 2


def test_audit_of_aggregated_matches_equals_audit_of_expanded_join(
    spark, warehouse, hostile_folder
):
    silver = DerivedLayers(Extracts(spark, hostile_folder))
    load_dimensions(warehouse, silver)
    audit = audit_batch(match_items_unvalidated(FactInputs.keyed(silver, warehouse)))
    assert audit == audit_batch(
        spark.createDataFrame(run_spec_sql(hostile_folder, "item_matches"))
    )
    assert min(audit) > 0


def test_reloading_a_year_overwrites_only_its_partition(warehouse, layers):
    prior_year_order = order("o0", purchased="2023-12-31 23:59:59")
    items = [item("o0"), item(), item(position=2)]
    load_gold(warehouse, layers(orders=[prior_year_order, order()], order_items=items))
    fact = warehouse.table("fact_order_items")
    keys = {
        (row.order_id, row.order_item_id): row.order_item_key
        for row in fact.read().collect()
    }
    prior_year_files = [
        path for path in fact.read().inputFiles() if "order_year=2023" in path
    ]

    # The 2023 order is now dated 2024, one item has a new price and another was deleted.
    corrected = layers(
        orders=[order("o0"), order()],
        order_items=[item("o0", price="99"), item(price="99")],
    )
    with inject_publish_failure("fact_order_items"), pytest.raises(OSError):
        reload_fact_years(warehouse, [2024], corrected)
    assert fact.read().count() == 3

    reload_fact_years(warehouse, [2024], corrected)
    assert_rows(
        fact.read(extras=True).select("order_item_key", "order_year", "price"),
        [(keys["o0", 1], 2023, 10), (keys["o1", 1], 2024, 99)],
    )
    assert prior_year_files and set(prior_year_files) < set(fact.read().inputFiles())


@pytest.mark.parametrize("reloads", [[[2024], [2023]], [[2023, 2024]]])
def test_item_that_changes_year_keeps_one_row_and_its_surrogate_key(
    warehouse, layers, reloads
):
    load_gold(warehouse, layers(orders=[order(purchased="2023-12-31 23:59:59")]))
    key = warehouse.read("fact_order_items").first().order_item_key
    for years in reloads:
        reload_fact_years(warehouse, years, layers())
        assert_rows(
            warehouse.read("fact_order_items").select("order_item_key"), [(key,)]
        )
    assert_rows(
        warehouse.table("fact_order_items").read(extras=True)[["order_year"]], [(2024,)]
    )


def test_restate_applies_all_changes_atomically_and_is_idempotent(warehouse, layers):
    def make_layers(moved_order_year: int, *items: dict):
        years = {"quiet": 2022, "moved": moved_order_year, "o1": 2024}
        orders = [
            order(name, purchased=f"{year}-03-01 10:00:00")
            for name, year in years.items()
        ]
        return layers(orders=orders, order_items=[item("quiet"), item("moved"), *items])

    load_gold(warehouse, make_layers(2023, item(), item(position=2)))
    fact = warehouse.table("fact_order_items")
    initial = fact.version()
    keys = {
        (row.order_id, row.order_item_id): row.order_item_key
        for row in fact.read().collect()
    }
    corrected = make_layers(2025, item(price="99"), item(position=3))
    restate_fact(warehouse, corrected)
    restated = fact.version()
    assert restated.number == initial.number + 1 and restated.last_key > max(
        keys.values()
    )
    assert_rows(
        fact.read(extras=True).select("order_item_key", "order_year", "price"),
        [
            (keys["quiet", 1], 2022, 10),
            (keys["moved", 1], 2025, 10),
            (keys["o1", 1], 2024, 99),
            (restated.last_key, 2024, 10),
        ],
    )
    assert fact.partition_files(restated, [2022]) == fact.partition_files(
        initial, [2022]
    )
    restate_fact(warehouse, corrected)
    assert fact.version().files == restated.files


def test_files_are_clustered_by_date_and_one_update_rewrites_one_file(
    spark, warehouse, layers
):
    days = [
        f"2024-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 21)
    ]
    orders = [order(day, purchased=f"{day} 10:00:00") for day in days]
    skewed_items = [item("2024-06-01", position) for position in range(2, 120)]
    items = [*map(item, days), *skewed_items]
    with force_multiple_files(spark):
        load_gold(warehouse, layers(orders=orders, order_items=items))
    fact = warehouse.table("fact_order_items")
    old_files = fact.version().files
    keys = row_multiset(fact.read(), "order_id", "order_item_key")
    by_file = fact.read_files(old_files).groupBy(FILE)
    date_ranges = (
        by_file.agg(F.min("order_date_key"), F.max("order_date_key"))
        .drop(FILE)
        .collect()
    )
    assert len(date_ranges) == 8
    assert all(
        earlier[1] <= later[0] for earlier, later in pairwise(sorted(date_ranges))
    )
    assert sum(min_key <= 20240601 <= max_key for min_key, max_key in date_ranges) >= 3

    orders[0]["order_status"] = "returned"
    load_fact(warehouse, layers(orders=orders, order_items=items))
    new_files = fact.version().files
    assert (
        len(set(old_files) - set(new_files))
        == len(set(new_files) - set(old_files))
        == 1
    )
    assert row_multiset(fact.read(), "order_id", "order_item_key") == keys
    assert fact.read().filter("order_status = 'returned'").count() == 1


def test_rejected_fact_load_leaves_quarantine_unchanged(warehouse, layers):
    load_gold(warehouse, layers())
    dim_date = warehouse.table("dim_date")
    dim_date.replace(dim_date.read().filter("year <> 2024"))
    with pytest.raises(ConstraintError, match="order_date_key is not in dim_date"):
        load_fact(
            warehouse, layers(order_items=[item(position=2), item(position=None)])
        )
    assert warehouse.read("quarantine_order_items").isEmpty()


def test_compaction_preserves_year_partitioning(warehouse, layers):
    orders = [order("o0", purchased="2023-12-31 23:59:59"), order()]
    load_gold(warehouse, layers(orders=orders, order_items=[item("o0"), item()]))
    load_fact(warehouse, layers(order_items=[item(position=2)]))
    fact = warehouse.table("fact_order_items")
    rows_before = row_multiset(fact.read())
    assert fact.compact() == 3
    assert row_multiset(fact.read()) == rows_before
    assert [file.split("/")[1][-4:] for file in fact.version().files] == [
        "2023",
        "2024",
    ]


def test_resolved_fact_uses_latest_customer_id_per_person(warehouse, layers):
    for ids in (["c1"], ["c1", "c2"]):
        silver = layers(customers=[make_customer(customer_id) for customer_id in ids])
        load_dimensions(warehouse, silver)
        load_resolved_fact(warehouse, silver)
        resolved = read_fact_items(warehouse, "fact_resolved_customers")
        assert_rows(resolved.select("ordered_as", "customer_id"), [("c1", ids[-1])])
