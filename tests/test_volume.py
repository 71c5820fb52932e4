"""Tests for the shuffle and write volume of loads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.samples import make_customer, item, order, make_payment
from tests.support import (
    assert_rows,
    row_multiset,
    make_df,
    plan,
    recorded_plans,
    settings,
    get_shuffle_columns,
)
from tillhouse.operators.joins import KeySet, lookup_join
from tillhouse.operators.keys import find_duplicate_keys
from tillhouse.operators.merge import compare_contents
from tillhouse.operators.sieve import CANDIDATE, mark_key_candidates, anti_join_keys
from tillhouse.plans.dimensions import load_dimension, load_dimensions
from tillhouse.plans.fact import load_fact_strictly, load_gold, reload_fact_years
from tillhouse.plans.matching import (
    FactInputs,
    fact_rows,
    match_item_versions,
    match_items_to_persons,
    match_items_unvalidated,
    find_invalid_items,
    deduplicate_item_versions,
)
from tillhouse.plans.star import NATURAL_IDS, read_fact_items, with_attributes
from tillhouse.plans.summary import refresh_seller_sales
from tillhouse.quality.drift import find_stale_items
from tillhouse.session import PARQUET_CODEC, materialize
from tillhouse.sources.extracts import CorrectedExtracts
from tillhouse.storage.upsert import ConstraintError, find_rows, upsert


@pytest.fixture(autouse=True)
def like_large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_keys(monkeypatch):
    """Set the key broadcast threshold to zero to simulate a large key set."""
    monkeypatch.setattr("tillhouse.operators.joins.BROADCAST_KEYS", 0)


def test_large_key_set_lookup_shuffles_table_and_keys_once(
    spark, warehouse, layers, many_keys
):
    orders_table = warehouse.table("silver_orders")
    orders_table.replace(layers(orders=[order("a"), order("b")]).read("silver_orders"))
    keys = KeySet.of(
        make_df(spark, [("b",), ("b",), ("c",), (None,)], "order_id string"), "order_id"
    )
    with recorded_plans(spark) as plans:
        assert_rows(find_rows(orders_table, keys).select("order_id"), [("b",)])
    assert len(get_shuffle_columns(*plans)) == 2


@pytest.mark.parametrize(("words", "most_candidates"), [(2**18, 510), (1, 5001)])
def test_bloom_filter_prunes_most_rows_and_anti_join_is_exact_when_saturated(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr("tillhouse.operators.sieve.SIEVE_WORDS", words)
    df = spark.range(5001).selectExpr("string(nullif(id DIV 2, 2500)) AS key", "id")
    keys_df = df.filter("id % 20 = 0").select("key")
    assert (
        500
        <= mark_key_candidates(df, keys_df).filter(CANDIDATE).count()
        <= most_candidates
    )
    assert row_multiset(anti_join_keys(df, keys_df)) == row_multiset(
        df.join(keys_df, "key", "left_anti")
    )


def test_large_batch_shuffles_dimension_once(sample_warehouse, many_keys):
    fact_df = sample_warehouse.read("fact_order_items")
    enriched_df = with_attributes(
        fact_df, sample_warehouse, ["seller_id"], at_most=fact_df.count()
    )
    assert len(get_shuffle_columns(plan(enriched_df))) == 2


def test_tables_and_intermediate_data_compress_below_raw_id_size(spark, warehouse):
    table = warehouse.table("bronze_category_translation")
    id_exprs = (f"md5(id || '{name}') AS {name}" for name in table.spec.columns)
    df = spark.range(5000, numPartitions=1).selectExpr(*id_exprs)
    table.replace(df)
    for stored_df in (table.read(), materialize(df, PARQUET_CODEC)):
        (file_size,) = (
            spark.read.parquet(*stored_df.inputFiles())
            .select("_metadata.file_size")
            .first()
        )
        assert file_size < 0.7 * 5000 * 32 * len(df.columns)


def test_compare_contents_joins_only_rows_in_differing_buckets(spark):
    common_rows = [(str(number), "x") for number in range(100)]
    left_df = make_df(
        spark,
        [*common_rows, ("a", None), (None, None), (None, None)],
        "a string, b string",
    )
    right_df = make_df(
        spark, [*common_rows, (None, "a"), (None, None)], "a string, b string"
    )
    assert "BroadcastHashJoin LeftSemi" in plan(compare_contents(left_df, right_df))
    assert_rows(compare_contents(left_df, right_df), [(103, 102, 3)])
    assert_rows(compare_contents(left_df, left_df), [(103, 103, 0)])


def test_item_order_join_does_not_shuffle_product_or_seller_ids(sample_warehouse):
    inputs = FactInputs.keyed(sample_warehouse, sample_warehouse)
    fact_df = fact_rows(inputs)
    (keyed_shuffle,) = (
        cols
        for cols in get_shuffle_columns(plan(fact_df))
        if {"product_key", "seller_key"} <= cols
    )
    assert not keyed_shuffle & {"product_id", "seller_id"}
    assert row_multiset(fact_df) == row_multiset(
        deduplicate_item_versions(match_item_versions(inputs)), *fact_df.columns
    )


def test_strict_load_shuffles_only_fact_columns(spark, warehouse, layers):
    silver = layers()
    load_dimensions(warehouse, silver)
    batch = match_items_unvalidated(FactInputs.keyed(silver, warehouse))
    with recorded_plans(spark) as plans:
        assert load_fact_strictly(warehouse, batch) == (1, 0, 0, 0)
    keyed_shuffles = [
        cols
        for cols in get_shuffle_columns(*plans)
        if {"product_key", "seller_key"} <= cols
    ]
    assert keyed_shuffles and not any(
        cols & set(NATURAL_IDS) for cols in keyed_shuffles
    )


def test_items_of_uncorrected_orders_stay_in_input_partition(spark, sample_folder):
    items_df = CorrectedExtracts(spark, sample_folder).lines("order_items")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_partition = row_multiset(items_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) > 0.8 * rows_per_partition.total()


def test_items_are_not_reshuffled_after_customer_resolution(warehouse, layers):
    silver = layers(customers=[make_customer("c1"), make_customer("c2")])
    load_dimensions(warehouse, silver)
    resolved_df = match_items_to_persons(FactInputs.keyed(silver, warehouse), silver)
    assert re.search(r"Join|Exchange", plan(resolved_df))[0] == "Join"
    enriched_df = with_attributes(resolved_df, warehouse, ["customer_id"])
    assert_rows(enriched_df.select("ordered_as", "customer_id"), [("c1", "c2")])


def test_joining_three_natural_ids_shuffles_fact_twice(sample_warehouse):
    items_df = read_fact_items(sample_warehouse)
    fact_df = sample_warehouse.read("fact_order_items")
    assert sum("order_id" in cols for cols in get_shuffle_columns(plan(items_df))) == 2
    assert row_multiset(items_df) == row_multiset(
        with_attributes(fact_df, sample_warehouse, NATURAL_IDS), *items_df.columns
    )


def test_year_reload_avoids_sort_merge_semi_and_anti_joins(spark, warehouse, layers):
    orders = [order("o0", purchased="2023-12-31 23:59:59"), order()]
    load_gold(warehouse, layers(orders=orders, order_items=[item("o0"), item()]))
    updated_items = [item("o0", price="99"), item("o0", 2), item(price="99")]
    with pytest.MonkeyPatch.context() as patch, recorded_plans(spark) as plans:
        # Make every order pass the Bloom filter; the other year must still remain unchanged.
        patch.setattr("tillhouse.operators.sieve._MASK", "0L")
        result = reload_fact_years(
            warehouse, [2024], layers(orders=orders, order_items=updated_items)
        )
    assert not re.search(r"SortMergeJoin Left(Semi|Anti)", "".join(plans))
    assert result.rows_loaded == 1
    assert_rows(
        warehouse.read("fact_order_items")[["order_id", "price"]],
        [("o0", 10), ("o1", 99)],
    )


def test_duplicate_keys_are_prefiltered_by_hash_and_counted_exactly(spark):
    # The first two keys differ, but have the same hash.
    keys = [
        ("a", None),
        (None, "a"),
        ("b", "c"),
        ("b", "c"),
        (None, None),
        (None, None),
    ]
    duplicates_df = find_duplicate_keys(
        make_df(spark, keys, "x string, y string"), ["x", "y"]
    )
    assert not get_shuffle_columns(plan(duplicates_df))[0] & {"x", "y"}
    assert_rows(duplicates_df, [("b", "c", 2), (None, None, 2)])


def test_find_invalid_items_does_not_shuffle_items(spark, sample_warehouse):
    with recorded_plans(spark) as plans:
        assert find_invalid_items(
            FactInputs.keyed(sample_warehouse, sample_warehouse)
        ).collect()
    assert not any(
        "price" in cols or "order_date_key" in cols
        for cols in get_shuffle_columns(*plans)
    )


def test_initial_fact_load_shuffles_only_for_write_and_still_rejects_duplicates(
    spark, warehouse, layers
):
    silver = layers(order_items=[item(), item(position=2)])
    load_dimensions(warehouse, silver)
    valid_df = materialize(fact_rows(FactInputs.keyed(silver, warehouse)))
    null_key_df = valid_df.withColumn("order_item_id", lit(None))
    invalid_df = valid_df.union(valid_df.filter("order_item_id = 1")).union(null_key_df)
    with pytest.raises(
        ConstraintError, match="2 rows with a null key; 1 repeated keys"
    ):
        upsert(warehouse, "fact_order_items", invalid_df)
    assert warehouse.read("fact_order_items").isEmpty()
    with recorded_plans(spark) as plans:
        assert upsert(warehouse, "fact_order_items", valid_df).inserted == 2
    assert not get_shuffle_columns(plans[0])


def test_changed_days_are_detected_without_shuffling_fact_table(
    spark, warehouse, layers
):
    orders = [order("o0", purchased="2024-01-01 10:00:00"), order()]
    load_gold(warehouse, layers(orders=orders, order_items=[item("o0"), item()]))
    refresh_seller_sales(warehouse)
    fact_table = warehouse.table("fact_order_items")
    fact_table.replace(
        fact_table.read().withColumn("price", expr("IF(order_id = 'o0', 99, price)"))
    )
    with recorded_plans(spark) as plans:
        assert refresh_seller_sales(warehouse).rows_loaded == 1
    assert not any("order_item_key" in cols for cols in get_shuffle_columns(*plans))


def test_stale_items_are_compared_by_surrogate_keys_only(warehouse, layers):
    load_gold(
        warehouse, layers(order_items=[item(), item(position=2), item(position=3)])
    )
    stale_df = find_stale_items(
        warehouse, layers(order_items=[item(), item(price="99"), item(position=3)])
    )
    keyed_shuffles = [
        cols
        for cols in get_shuffle_columns(plan(stale_df))
        if {"product_key", "seller_key"} <= cols
    ]
    assert keyed_shuffles and not any(
        cols & set(NATURAL_IDS) for cols in keyed_shuffles
    )
    assert_rows(
        stale_df.select("order_item_id", "reason"), [(1, "changed"), (2, "unmatched")]
    )


def test_initial_gold_load_shuffles_full_fact_rows_once(spark, warehouse, layers):
    with recorded_plans(spark) as plans:
        load_gold(
            warehouse, layers(order_items=[item(), item(price="99"), item(position=2)])
        )
    assert (
        sum({"price", "payment_value"} <= cols for cols in get_shuffle_columns(*plans))
        == 1
    )
    assert_rows(
        read_fact_items(warehouse).select("order_item_id", "price"), [(1, 99), (2, 10)]
    )


def test_lookup_join_shuffle_overhead_is_under_five_percent(spark):
    def measure_shuffle_bytes(joined_df) -> int:
        assert_rows(joined_df.select("id"), [(0,)])
        joined_df.collect()
        stages = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
        )
        metrics = (stages.apply(side).shuffle().metrics() for side in (0, 1))
        return sum(
            stage_metrics.apply("shuffleBytesWritten").value()
            for stage_metrics in metrics
        )

    df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "id")
    lookup_df = spark.range(1, 20_000).selectExpr("md5(string(id)) AS key")
    baseline_bytes = measure_shuffle_bytes(df.join(lookup_df, "key", "left_anti"))
    assert (
        measure_shuffle_bytes(lookup_join(df, lookup_df, "key", "left_anti"))
        < 1.05 * baseline_bytes
    )


def test_payment_totals_use_one_shuffle(layers):
    records = [
        make_payment(),
        make_payment(kind="cash"),
        make_payment(kind=None),
        make_payment("o2", kind=None),
    ]
    totals_df = (
        layers(payments=records)
        .read("silver_payments")
        .select("order_id", "payment_value")
    )
    assert len(get_shuffle_columns(plan(totals_df))) == 1
    assert_rows(totals_df, [("o1", 36)])


def test_initial_dimension_load_writes_rows_once(spark, warehouse, layers):
    silver = layers(customers=[make_customer(), make_customer("c2", "u2")])
    customers_df = silver.read("dim_customers")
    with pytest.raises(ConstraintError, match="2 repeated keys"):
        upsert(warehouse, "dim_customers", customers_df.union(customers_df))
    assert warehouse.read("dim_customers").isEmpty()
    with recorded_plans(spark) as plans:
        assert load_dimension(warehouse, "dim_customers", silver).rows_loaded == 2
    assert sum("customer_key" in plan_text for plan_text in plans) == 1
    table = warehouse.table("dim_customers")
    expected_keys = [(1, "c1"), (table.version().last_key, "c2")]
    assert_rows(table.read().select("customer_key", "customer_id"), expected_keys)
