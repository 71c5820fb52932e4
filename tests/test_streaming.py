"""Test that streaming output matches batch output regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import random
import re
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    make_customer,
    make_adversarial_sources,
    item,
    order,
    write_csv,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    row_multiset,
    inject_publish_failure,
    plan,
    settings,
    run_spec_sql,
)
from tillhouse.cli import STREAMS
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.fact import load_gold
from tillhouse.plans.layers import open_tables
from tillhouse.plans.matching import FACT_SOURCES, FactInputs, find_invalid_items
from tillhouse.plans.silver import clean_all
from tillhouse.plans.star import ITEM_COLUMNS, read_fact_items
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import runner
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.run import STREAMED_SOURCES

AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a given third of the shuffled adversarial data to the landing zone."""
    records_by_source = make_adversarial_sources(seed=7)
    for records in records_by_source.values():
        random.Random(1).shuffle(records)

    def write_chunk(chunk: int, *sources: str):
        for source in sources:
            write_csv(
                tmp_path / source / f"{chunk}.csv",
                source,
                records_by_source[source][chunk::3],
            )

    return write_chunk


@pytest.mark.parametrize(
    ("name", "spec", "sources", "published"),
    [
        ("bronze_orders", "bronze_orders", ["orders"], True),
        ("live_orders", "live_orders", ["orders"], True),
        ("live_orders", "live_orders", ["orders"], False),
        ("live_daily_orders", "live_daily_orders", ["orders"], True),
        ("live_customers", "silver_customers", ["customers"], False),
        ("live_payment_totals", "live_payment_totals", ["payments"], True),
        ("live_order_payments", "live_order_payments", ["orders", "payments"], False),
    ],
)
def test_stream_recovers_after_restarts_and_crash(
    warehouse, inbox, deliver, hostile_folder, name, spec, sources, published
):
    deliver(0, *sources)
    STREAMS[name](warehouse, inbox).awaitTermination()
    deliver(1, *sources)
    with inject_publish_failure(name, published), pytest.raises(
        StreamingQueryException
    ):
        STREAMS[name](warehouse, inbox).awaitTermination()
    deliver(2, *sources)
    STREAMS[name](warehouse, inbox).awaitTermination()
    STREAMS[name](warehouse, inbox).awaitTermination()
    assert_results_equal(warehouse.read(name), run_spec_sql(hostile_folder, spec))
    assert warehouse.table(name).version().number == 3


def test_streamed_fact_matches_batch_load_and_preserves_surrogate_keys(
    spark, warehouse, inbox, deliver, hostile_folder
):
    clean_all(warehouse, open_tables(spark, hostile_folder))
    load_dimensions(warehouse)
    keys = []
    for chunk in range(3):
        deliver(chunk, "order_items")
        STREAMS["fact_order_items"](warehouse, inbox).awaitTermination()
        fact_df = warehouse.read("fact_order_items")
        keys.append(
            row_multiset(fact_df, "order_item_key", "order_id", "order_item_id")
        )
    assert keys[0] < keys[1] < keys[2]
    items_df = read_fact_items(warehouse).select(*ITEM_COLUMNS)
    assert_results_equal(items_df, run_spec_sql(hostile_folder, "fact_items"))


def test_warehouse_stream_matches_batch_run_regardless_of_arrival_order(
    spark, warehouse, inbox, deliver, hostile_folder
):
    layers = open_tables(spark, hostile_folder)
    load_dimensions(warehouse, layers)
    deliver(0, *STREAMED_SOURCES)
    deliver(1, "order_items")
    STREAMS["warehouse"](warehouse, inbox).awaitTermination()
    keys = row_multiset(
        warehouse.read("fact_order_items"),
        "order_item_key",
        "order_id",
        "order_item_id",
    )
    deliver(1, "orders")
    deliver(2, "orders", "order_items")
    with inject_publish_failure("silver_orders"), pytest.raises(
        StreamingQueryException
    ):
        STREAMS["warehouse"](warehouse, inbox).awaitTermination()
    deliver(1, "payments")
    deliver(2, "payments")
    STREAMS["warehouse"](warehouse, inbox).awaitTermination()

    items_df = read_fact_items(warehouse)
    assert_results_equal(
        items_df.select(*ITEM_COLUMNS), run_spec_sql(hostile_folder, "fact_items")
    )
    assert keys and keys < row_multiset(
        items_df, "order_item_key", "order_id", "order_item_id"
    )
    for name in (*(f"bronze_{source}" for source in STREAMED_SOURCES), *FACT_SOURCES):
        assert_results_equal(warehouse.read(name), run_spec_sql(hostile_folder, name))
    quarantined_rows = row_multiset(warehouse.read("quarantine_order_items"))
    assert quarantined_rows == row_multiset(
        find_invalid_items(FactInputs.keyed(layers, warehouse))
    )


def test_small_fact_batch_reads_only_key_columns_of_other_years_and_avoids_dimension_shuffles(
    spark, warehouse, inbox, layers, tmp_path, monkeypatch
):
    orders = [order("o0", purchased="2023-12-31 23:59:59"), order()]
    clean_all(warehouse, layers(orders=orders, order_items=[item("o0"), item()]))
    load_gold(warehouse)
    incoming_items = [item(price="99"), item(position=None)]
    write_csv(tmp_path / "order_items" / "1.csv", "order_items", incoming_items)

    plans, df_class = [], type(spark.range(0))

    def with_plan_recording(action):
        def record_and_run(df):
            plans.append((" ".join(df.inputFiles()), plan(df)))
            return action(df)

        return record_and_run

    with monkeypatch.context() as patch, settings(spark, {AUTO_BROADCAST: "-1"}):
        patch.setattr(df_class, "collect", with_plan_recording(df_class.collect))
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        STREAMS["fact_order_items"](warehouse, inbox).awaitTermination()

    (lookup_plan,) = (
        plan_text for files, plan_text in plans if "order_year=2023" in files
    )
    assert set(re.findall("struct<(.*)>", lookup_plan)) == {
        "order_id:string,order_item_id:int"
    }
    scan_consumers = [
        node
        for _, plan_text in plans
        for node in find_first_join_or_shuffle_per_scan(plan_text, "/dim_")
    ]
    assert len(scan_consumers) >= 7 and set(scan_consumers) == {
        "BroadcastHashJoin LeftSemi"
    }
    prices_df = warehouse.read("fact_order_items").select("order_id", "price")
    assert_rows(prices_df, [("o0", 10), ("o1", 99)])
    assert_rows(
        warehouse.read("quarantine_order_items").select("reason"), [("no_item_number",)]
    )


def find_first_join_or_shuffle_per_scan(plan_text: str, folder: str) -> list[str]:
    """Return the nearest join or shuffle above each scan of `folder` in a physical plan."""
    scan_ids = re.findall(
        rf"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*{folder}", plan_text
    )
    prefixes = (
        plan_text[: re.search(rf"Scan parquet +\({scan_id}\)", plan_text).start()]
        for scan_id in scan_ids
    )
    return [re.findall(r"\w+Join \w+|Exchange", prefix)[-1] for prefix in prefixes]


def test_stream_parses_csv_like_batch_load_across_multiple_tasks(
    spark, warehouse, inbox, tmp_path
):
    records = [order(order_status=status) for status in ("plain", 'a\r\n"b"') * 500]
    write_csv(tmp_path / "orders" / "part [1] 100%.csv", "orders", records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        STREAMS["bronze_orders"](warehouse, inbox).awaitTermination()
    bronze_df = warehouse.read("bronze_orders")
    assert_rows(
        bronze_df.groupBy("order_status").count(), [("plain", 500), ('a\r\n"b"', 500)]
    )
    assert len(bronze_df.inputFiles()) > 3

    # Inject a synthetic malformed record with an unclosed quote.
    header = ",".join(bronze_df.columns)
    (tmp_path / "orders" / "2.csv").write_text(f'{header}\na,c,,,,,,,"1\nb,c,,,,,,,1\n')
    with pytest.raises(StreamingQueryException, match="Malformed record"):
        STREAMS["bronze_orders"](warehouse, inbox).awaitTermination()
    (tmp_path / "orders" / "2.csv").write_bytes(
        f"{header}\na,c,,,,,,,1\r\nb,c,NA\r\n".encode()
    )
    STREAMS["bronze_orders"](warehouse, inbox).awaitTermination()
    corrected_df = warehouse.read("bronze_orders").filter("order_status IS NULL")
    assert_rows(corrected_df.select("order_id", "export_no"), [("a", 1), ("b", None)])


@pytest.mark.parametrize("name", ["bronze_orders", "live_orders"])
def test_stream_rejects_table_with_missing_checkpoint(
    spark, warehouse, inbox, tmp_path, name
):
    write_csv(tmp_path / "orders" / "1.csv", "orders", [order()])
    STREAMS[name](warehouse, inbox).awaitTermination()
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    shutil.copytree(
        warehouse.folder,
        warehouse_copy.folder,
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    write_csv(tmp_path / "orders" / "2.csv", "orders", [order("o2")])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Restore the checkpoint"):
            STREAMS[name](warehouse_copy, inbox).awaitTermination()
    assert_rows(warehouse_copy.read(name).select("order_id"), [("o1",)])


@pytest.mark.parametrize("name", ["bronze_orders", "live_orders"])
def test_stream_started_on_empty_landing_zone_ingests_new_files(
    warehouse, tmp_path, name
):
    query = STREAMS[name](warehouse, Inbox(str(tmp_path), interval="100 milliseconds"))
    try:
        write_csv(tmp_path / "upload.csv", "orders", [order()])
        (tmp_path / "upload.csv").rename(tmp_path / "orders" / "1.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.read(name).select("order_id"), [("o1",)])


def test_live_table_compaction_does_not_restore_superseded_rows(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AT_LOADS", 2)
    for number in range(4):
        records = [
            make_customer(f"c{number}"),
            make_customer("c0", f"only in {number}"),
        ]
        write_csv(tmp_path / "customers" / f"{number}.csv", "customers", records)
    STREAMS["live_customers"](
        warehouse, Inbox(str(tmp_path), files_per_batch=1)
    ).awaitTermination()
    assert warehouse.table("live_customers").version().load_count == 2
    assert_rows(
        warehouse.read("live_customers").select("customer_id", "customer_unique_id"),
        [("c3", "u1"), *(("c0", f"only in {number}") for number in range(4))],
    )
