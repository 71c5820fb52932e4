"""Tests for bronze ingestion: watermarks, publish failures, retries and quarantine."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.samples import item, order, make_payment, write_source_csvs
from tests.support import assert_rows, inject_publish_failure, make_df
from tillhouse.monitoring.runs import build_attempt_history
from tillhouse.plans import loads
from tillhouse.plans.bronze import (
    ALL_HISTORY,
    ingest_all,
    ingest_new_orders,
    refresh_sellers_from_records,
    refresh_source,
)
from tillhouse.sources.csv_files import CsvDelivery

MARCH, APRIL, MAY = (datetime(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def ingest(spark, warehouse, tmp_path):
    """Return a function that ingests an orders file with the given IDs and purchase timestamps."""

    def load(purchases: dict, **options):
        rows = [
            order(order_id, purchased=str(timestamp))
            for order_id, timestamp in purchases.items()
        ]
        delivery = CsvDelivery(spark, write_source_csvs(tmp_path, {"orders": rows}))
        attempt = ingest_new_orders(warehouse, delivery, **options)
        return attempt.rows_loaded, attempt.watermark_value

    return load


def test_watermark_is_unset_without_valid_timestamps(ingest):
    assert [ingest({}), ingest({"a": "bad"}), ingest({"a": "bad"})] == [
        (0, None),
        *[(1, None)] * 2,
    ]


def test_initial_watermark_applies_until_one_is_stored(ingest):
    assert ingest({"a": MARCH}, first_watermark=APRIL) == (0, APRIL)
    assert ingest({"b": APRIL, "c": MAY}, first_watermark=MARCH) == (1, MAY)


def test_lookback_ingests_late_orders_once(warehouse, ingest):
    ingest({"a": MAY})
    purchases = {
        "a": MAY,
        "equal": MAY,
        "late": APRIL + timedelta(seconds=1),
        "too late": APRIL,
    }
    assert [ingest(purchases, lookback=MAY - APRIL) for _ in range(2)] == [
        (2, MAY),
        (0, MAY),
    ]
    assert_rows(
        warehouse.read("bronze_orders").select("order_id"),
        [("a",), ("equal",), ("late",)],
    )


def test_lookback_counts_skipped_rows_and_all_history_backfills_them(warehouse, ingest):
    ingest({"old": MARCH, "a": MAY})
    purchases = {"old": MARCH, "a": MAY, "too late": MARCH, "unreadable": "bad"}
    assert ingest(purchases, lookback=MAY - APRIL) == (0, MAY)
    assert [ingest(purchases, lookback=ALL_HISTORY) for _ in range(2)] == [
        (2, MAY),
        (0, MAY),
    ]
    attempts = warehouse.run_log.read().orderBy("run_started_at").collect()
    assert [attempt.rows_left_out for attempt in attempts] == [0, 2, 0, 0]
    assert_rows(
        warehouse.read("bronze_orders").select("order_id"),
        [(order_id,) for order_id in purchases],
    )


def test_rows_with_invalid_integers_are_quarantined_until_file_is_fixed(
    spark, warehouse, tmp_path
):
    def refresh(*positions: str):
        folder = write_source_csvs(
            tmp_path, {"order_items": [item(position=n) for n in positions]}
        )
        attempt = refresh_source(warehouse, CsvDelivery(spark, folder), "order_items")
        return attempt.rows_loaded, attempt.rows_left_out

    # The spelled-out item position is synthetic test data.
    assert refresh("1.0", "two", "NA") == (2, 1)
    assert_rows(
        warehouse.read("bronze_order_items").select("order_item_id"), [(1,), (None,)]
    )
    quarantined_df = warehouse.read("quarantine_bronze_order_items")
    assert_rows(
        quarantined_df.selectExpr("cells.order_item_id", "cells.price"), [("two", "10")]
    )
    assert refresh("1.0", "2") == (2, 0)
    assert warehouse.read("quarantine_bronze_order_items").isEmpty()


def test_subsecond_watermark_does_not_skip_next_second(ingest):
    purchases = {"same": APRIL, "next": APRIL + timedelta(seconds=1)}
    watermark = APRIL + timedelta(milliseconds=500)
    assert ingest(purchases, first_watermark=watermark) == (1, purchases["next"])


@pytest.mark.parametrize("published", [False, True])
def test_retry_after_crash_appends_each_order_once(warehouse, ingest, published):
    ingest({"a": MARCH})
    with inject_publish_failure("bronze_orders", published), pytest.raises(OSError):
        ingest({"a": MARCH, "b": APRIL})
    assert ingest({"a": MARCH, "b": APRIL}) == (0 if published else 1, APRIL)
    assert_rows(warehouse.read("bronze_orders").select("order_id"), [("a",), ("b",)])
    assert_rows(
        build_attempt_history(warehouse.run_log.read()).select("attempt", "status"),
        [(1, "success"), (2, "failed"), (3, "success")],
    )


def test_load_retries_until_file_arrives(spark, warehouse, tmp_path, monkeypatch):
    delays = []

    def fake_sleep(seconds):
        delays.append(seconds)
        if len(delays) == 2:
            write_source_csvs(tmp_path, {"payments": [make_payment()]})

    monkeypatch.setattr(loads, "sleep", fake_sleep)
    ingest_all(
        warehouse, CsvDelivery(spark, str(tmp_path)), ["payments"], loads.Retries()
    )
    assert delays == [300, 300]
    assert_rows(
        build_attempt_history(warehouse.run_log.read()).select(
            "attempt", "rows_loaded", "has_error"
        ),
        [(1, 0, True), (2, 0, True), (3, 1, False)],
    )


def test_exhausted_retries_fail_layer_without_blocking_other_tables(
    spark, warehouse, tmp_path
):
    delivery = CsvDelivery(spark, write_source_csvs(tmp_path, {"orders": [order()]}))
    with pytest.raises(Exception, match="payments.csv"):
        ingest_all(
            warehouse,
            delivery,
            ["payments", "orders"],
            loads.Retries(1, wait_seconds=0),
        )
    assert_rows(
        warehouse.run_log.read().select("table_name", "status"),
        [("bronze_orders", "success"), *[("bronze_payments", "failed")] * 2],
    )


def test_malformed_seller_records_are_quarantined_with_raw_text(spark, warehouse):
    # The record with the unclosed quote is synthetic test data.
    records_df = make_df(
        spark, [(1, "s1,01409,alba,AA"), (2, '"s2,1')], "line_no long, csv_text string"
    )
    assert refresh_sellers_from_records(warehouse, records_df).rows_loaded == 1
    assert_rows(warehouse.read("bronze_sellers"), [(1, "s1", "01409", "alba", "AA")])
    assert_rows(warehouse.read("quarantine_seller_records"), [(2, '"s2,1')])
