"""End-to-end streaming load of orders, items and payments through to the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import FACT
from tillhouse.operators.joins import KeySet, union_all
from tillhouse.plans.bronze import accepted_lines, append_lines
from tillhouse.plans.fact import ITEM_QUARANTINE
from tillhouse.plans.matching import FactInputs, fact_rows, find_invalid_items
from tillhouse.plans.silver import clean_order_items, clean_orders, clean_payments
from tillhouse.session import PARQUET_CODEC, materialize, run_concurrently
from tillhouse.storage.upsert import (
    find_rows,
    replace_rows,
    read_join_candidates,
    upsert,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.runner import load_batch, start_file_stream

STREAMED_SOURCES = ("orders", "order_items", "payments")


def stream_warehouse(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `start_warehouse_run` on the given folders; see `Inbox` for `interval`."""
    return start_warehouse_run(
        Warehouse(spark, warehouse_folder), Inbox(source_folder, interval)
    )


def start_warehouse_run(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Update the three sources' Bronze and Silver tables, and the fact table, as files arrive.

    Dimensions must be loaded first. Every order referenced in a batch is recomputed from all its
    stored rows, so rows may arrive out of order and arbitrarily late. After each batch, the fact
    table matches an initial load of all rows received so far. No quality gate is applied.
    """
    return start_file_stream(
        warehouse, inbox, "warehouse_run", STREAMED_SOURCES, _load_layers
    )


def _load_layers(target: Warehouse, arrived: Mapping[str, DataFrame]) -> None:
    spark = target.spark
    lines = run_concurrently(
        spark,
        (
            partial(materialize, arrived[name], PARQUET_CODEC)
            for name in STREAMED_SOURCES
        ),
    )
    orders, items, payments = map(accepted_lines, lines)
    order_ids = union_all(rows.select("order_id") for rows in (orders, items, payments))
    affected_keys = KeySet.of(order_ids, "order_id")

    def read_affected_rows(name: str) -> DataFrame:
        return find_rows(target.table(name), affected_keys)

    def read_candidates(name: str) -> DataFrame:
        return read_join_candidates(target.table(name), affected_keys)

    @cache
    def get_fact_inputs() -> FactInputs:
        silver_readers = [
            partial(read_affected_rows, "silver_order_items"),
            partial(read_affected_rows, "silver_orders"),
            partial(read_candidates, "silver_payments"),
        ]
        return FactInputs.for_batch(*run_concurrently(spark, silver_readers), target)

    def append_to_table(name: str, rows: DataFrame) -> None:
        with target.run_log.attempt(name) as attempt:
            attempt.rows_loaded = target.table(name).append(rows)

    def upsert_to_table(name: str, rows: DataFrame) -> None:
        columns = target.table(name).spec.attributes
        with target.run_log.attempt(name) as attempt:
            result = upsert(
                target, name, rows, updatable=columns, stored=read_candidates(name)
            )
            attempt.rows_loaded = result.offered

    def update_payment_totals() -> None:
        upsert_to_table(
            "silver_payments", clean_payments(read_affected_rows("bronze_payments"))
        )

    def quarantine_invalid_items() -> None:
        replace_rows(
            target.table(ITEM_QUARANTINE),
            affected_keys,
            find_invalid_items(get_fact_inputs()),
        )

    load_batch(
        target,
        {
            f"bronze_{source}": partial(append_lines, target, source, rows)
            for source, rows in zip(STREAMED_SOURCES, lines)
        },
        {
            "silver_orders": partial(
                append_to_table, "silver_orders", clean_orders(orders)
            ),
            "silver_order_items": partial(
                append_to_table, "silver_order_items", clean_order_items(items)
            ),
            "silver_payments": update_payment_totals,
        },
        {FACT.name: lambda: upsert_to_table(FACT.name, fact_rows(get_fact_inputs()))},
        {ITEM_QUARANTINE: quarantine_invalid_items},
    )
