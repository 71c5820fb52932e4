"""Streaming load of order items into the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import FACT
from tillhouse.operators.joins import KeySet
from tillhouse.plans.fact import ITEM_QUARANTINE
from tillhouse.plans.matching import (
    FactInputs,
    fact_rows,
    match_item_versions,
    find_invalid_items,
    deduplicate_item_versions,
)
from tillhouse.plans.silver import clean_order_items
from tillhouse.plans.star import NATURAL_IDS, with_attributes
from tillhouse.session import PARQUET_CODEC, materialize_counted, run_concurrently
from tillhouse.sources.csv_files import fail_on_rejected
from tillhouse.storage.upsert import find_rows, read_join_candidates, upsert
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.runner import load_batch, start_file_stream


def start_fact_items(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Join incoming items to stored orders, payments and dimensions, and upsert the fact table.

    When an item is redelivered, its highest-ranked version replaces the entire stored row, so the
    result is independent of arrival order. Items that would violate a constraint are quarantined.

    A small batch fully reads only the files containing its orders, and shuffles only the rows it
    needs. A batch with too many keys to broadcast shuffles each stored table once to find them.
    """
    return start_file_stream(warehouse, inbox, FACT.name, ["order_items"], _load_items)


def _load_items(target: Warehouse, lines: Mapping[str, DataFrame]) -> None:
    accepted = fail_on_rejected(lines["order_items"], "order_items")
    items, count = materialize_counted(clean_order_items(accepted), PARQUET_CODEC)
    order_ids = KeySet(items[["order_id"]], count)
    item_keys = KeySet(items.select(*FACT.key), count)
    silver_readers = [
        lambda: find_rows(target.table("silver_orders"), order_ids),
        lambda: read_join_candidates(target.table("silver_payments"), order_ids),
    ]
    inputs = FactInputs.for_batch(
        items, *run_concurrently(target.spark, silver_readers), target
    )

    def deduplicate_with_existing(
        existing_rows: DataFrame, existing_count: int
    ) -> DataFrame:
        if not existing_count:
            return fact_rows(inputs)
        versions = match_item_versions(inputs)
        existing_versions = with_attributes(
            existing_rows, target, NATURAL_IDS, at_most=existing_count
        )
        return deduplicate_item_versions(
            versions.unionByName(existing_versions.select(*versions.columns))
        )

    def load_fact() -> None:
        with target.run_log.attempt(FACT.name) as attempt:
            stored = find_rows(target.table(FACT.name), item_keys)
            existing_rows, existing_count = materialize_counted(stored, PARQUET_CODEC)
            deduplicated = deduplicate_with_existing(existing_rows, existing_count)
            result = upsert(
                target,
                FACT.name,
                deduplicated,
                updatable=FACT.attributes,
                stored=existing_rows,
            )
            attempt.rows_loaded = result.offered

    def quarantine_invalid_items() -> None:
        target.table(ITEM_QUARANTINE).append(find_invalid_items(inputs))

    load_batch(
        target, {FACT.name: load_fact}, {ITEM_QUARANTINE: quarantine_invalid_items}
    )
