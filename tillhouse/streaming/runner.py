"""Load file streams into warehouse tables, applying each micro-batch exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.loads import load_tables
from tillhouse.storage.table import Batch
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox, read_batch_files

# Every batch adds a load to its tables. Small loads are compacted at this threshold.
COMPACT_AT_LOADS = 50

_JOB = "stream"


class CheckpointMismatchError(RuntimeError):
    """A table is out of sync with its stream checkpoint; resuming would lose or duplicate rows."""


def start_file_stream(
    warehouse: Warehouse,
    landing_zone: Inbox,
    name: str,
    sources: Sequence[str],
    load: Callable[[Warehouse, Mapping[str, DataFrame]], object],
) -> StreamingQuery:
    """Pass each batch's rows, keyed by source, to `load`, which must call `load_batch`."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        load(
            get_batch_target(warehouse, name, files, batch_id),
            read_batch_files(files, sources),
        )

    files = landing_zone.files(warehouse.spark, sources)
    return start_query(
        files,
        landing_zone,
        warehouse.root.locate(get_checkpoint_path(name)),
        process_batch,
    )


def start_query(
    rows: DataFrame,
    landing_zone: Inbox,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass each batch's new and updated rows to `process_batch`, resuming from the checkpoint."""
    trigger = (
        {"processingTime": landing_zone.interval}
        if landing_zone.interval
        else {"availableNow": True}
    )
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def get_checkpoint_path(name: str) -> str:
    """Return a stream's checkpoint path, relative to the warehouse root."""
    return f"{name}/checkpoint"


def get_batch_target(
    warehouse: Warehouse, name: str, batch: DataFrame, batch_id: int
) -> Warehouse:
    """Return a warehouse that records the batch id and the checkpoint's query id on publish."""
    query_id = json.loads(
        warehouse.root.read_text(f"{get_checkpoint_path(name)}/metadata")
    )["id"]
    return Warehouse(
        batch.sparkSession, warehouse.folder, Batch(_JOB, f"{query_id}/{batch_id}")
    )


def load_batch(target: Warehouse, *steps: Mapping[str, Callable[[], object]]) -> None:
    """Run the loads within each step concurrently; each load publishes its table once.

    Spark may replay the last batch after a crash, so tables that committed it are skipped. Nothing
    is loaded unless every table is at this batch or the previous one, from the same checkpoint.
    """
    for loads in steps:
        for name in loads:
            _verify_batch_order(target, name)
    for loads in steps:
        load_tables(
            target, loads, lambda name: _compact_and_load(target, name, loads[name])
        )


def _compact_and_load(target: Warehouse, name: str, load: Callable[[], object]) -> None:
    table = Warehouse(target.spark, target.folder).table(name)
    if table.version().load_count >= COMPACT_AT_LOADS:
        table.compact()
    load()


def _verify_batch_order(target: Warehouse, name: str) -> None:
    query_id, _, batch_number = target.batch.id.rpartition("/")
    last_batch_id = target.table(name).version().batches.get(_JOB)
    last_query_id, _, last_batch_number = (last_batch_id or "-1").rpartition("/")
    if last_query_id not in ("", query_id) or int(batch_number) - int(
        last_batch_number
    ) not in (0, 1):
        raise CheckpointMismatchError(
            f"The last batch of {name} is {last_batch_id}, but the next one is {target.batch.id}."
            " Restore the checkpoint that belongs to this table."
        )
