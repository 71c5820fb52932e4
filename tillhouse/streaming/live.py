"""Stateful streams and the live tables they maintain.

Spark's stateful operators need the parsed rows in the stream itself, so one query parses incoming
files into Parquet and a second query streams from that output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import SOURCES, to_ddl
from tillhouse.files import HadoopFolder
from tillhouse.session import apply_default_settings
from tillhouse.sources.csv_files import fail_on_rejected
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox, read_batch_files
from tillhouse.streaming.runner import (
    get_batch_target,
    get_checkpoint_path,
    load_batch,
    start_query,
)

# Late data is always accepted, so state is never evicted and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applies one batch to the named table in a single commit, and returns the number of rows loaded.
Sink = Callable[[Warehouse, str, DataFrame], int]


@dataclass(frozen=True)
class LiveStream:
    """The two queries of a live table, managed like a single `StreamingQuery`."""

    parsing: StreamingQuery
    updating: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait for the update query to terminate. A failure of either query stops both."""
        try:
            while not self.updating.awaitTermination(1):
                if error := self.parsing.exception():
                    raise error
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Wait until the table reflects all files that have arrived."""
        self.parsing.processAllAvailable()
        self.updating.processAllAvailable()

    def stop(self) -> None:
        """Stop both queries."""
        self.parsing.stop()
        self.updating.stop()


def append_rows(warehouse: Warehouse, name: str, batch: DataFrame) -> int:
    """Sink that appends the batch's rows to the table.

    In a `latest_wins` table they supersede existing rows with the same keys. This acts as an
    upsert whose cost scales with the batch size rather than the table size.
    """
    return warehouse.table(name).append(batch)


def add_counts(warehouse: Warehouse, name: str, batch: DataFrame) -> int:
    """Sink that adds the batch's counts to the stored totals for each key."""
    spec = warehouse.table(name).spec
    totals = (
        batch.selectExpr("*", "true AS _arrived")
        .unionByName(warehouse.read(name), allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            *(F.sum(column).alias(column) for column in spec.attributes),
            expr("bool_or(_arrived) AS _arrived"),
        )
    )
    return append_rows(warehouse, name, totals.filter("_arrived"))


def start_live_table(
    warehouse: Warehouse,
    landing_zone: Inbox,
    name: str,
    sources: Sequence[str],
    transform: Callable[..., DataFrame],
    sink: Sink = append_rows,
) -> LiveStream:
    """Keep a table up to date with the result of applying `transform` to the source streams."""
    spark = warehouse.spark
    checkpoint = warehouse.root.locate(get_checkpoint_path(name))
    parsing_root = HadoopFolder(spark, f"{checkpoint}/parsing")

    def update_table(batch: DataFrame, batch_id: int) -> None:
        target = get_batch_target(warehouse, name, batch, batch_id)

        def load() -> None:
            with target.run_log.attempt(name) as attempt:
                attempt.rows_loaded = sink(target, name, batch)

        if target.table(name).holds_batch():
            # A replayed batch must still be computed, or the state store would miss it.
            batch.write.format("noop").mode("append").save()
        load_batch(target, {name: load})

    parsing_query = _start_parsing_query(spark, landing_zone, sources, parsing_root)
    if not landing_zone.interval:
        parsing_query.awaitTermination()
    streams = (
        landing_zone.reader(spark, to_ddl(SOURCES[source])).parquet(
            parsing_root.locate(f"lines/{source}/*")
        )
        for source in sources
    )
    with _temporary_defaults(spark, STATE_STORE_SETTINGS):
        return LiveStream(
            parsing_query,
            start_query(transform(*streams), landing_zone, checkpoint, update_table),
        )


def _start_parsing_query(
    spark: SparkSession,
    landing_zone: Inbox,
    sources: Sequence[str],
    parsing_root: HadoopFolder,
) -> StreamingQuery:
    """Parse each batch into one Parquet folder per source, atomically and exactly once."""

    def parse_batch(files: DataFrame, batch_id: int) -> None:
        for source, lines in read_batch_files(files, sources).items():
            output_path = f"lines/{source}/{batch_id}"
            staging_path = f"drafts/{uuid.uuid4().hex}"
            if not parsing_root.exists(output_path):
                fail_on_rejected(lines, source).write.parquet(
                    parsing_root.locate(staging_path)
                )
                parsing_root.create_folder(f"lines/{source}")
                parsing_root.promote(staging_path, output_path)

    return start_query(
        landing_zone.files(spark, sources),
        landing_zone,
        parsing_root.location,
        parse_batch,
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings; a stream copies them when it starts."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)
