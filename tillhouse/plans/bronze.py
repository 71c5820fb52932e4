"""Bronze layer: raw source copies. Orders load incrementally by watermark; the rest are overwritten."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from tillhouse.catalog import SOURCES, content_columns
from tillhouse.functions.times import readable_time, timestamp_ntz_literal
from tillhouse.operators.watermark import is_past, past_watermark, unseen_lines
from tillhouse.plans.loads import NO_RETRIES, Retries, load_tables
from tillhouse.session import materialize
from tillhouse.sources.csv_files import REJECTED
from tillhouse.sources.csv_records import parse_records
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.table import Table, TableVersion
from tillhouse.storage.warehouse import Warehouse

WATERMARK_COLUMN = "order_purchase_timestamp"

# Unbounded lookback: recovers all late-arriving rows by comparing the full file with the full table.
ALL_HISTORY = timedelta.max


class SourceDelivery(Protocol):
    """The source files for one run, such as a `CsvDelivery` or Parquet `Extracts`."""

    def lines(self, source: str) -> DataFrame:
        """Return the source's rows with its declared columns, plus any added by `read_csv`."""


def ingest_all(
    warehouse: Warehouse,
    delivery: SourceDelivery,
    sources: Iterable[str] = tuple(SOURCES),
    retries: Retries = NO_RETRIES,
    lookback: timedelta | None = None,
) -> None:
    """Load the Bronze table for each source. `lookback` is passed to `ingest_new_orders`."""

    def ingest_table(table_name: str) -> LoadAttempt:
        source = table_name.removeprefix("bronze_")
        if source == "orders":
            return ingest_new_orders(warehouse, delivery, lookback=lookback)
        return refresh_source(warehouse, delivery, source)

    load_tables(
        warehouse, (f"bronze_{source}" for source in sources), ingest_table, retries
    )


def refresh_source(
    warehouse: Warehouse, delivery: SourceDelivery, source: str
) -> LoadAttempt:
    """Overwrite a source's Bronze and quarantine tables with the delivered rows."""
    table = warehouse.table(f"bronze_{source}")
    with warehouse.run_log.attempt(table.spec.name) as attempt:
        _write_bronze(
            warehouse,
            attempt,
            replace(table.version(), files=()),
            delivery.lines(source),
        )
    return attempt


def append_lines(warehouse: Warehouse, source: str, lines: DataFrame) -> LoadAttempt:
    """Append new rows to a source's Bronze table and quarantine the rejected ones."""
    table = warehouse.table(f"bronze_{source}")
    with warehouse.run_log.attempt(table.spec.name) as attempt:
        _write_bronze(warehouse, attempt, table.version(), lines, whole_file=False)
    return attempt


def ingest_new_orders(
    warehouse: Warehouse,
    delivery: SourceDelivery,
    *,
    first_watermark: datetime | None = None,
    lookback: timedelta | None = None,
) -> LoadAttempt:
    """Append incoming orders whose purchase timestamp is after the stored watermark.

    Without a watermark, all rows are appended. `first_watermark` is used until one is stored,
    which supports migrating from an earlier installation.

    By default, late-arriving orders fall behind the watermark and are dropped. With `lookback`,
    rows purchased within that interval before the watermark are also appended, unless already
    stored. The run log then records how many more rows the file has than the table before that
    window. `ALL_HISTORY` covers every row, including those without a parseable timestamp.
    """
    table = warehouse.table("bronze_orders")
    with warehouse.run_log.attempt(table.spec.name) as attempt:
        base = table.version()
        base = replace(base, watermark=base.watermark or first_watermark)
        lines, cutoff = delivery.lines("orders"), base.watermark
        if lookback and cutoff:
            cutoff = None if lookback == ALL_HISTORY else cutoff - lookback

        def filter_new_orders(df: DataFrame) -> DataFrame:
            recent_df = past_watermark(df, WATERMARK_COLUMN, cutoff)
            if not lookback:
                return recent_df
            existing_df = past_watermark(table.read(base), WATERMARK_COLUMN, cutoff)
            # Materialize first: Spark prunes an empty join side along with its observed metrics.
            return unseen_lines(
                materialize(recent_df), existing_df, content_columns("orders")
            )

        if lookback and cutoff:
            missed_count = _count_behind_watermark(
                lines, cutoff
            ) - _count_behind_watermark(table.read(base), cutoff)
            attempt.rows_left_out = max(missed_count, 0)
        _write_bronze(warehouse, attempt, base, lines, filter_new_orders)
    return attempt


def refresh_sellers_from_records(
    warehouse: Warehouse, records: DataFrame
) -> LoadAttempt:
    """Overwrite Bronze sellers with the well-formed CSV records and quarantine the malformed ones."""
    with warehouse.run_log.attempt("bronze_sellers") as attempt:
        parsed_df = parse_records(records, "sellers")
        warehouse.table("quarantine_seller_records").replace(
            parsed_df.filter("malformed")
        )
        valid_df = parsed_df.filter("NOT malformed")
        attempt.rows_loaded = warehouse.table("bronze_sellers").replace(valid_df)
    return attempt


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Filter out rejected rows, leaving those that can be written to Bronze."""
    return (
        lines.filter(isnull(REJECTED)).drop(REJECTED)
        if REJECTED in lines.columns
        else lines
    )


def _write_bronze(
    warehouse: Warehouse,
    attempt: LoadAttempt,
    base: TableVersion,
    lines: DataFrame,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    whole_file: bool = True,
) -> None:
    """Append the filtered rows to `base`, quarantine rejected rows and record metrics on `attempt`.

    Orders and their watermark are committed atomically, so a retry after a crash cannot append
    duplicates. The watermark never decreases.
    """
    table = warehouse.table(attempt.table_name)
    reject_metrics = Observation()
    watermark_metrics = Observation()
    has_rejected_col = REJECTED in lines.columns
    df = (
        lines.observe(reject_metrics, count(REJECTED).alias("rejected"))
        if has_rejected_col
        else lines
    )
    has_watermark_col = WATERMARK_COLUMN in lines.columns
    purchase_ts = (
        readable_time(WATERMARK_COLUMN)
        if has_watermark_col
        else timestamp_ntz_literal(None)
    )
    max_purchase_ts = F.max(purchase_ts).cast("string").alias("latest")
    staged = table.stage(
        row_filter(accepted_lines(df)).observe(watermark_metrics, max_purchase_ts), base
    )

    rejected_count = reject_metrics.get["rejected"] if has_rejected_col else 0
    _write_quarantine(
        warehouse.table(f"quarantine_{table.spec.name}"),
        lines,
        rejected_count,
        whole_file,
    )
    batch_watermark = watermark_metrics.get["latest"]
    watermarks = [
        base.watermark,
        batch_watermark and datetime.fromisoformat(batch_watermark),
    ]
    watermark = max(filter(None, watermarks), default=None)
    table.publish(replace(base.swap(staged.files), watermark=watermark))
    attempt.rows_loaded, attempt.watermark_value = staged.rows, watermark
    attempt.rows_left_out += rejected_count


def _write_quarantine(
    quarantine: Table, lines: DataFrame, rejected_count: int, whole_file: bool
) -> None:
    """Write rejected rows: overwrite the quarantine for a full file, otherwise append once per batch."""
    if rejected_count:
        rejected_df = lines.filter(isnotnull(REJECTED)).select(
            col(REJECTED).alias("cells")
        )
        if whole_file:
            quarantine.replace(rejected_df)
        elif not quarantine.holds_batch():
            quarantine.append(rejected_df)
    elif whole_file and (base := quarantine.version()).files:
        quarantine.publish(replace(base, files=()))


def _count_behind_watermark(lines: DataFrame, cutoff: datetime) -> int:
    return accepted_lines(lines).filter(~is_past(WATERMARK_COLUMN, cutoff)).count()
