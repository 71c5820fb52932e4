"""The run log, with one entry per table load attempt.

An attempt writes a small file when it starts and another when it ends. Concurrent loads never write
to the same file, and a crashed load remains visible as 'running'. Files are partitioned by start
date, so old partitions can be pruned on read or archived.
"""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import RUN_LOG_COLUMNS, to_ddl
from tillhouse.files import HadoopFolder
from tillhouse.operators.dedup import keep_last
from tillhouse.session import create_empty_df

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
STATUSES = ("running", "success", "failed")
_COLUMNS = {**RUN_LOG_COLUMNS, "rows_left_out": "bigint"}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class LoadAttempt:
    """A run log entry. Timestamps are in UTC.

    `rows_left_out` counts rows that a Bronze load quarantined or that predate its lookback window.
    """

    table_name: str
    id: int = field(default_factory=lambda: secrets.randbits(63))
    run_started_at: datetime = field(default_factory=_utc_now)
    run_finished_at: datetime | None = None
    status: str = "running"
    rows_loaded: int = 0
    watermark_value: datetime | None = None
    error_message: str | None = None
    rows_left_out: int = 0


@dataclass(frozen=True)
class RunLog:
    """Reads and writes the run log of a warehouse."""

    spark: SparkSession
    root: HadoopFolder

    @contextmanager
    def attempt(self, table_name: str) -> Iterator[LoadAttempt]:
        """Log a load attempt, yielding an entry for the caller to set its row count and watermark.

        Exceptions are logged with their message and re-raised.
        """
        entry = LoadAttempt(table_name)
        self.record(entry)
        try:
            yield entry
            entry.status = "success"
        except BaseException as error:
            entry.status, entry.rows_loaded, entry.watermark_value = "failed", 0, None
            entry.error_message = f"{type(error).__name__}: {error}"
            raise
        finally:
            entry.run_finished_at = _utc_now()
            self.record(entry)
            elapsed_seconds = (
                entry.run_finished_at - entry.run_started_at
            ).total_seconds()
            logger.info(
                "%s: %s, %d rows, %.1f s",
                table_name,
                entry.status,
                entry.rows_loaded,
                elapsed_seconds,
            )

    def record(self, entry: LoadAttempt) -> None:
        """Persist an attempt's current state, rejecting incomplete entries and unknown statuses."""
        if not entry.table_name or entry.run_started_at is None:
            raise ValueError("A run log entry needs a table name and a start time")
        if entry.status not in STATUSES:
            raise ValueError(
                f"Unknown status {entry.status!r}; expected one of {STATUSES}"
            )
        self.root.create_text(
            f"{RUN_LOG}/day={entry.run_started_at.date()}/{entry.id}-{entry.status}.json",
            json.dumps(asdict(entry), default=datetime.isoformat),
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Return each attempt's latest state, optionally only those started on or after `since`."""
        min_partition = f"{RUN_LOG}/day={since or ''}"
        partitions = [
            partition
            for partition in self.root.matching(f"{RUN_LOG}/day=*")
            if partition >= min_partition
        ]
        if not partitions:
            return create_empty_df(self.spark, _COLUMNS)
        states_df = self.spark.read.json(
            list(map(self.root.locate, partitions)), to_ddl(_COLUMNS)
        )
        return keep_last(states_df, ["id"], ["run_finished_at"])
