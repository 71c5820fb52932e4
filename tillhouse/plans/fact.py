"""Load the order item fact table and orchestrate the Gold layer load."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from tillhouse.catalog import FACT, RESOLVED_FACT
from tillhouse.plans.dimensions import load_dimensions
from tillhouse.plans.loads import NO_RETRIES, Retries, load_tables
from tillhouse.plans.matching import (
    FactInputs,
    fact_rows,
    match_items_to_persons,
    find_invalid_items,
)
from tillhouse.session import PARQUET_CODEC, materialize, run_concurrently
from tillhouse.sources.calendar import in_calendar
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.upsert import (
    ConstraintError,
    replace_partitions,
    restate,
    upsert,
)
from tillhouse.storage.warehouse import TableProvider, Warehouse

ITEM_QUARANTINE = "quarantine_order_items"


class BatchAudit(NamedTuple):
    """Row count and constraint violation counts for a batch of fact rows."""

    batch_rows: int
    null_key_rows: int
    bad_date_rows: int
    repeated_keys: int


class BatchRejectedError(ConstraintError):
    """Raised when a strict load rejects a batch. `audit` holds the violation counts."""

    def __init__(self, audit: BatchAudit):
        self.audit = audit
        super().__init__(
            FACT.name,
            {
                "rows with a null key": audit.null_key_rows,
                "rows dated outside the calendar": audit.bad_date_rows,
                "repeated keys": audit.repeated_keys,
            },
        )


def load_gold(
    warehouse: Warehouse,
    silver: TableProvider | None = None,
    retries: Retries = NO_RETRIES,
) -> None:
    """Upsert the dimensions and then the fact table from `silver` (default: the warehouse)."""
    load_dimensions(warehouse, silver, retries)
    load_tables(warehouse, [FACT.name], lambda _: load_fact(warehouse, silver), retries)


def load_fact(warehouse: Warehouse, silver: TableProvider | None = None) -> LoadAttempt:
    """Upsert the matched items and quarantine those that would violate a constraint.

    For existing items, only the status, payment total and delivery delay are updated. Prices, date
    and dimension keys keep their original values.
    """
    return _load_matched_items(warehouse, silver or warehouse, upsert)


def restate_fact(
    warehouse: Warehouse, silver: TableProvider | None = None
) -> LoadAttempt:
    """Restate the fact table to match an initial load of `silver`, preserving surrogate keys.

    Across all years at once, every column is overwritten, items no longer in the source are deleted
    and items whose date changed are moved. Only files containing affected items are rewritten, and
    deleted keys are never reused.
    """
    return _load_matched_items(warehouse, silver or warehouse, restate)


def load_resolved_fact(
    warehouse: Warehouse, layers: TableProvider | None = None
) -> LoadAttempt:
    """Upsert the fact table variant that includes orders placed under superseded customer IDs.

    A person's surviving ID changes as they place new orders, so existing items are updated to match.
    """
    layers = layers or warehouse
    with warehouse.run_log.attempt(RESOLVED_FACT.name) as attempt:
        resolved_df = match_items_to_persons(
            FactInputs.keyed(layers, warehouse), layers
        )
        attempt.rows_loaded = upsert(warehouse, RESOLVED_FACT.name, resolved_df).offered
    return attempt


def reload_fact_years(
    warehouse: Warehouse, years: Collection[int], silver: TableProvider | None = None
) -> LoadAttempt:
    """Atomically rebuild the given year partitions from Silver, leaving other years' files untouched.

    An item whose date now falls in another year moves to that partition and keeps its surrogate key.
    """
    with warehouse.run_log.attempt(FACT.name) as attempt:
        inputs = FactInputs.keyed(silver or warehouse, warehouse)
        # An order's highest-ranked version determines its year, so rank all versions of these orders.
        orders_in_years = inputs.orders.filter(
            year("order_purchase_timestamp").isin(*years)
        )
        fact_df = warehouse.table(FACT.name).read(extras=True)
        existing_df = fact_df.filter(col("order_year").isin(*years))
        rebuilt_df = fact_rows(
            inputs.for_orders(
                orders_in_years[["order_id"]].union(existing_df[["order_id"]])
            )
        )
        attempt.rows_loaded = replace_partitions(
            warehouse, FACT.name, years, rebuilt_df
        ).offered
    return attempt


def load_fact_strictly(warehouse: Warehouse, batch_df: DataFrame) -> BatchAudit:
    """Upsert a prepared batch as is, or reject the entire batch with a `BatchRejectedError`.

    An optional `copies` column gives the number of rows that each row represents.
    """
    with warehouse.run_log.attempt(FACT.name) as attempt:
        columns = (
            name
            for name in batch_df.columns
            if name.lower() in (*FACT.columns, "copies")
        )
        batch_df = materialize(batch_df.select(*columns), PARQUET_CODEC)
        audit = audit_batch(batch_df)
        if audit.null_key_rows or audit.bad_date_rows or audit.repeated_keys:
            raise BatchRejectedError(audit)
        attempt.rows_loaded = upsert(warehouse, FACT.name, batch_df).offered
    return audit


def audit_batch(batch_df: DataFrame) -> BatchAudit:
    """Count a batch's rows, null keys, dates outside the calendar and duplicate keys."""
    copies = col("copies") if "copies" in batch_df.columns else lit(1)
    key_not_null = "order_id IS NOT NULL AND order_item_id IS NOT NULL"
    counts = (
        batch_df.groupBy(*FACT.key)
        .agg(
            F.sum(copies).alias("copies"),
            F.sum(when(in_calendar("order_date_key"), 0).otherwise(copies)).alias(
                "bad_dates"
            ),
        )
        .selectExpr(
            "sum(copies)",
            f"sum(IF({key_not_null}, 0, copies))",
            "sum(bad_dates)",
            f"count_if({key_not_null} AND copies > 1)",
        )
        .first()
    )
    return BatchAudit(*(count or 0 for count in counts))


def _load_matched_items(
    warehouse: Warehouse, silver: TableProvider, write_fn: Callable
) -> LoadAttempt:
    """Write the matched items. The quarantine is committed only after the fact write succeeds."""
    quarantine = warehouse.table(ITEM_QUARANTINE)
    with warehouse.run_log.attempt(FACT.name) as attempt:
        inputs = FactInputs.keyed(silver, warehouse)
        base = quarantine.version()
        write_result, staged_quarantine = run_concurrently(
            warehouse.spark,
            [
                lambda: write_fn(warehouse, FACT.name, fact_rows(inputs)),
                lambda: quarantine.stage(find_invalid_items(inputs), base),
            ],
        )
        quarantine.publish(replace(base, files=staged_quarantine.files))
        attempt.rows_loaded = write_result.offered
    return attempt
