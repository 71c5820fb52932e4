"""Address history (SCD Type 2) for every customer id.

The customer dimension only keeps one address, for one id per person.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.catalog import ADDRESS_HISTORY, TABLES
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.silver import clean_customer_lines
from tillhouse.session import materialize
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import TableProvider, Warehouse

ADDRESS_COLUMNS = TABLES["dim_customers"].updatable


def build_address_periods(
    history: DataFrame, customers: DataFrame, effective_at: datetime
) -> DataFrame:
    """Return the validity periods that the Bronze `customers` rows open or close at `effective_at`.

    If an id has several addresses in one load, the current one is chosen by latest export, then
    latest first-seen time, then greatest address value. Any other new address gets a zero-length
    period, so no address is lost.
    """
    now = timestamp_ntz_literal(effective_at)
    key_cols = ["customer_id", "address_id"]
    existing = history.groupBy(*key_cols).agg(
        F.min("valid_from").alias("first_seen"),
        expr("bool_or(valid_to IS NULL) AS is_open"),
    )
    incoming = materialize(
        clean_customer_lines(customers, "export_no")
        .withColumnRenamed("zip_code_prefix", "zip_prefix")
        .groupBy("customer_id", *ADDRESS_COLUMNS)
        .agg(F.max("export_no").alias("export_no"))
        .withColumn("address_id", xxhash64(to_json(struct(*ADDRESS_COLUMNS))))
        .join(existing, key_cols, "left")
    )
    recency = struct("export_no", coalesce("first_seen", now), *ADDRESS_COLUMNS)
    current = incoming.groupBy("customer_id").agg(
        max_by("address_id", recency).alias("current_id")
    )
    new_periods = (
        lookup_join(incoming, current, "customer_id")
        .filter("first_seen IS NULL OR (address_id = current_id AND NOT is_open)")
        .withColumns(
            {"valid_from": now, "valid_to": when(expr("address_id <> current_id"), now)}
        )
    )
    closed_periods = (
        history.filter("valid_to IS NULL")
        .join(current, "customer_id")
        .filter("address_id <> current_id")
        .withColumn("valid_to", now)
    )
    return new_periods.select(*history.columns).unionByName(
        closed_periods.select(*history.columns)
    )


def record_addresses(
    warehouse: Warehouse, bronze: TableProvider | None = None
) -> LoadAttempt:
    """Upsert new and changed addresses from `bronze`, effective from the start of this load.

    Superseded ids are tracked like any other. An id missing from the source keeps its last address.
    """
    with warehouse.run_log.attempt(ADDRESS_HISTORY.name) as attempt:
        periods = build_address_periods(
            warehouse.read(ADDRESS_HISTORY.name),
            (bronze or warehouse).read("bronze_customers"),
            attempt.run_started_at,
        )
        attempt.rows_loaded = upsert(warehouse, ADDRESS_HISTORY.name, periods).offered
    return attempt
