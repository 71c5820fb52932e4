"""Declared columns of the source files, and schemas and keys of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

TEXT = "string"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(10,2)"
TOTAL = "decimal(18,2)"
STRING_MAP = "map<string,string>"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Render columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES = ("weight_g", "length_cm", "height_cm", "width_cm")

# Lineage columns: the export a row first appeared in, and its line number in the file.
LINEAGE_COLUMNS = ("export_no", "line_no")

# Timestamps, amounts and zip prefixes stay strings until Silver, so that Bronze is lossless.
SOURCES: Mapping[str, Columns] = {
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TEXT),
        "export_no": "int",
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": "int",
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TEXT,
        "price": TEXT,
        "freight_value": TEXT,
        "export_no": "int",
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
        "export_no": "int",
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        **{f"product_{measure}": TEXT for measure in PRODUCT_MEASURES},
    },
    "payments": {
        "order_id": TEXT,
        "payment_sequential": "int",
        "payment_type": TEXT,
        "payment_installments": "int",
        "payment_value": TEXT,
        "export_no": "int",
    },
    "sellers": {
        "line_no": "bigint",
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
}


def content_columns(source: str) -> list[str]:
    """Return a source's columns, excluding lineage columns."""
    return [name for name in SOURCES[source] if name not in LINEAGE_COLUMNS]


def integer_columns(source: str) -> list[str]:
    """Return a source's integer (non-string) columns."""
    return [name for name, dtype in SOURCES[source].items() if dtype != TEXT]


# Metadata columns stored alongside the declared ones: the table version that loaded the row, and
# the row's values for undeclared source columns, keyed by header name.
LOAD_NO = "_load_no"
UNDECLARED = "_undeclared"

CSV_RECORD_COLUMNS: Columns = {"line_no": "bigint", "csv_text": TEXT}

RUN_LOG_COLUMNS: Columns = {
    "id": "bigint",
    "table_name": TEXT,
    "run_started_at": TIMESTAMP,
    "run_finished_at": TIMESTAMP,
    "status": TEXT,
    "rows_loaded": "bigint",
    "watermark_value": TIMESTAMP,
    "error_message": TEXT,
}


@dataclass(frozen=True)
class TableSpec:
    """The schema of a warehouse table and the constraints enforced when loading it.

    Attributes:
        key: The natural key; upserts reject null and duplicate keys.
        surrogate: The surrogate key column, assigned on insert and never updated.
        updatable: The columns that an upsert overwrites on existing rows.
        foreign_keys: Maps each foreign key column to its parent table and column.
        partition: Name and SQL expression of the integer partition column.
        cluster_by: The sort order across and within the files of a load. It enables file
            skipping, and co-locates rows that change together in a few files.
        audit: The audit column holding the write timestamp, in UTC.
        extras: Columns that are stored but read only on request.
        latest_wins: Whether an appended row replaces earlier rows with the same key.
    """

    name: str
    layer: str
    columns: Columns
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    updatable: tuple[str, ...] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    partition: tuple[str, str] | None = None
    cluster_by: tuple[str, ...] = ()
    audit: str | None = None
    extras: Columns = field(default_factory=dict)
    latest_wins: bool = False

    @property
    def primary_key(self) -> str:
        """The column that foreign keys in other tables reference."""
        return self.surrogate or self.key[0]

    @property
    def attributes(self) -> list[str]:
        """The columns that are neither natural nor surrogate key."""
        return [
            name for name in self.columns if name not in (*self.key, self.surrogate)
        ]


def _bronze_spec(source: str) -> TableSpec:
    extras = {LOAD_NO: "int", UNDECLARED: STRING_MAP}
    name = f"bronze_{source}"
    return TableSpec(
        name, "bronze", SOURCES[source], audit="_ingested_at", extras=extras
    )


def _silver_spec(source: str, columns: Columns, **spec_kwargs) -> TableSpec:
    return TableSpec(
        f"silver_{source}", "silver", columns, audit="_cleaned_at", **spec_kwargs
    )


def _quarantine_spec(name: str, columns: Columns) -> TableSpec:
    return TableSpec(f"quarantine_{name}", "quarantine", columns, audit="_rejected_at")


def _live_spec(name: str, columns: Columns, *key: str) -> TableSpec:
    return TableSpec(f"live_{name}", "live", columns, key=key, latest_wins=bool(key))


_CLEAN_ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP),
    "delivery_delay_days": "int",
}
_CLEAN_ITEM_COLUMNS = {
    "order_id": TEXT,
    "order_item_id": "int",
    "product_id": TEXT,
    "seller_id": TEXT,
    "shipping_limit_date": TIMESTAMP,
    "price": AMOUNT,
    "freight_value": AMOUNT,
}
_CLEAN_ADDRESS_COLUMNS = {"zip_code_prefix": TEXT, "city": TEXT, "state": TEXT}
_CLEAN_CUSTOMER_COLUMNS = {
    "customer_id": TEXT,
    "customer_unique_id": TEXT,
    **_CLEAN_ADDRESS_COLUMNS,
}
_CLEAN_PRODUCT_COLUMNS = {
    "product_id": TEXT,
    "category_english": TEXT,
    **dict.fromkeys(PRODUCT_MEASURES, AMOUNT),
}
_CLEAN_PAYMENT_COLUMNS = {
    "order_id": TEXT,
    "payment_type": TEXT,
    "payment_value": TOTAL,
}
_DIMENSION_ADDRESS_COLUMNS = {"city": TEXT, "state": TEXT, "zip_prefix": TEXT}

BRONZE = tuple(map(_bronze_spec, SOURCES))

SILVER = (
    _silver_spec("orders", _CLEAN_ORDER_COLUMNS, extras={LOAD_NO: "int"}),
    _silver_spec("order_items", _CLEAN_ITEM_COLUMNS),
    _silver_spec("customers", _CLEAN_CUSTOMER_COLUMNS),
    _silver_spec("products", _CLEAN_PRODUCT_COLUMNS),
    _silver_spec("payments", _CLEAN_PAYMENT_COLUMNS, key=("order_id",)),
    _silver_spec("sellers", {"seller_id": TEXT, **_CLEAN_ADDRESS_COLUMNS}),
)

DIMENSIONS = (
    TableSpec(
        "dim_date",
        "gold",
        {
            "date_key": "int",
            "full_date": "date",
            "year": "int",
            "quarter": "int",
            "month": "int",
            "month_name": TEXT,
            "week": "int",
            "day_of_week": TEXT,
            "is_weekend": "boolean",
        },
        key=("date_key",),
    ),
    TableSpec(
        "dim_customers",
        "gold",
        {
            "customer_key": "bigint",
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            **_DIMENSION_ADDRESS_COLUMNS,
        },
        key=("customer_id",),
        surrogate="customer_key",
        updatable=tuple(_DIMENSION_ADDRESS_COLUMNS),
    ),
    TableSpec(
        "dim_products",
        "gold",
        {"product_key": "bigint", **_CLEAN_PRODUCT_COLUMNS},
        key=("product_id",),
        surrogate="product_key",
        updatable=("category_english", *PRODUCT_MEASURES),
    ),
    TableSpec(
        "dim_sellers",
        "gold",
        {"seller_key": "bigint", "seller_id": TEXT, **_DIMENSION_ADDRESS_COLUMNS},
        key=("seller_id",),
        surrogate="seller_key",
        updatable=tuple(_DIMENSION_ADDRESS_COLUMNS),
    ),
)

FACT = TableSpec(
    "fact_order_items",
    "gold",
    {
        "order_item_key": "bigint",
        "order_id": TEXT,
        "order_item_id": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "order_date_key": "int",
        "price": AMOUNT,
        "freight_value": AMOUNT,
        "payment_value": TOTAL,
        "order_status": TEXT,
        "delivery_delay_days": "int",
    },
    key=("order_id", "order_item_id"),
    surrogate="order_item_key",
    updatable=("order_status", "payment_value", "delivery_delay_days"),
    foreign_keys={
        "customer_key": ("dim_customers", "customer_key"),
        "product_key": ("dim_products", "product_key"),
        "seller_key": ("dim_sellers", "seller_key"),
        "order_date_key": ("dim_date", "date_key"),
    },
    partition=("order_year", "order_date_key DIV 10000"),
    # The surrogate key comes last, so that rows for the same date and product can span files.
    cluster_by=("order_date_key", "product_key", "order_item_key"),
)

RESOLVED_FACT = replace(
    FACT,
    name="fact_resolved_customers",
    columns={**FACT.columns, "ordered_as": TEXT, "customer_unique_id": TEXT},
    updatable=(*FACT.updatable, "customer_key", "ordered_as", "customer_unique_id"),
)

DAILY_SELLER_SALES = TableSpec(
    "daily_seller_sales",
    "gold",
    {
        "order_date_key": "int",
        "seller_key": "bigint",
        "item_count": "bigint",
        "order_count": "bigint",
        "revenue": TOTAL,
        "late_orders": "bigint",
    },
    key=("order_date_key", "seller_key"),
    partition=FACT.partition,
    cluster_by=("order_date_key", "seller_key"),
)

ADDRESS_HISTORY = TableSpec(
    "customer_address_history",
    "gold",
    {
        "customer_id": TEXT,
        "address_id": "bigint",
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        **_DIMENSION_ADDRESS_COLUMNS,
    },
    key=("customer_id", "address_id", "valid_from"),
    updatable=("valid_to",),
)

GOLD = (*DIMENSIONS, FACT)

# Gold tables that are loaded on demand rather than on every run.
OPTIONAL_GOLD = (RESOLVED_FACT, DAILY_SELLER_SALES, ADDRESS_HISTORY)

QUARANTINE = (
    _quarantine_spec("seller_records", CSV_RECORD_COLUMNS),
    _quarantine_spec(
        "source_lines", {"source_table": TEXT, "reason": TEXT, "line": TEXT}
    ),
    _quarantine_spec("order_items", {**_CLEAN_ITEM_COLUMNS, "reason": TEXT}),
    # Rows rejected from Bronze because an integer column has a non-integer value.
    *(
        _quarantine_spec(f"bronze_{source}", {"cells": STRING_MAP})
        for source in SOURCES
    ),
)

LIVE = (
    _live_spec("orders", _CLEAN_ORDER_COLUMNS),
    _live_spec("customers", _CLEAN_CUSTOMER_COLUMNS, "customer_unique_id"),
    _live_spec(
        "payment_totals",
        {**_CLEAN_PAYMENT_COLUMNS, "payment_lines": "bigint"},
        "order_id",
    ),
    _live_spec(
        "daily_orders",
        {
            "purchase_date": "date",
            "order_status": TEXT,
            "line_count": "bigint",
            "order_count": "bigint",
            "delayed_orders": "bigint",
        },
        "purchase_date",
        "order_status",
    ),
    _live_spec(
        "order_payments",
        {
            "order_id": TEXT,
            "purchased_at": TIMESTAMP,
            "payment_lines": "bigint",
            "paid": TOTAL,
            "match_state": TEXT,
        },
        "order_id",
    ),
)

# The tables that every warehouse run loads, in layer order.
RUN_TABLES = (*BRONZE, *SILVER, *GOLD)

TABLES: Mapping[str, TableSpec] = {
    spec.name: spec for spec in (*RUN_TABLES, *OPTIONAL_GOLD, *QUARANTINE, *LIVE)
}
