"""Silver layer: typed, standardised and deduplicated tables derived from Bronze."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, upper

from tillhouse.catalog import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURES
from tillhouse.functions.numbers import negative_number_sql, number_or_zero, total
from tillhouse.functions.text import strip_padding
from tillhouse.functions.times import readable_time, whole_days_between
from tillhouse.operators.dedup import keep_first, keep_last
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.sieve import CANDIDATE, mark_duplicate_candidates
from tillhouse.plans.loads import NO_RETRIES, Retries, load_tables
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.warehouse import TableProvider, Warehouse

# ID columns per source that must be non-null for a row to be usable.
REQUIRED_IDS = {
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id"),
    "customers": ("customer_id", "customer_unique_id"),
    "products": ("product_id",),
    "payments": ("order_id",),
    "sellers": ("seller_id",),
}

UNKNOWN_CATEGORY = "unknown"


def has_required_ids(source: str) -> Column:
    """Return a predicate that checks that all of the source's required IDs are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_IDS[source]))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Standardise the status, parse the timestamps and add the delivery delay in days."""
    delay_days = whole_days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return (
        orders.filter(has_required_ids("orders"))
        .select(
            "order_id",
            "customer_id",
            lower(strip_padding("order_status")).alias("order_status"),
            *(readable_time(name).alias(name) for name in ORDER_TIMESTAMP_COLUMNS),
        )
        .withColumn("delivery_delay_days", delay_days)
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse the amounts and the shipping deadline, and drop rows with a negative price."""
    return items.filter(
        has_required_ids("order_items") & ~expr(negative_number_sql("price"))
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        readable_time("shipping_limit_date").alias("shipping_limit_date"),
        number_or_zero("price").alias("price"),
        number_or_zero("freight_value").alias("freight_value"),
    )


def clean_address(entity: str) -> list[Column]:
    """Return 'customer' or 'seller' address columns: zip unchanged, city lowercased, state uppercased."""
    return [
        col(f"{entity}_zip_code_prefix").alias("zip_code_prefix"),
        lower(strip_padding(f"{entity}_city")).alias("city"),
        upper(strip_padding(f"{entity}_state")).alias("state"),
    ]


def clean_customer_lines(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop rows with a null `customer_id` or `customer_unique_id`, and standardise the address."""
    return customers.filter(has_required_ids("customers")).select(
        "customer_id", "customer_unique_id", *clean_address("customer"), *extra_columns
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per person. Most orders get a new `customer_id`; keep the highest."""
    return keep_last(
        clean_customer_lines(customers), ["customer_unique_id"], ["customer_id"]
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate the category and cast the measures. A null category may also have a translation."""
    category = coalesce("product_category_name_english", lit(UNKNOWN_CATEGORY))
    return join_null_safe(
        products.filter(has_required_ids("products")),
        translation,
        ["product_category_name"],
        "left",
    ).select(
        "product_id",
        category.alias("category_english"),
        *(number_or_zero(f"product_{name}").alias(name) for name in PRODUCT_MEASURES),
    )


def payment_lines(payments: DataFrame) -> DataFrame:
    """Drop payments with a null `order_id` and cast the payment value to a numeric `amount`."""
    return payments.filter(has_required_ids("payments")).select(
        "order_id", "payment_type", number_or_zero("payment_value").alias("amount")
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total and most frequent payment type, breaking ties in ascending order.

    Rows with a null type count towards the total, but orders with only null types are dropped.
    """
    most_frequent_type_sql = """
        min_by(payment_type, (-lines, payment_type)) FILTER (WHERE payment_type IS NOT NULL)"""
    cleaned_df = payment_lines(payments)
    payment_totals = cleaned_df.groupBy("order_id").agg(
        F.min("payment_type").alias("only_type"),
        total("amount").alias("payment_value"),
        count("payment_type").alias("typed_lines"),
    )
    # Only orders with multiple payments need ranking. Spark prunes this aggregation and its join
    # from queries that read only the total.
    most_frequent_types = (
        mark_duplicate_candidates(cleaned_df, ["order_id"])
        .filter(CANDIDATE)
        .groupBy("order_id", "payment_type")
        .agg(expr("count(*) AS lines"))
        .groupBy("order_id")
        .agg(expr(most_frequent_type_sql).alias("commonest_type"))
    )
    return (
        payment_totals.filter("typed_lines > 0")
        .join(most_frequent_types, "order_id", "left")
        .withColumn("payment_type", coalesce("commonest_type", "only_type"))
        .select("order_id", "payment_type", "payment_value")
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Deduplicate sellers, keeping the first row by source line number."""
    cleaned_df = sellers.filter(has_required_ids("sellers")).select(
        "line_no", "seller_id", *clean_address("seller")
    )
    return keep_first(cleaned_df, ["seller_id"], ["line_no"]).drop("line_no")


# Maps each Silver table to its transform function and Bronze input tables.
SILVER_TRANSFORMS = {
    "silver_orders": (clean_orders, ["bronze_orders"]),
    "silver_order_items": (clean_order_items, ["bronze_order_items"]),
    "silver_customers": (clean_customers, ["bronze_customers"]),
    "silver_products": (
        clean_products,
        ["bronze_products", "bronze_category_translation"],
    ),
    "silver_payments": (clean_payments, ["bronze_payments"]),
    "silver_sellers": (clean_sellers, ["bronze_sellers"]),
}


def build_silver_table(bronze: TableProvider, name: str) -> DataFrame:
    """Build a Silver table's DataFrame from its Bronze inputs."""
    transform, input_tables = SILVER_TRANSFORMS[name]
    return transform(*map(bronze.read, input_tables))


def refresh_silver_table(
    warehouse: Warehouse, name: str, bronze: TableProvider | None = None
) -> LoadAttempt:
    """Overwrite a Silver table from `bronze` (default: the warehouse)."""
    with warehouse.run_log.attempt(name) as attempt:
        attempt.rows_loaded = warehouse.table(name).replace(
            build_silver_table(bronze or warehouse, name)
        )
    return attempt


def clean_new_orders(warehouse: Warehouse) -> LoadAttempt:
    """Incrementally update Silver orders by cleaning only the unprocessed Bronze files.

    Bronze orders are append-only and each row is cleaned independently, so the result matches a full
    refresh. Falls back to a full refresh if the last processed Bronze version is unknown or Bronze
    has been rewritten since.
    """
    bronze = warehouse.table("bronze_orders")
    silver = warehouse.table("silver_orders")
    with warehouse.run_log.attempt(silver.spec.name) as attempt:
        bronze_version, base = bronze.version(), silver.version()
        pending_files = set(bronze_version.files)
        processed_files = set(bronze.version(base.source_version).files)
        if processed_files and processed_files <= pending_files:
            pending_files -= processed_files
        else:
            base = replace(base, files=())
        staged = silver.stage(
            clean_orders(bronze.read_files(sorted(pending_files))), base
        )
        silver.publish(
            replace(base.swap(staged.files), source_version=bronze_version.number)
        )
        attempt.rows_loaded = staged.rows
    return attempt


def clean_all(
    warehouse: Warehouse,
    bronze: TableProvider | None = None,
    names: Iterable[str] = tuple(SILVER_TRANSFORMS),
    retries: Retries = NO_RETRIES,
    incremental: bool = False,
) -> None:
    """Refresh the Silver tables. If `incremental`, skip orders that have already been processed."""

    def clean_table(name: str) -> LoadAttempt:
        if incremental and name == "silver_orders" and bronze is None:
            return clean_new_orders(warehouse)
        return refresh_silver_table(warehouse, name, bronze)

    load_tables(warehouse, names, clean_table, retries)
