"""Audit the rows rejected by Silver cleaning and the order items dropped by the fact load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, monotonically_increasing_id

from tillhouse.catalog import FACT, SOURCES
from tillhouse.functions.numbers import negative_number_sql
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.layers import open_tables
from tillhouse.plans.matching import map_customers_to_persons
from tillhouse.plans.silver import REQUIRED_IDS, clean_address, has_required_ids
from tillhouse.plans.star import read_sales, with_revenue
from tillhouse.session import materialize
from tillhouse.storage.warehouse import TableProvider, Warehouse

QUARANTINE_TABLE = "quarantine_source_lines"

# Reject reasons for rows that have their required IDs. 'missing_key' can apply to any source.
SOURCE_REJECT_REASONS = {
    "order_items": "negative_price",
    "customers": "superseded",
    "payments": "untyped_order",
    "sellers": "superseded",
}


def find_rejected_lines(bronze: TableProvider) -> DataFrame:
    """Return each Bronze row excluded from Silver as JSON, with its source and first reason."""
    reject_finders = {
        "order_items": lambda items: items.filter(negative_number_sql("price")),
        "customers": _find_superseded_customers,
        "payments": _find_untyped_payments,
        "sellers": _find_superseded_sellers,
    }
    reject_dfs = []
    for source in REQUIRED_IDS:
        df = bronze.read(f"bronze_{source}")
        reject_dfs.append(
            _format_rejects(df.filter(~has_required_ids(source)), source, "missing_key")
        )
        if source in reject_finders:
            rejected = reject_finders[source](df.filter(has_required_ids(source)))
            reject_dfs.append(
                _format_rejects(rejected, source, SOURCE_REJECT_REASONS[source])
            )
    return union_all(reject_dfs)


def quarantine_rejected_lines(
    warehouse: Warehouse, bronze: TableProvider | None = None
) -> DataFrame:
    """Quarantine rejected rows and return counts by source and reason, including zero counts."""
    with warehouse.run_log.attempt(QUARANTINE_TABLE) as attempt:
        rejected = find_rejected_lines(bronze or warehouse)
        attempt.rows_loaded = warehouse.table(QUARANTINE_TABLE).replace(rejected)

    def count_rejects(source: str, reason: str) -> Column:
        return expr(
            f"""struct(
            'raw_{source}' AS source_table,
            '{reason}' AS reason,
            count_if(source_table = 'raw_{source}' AND reason = '{reason}') AS rejected_rows)"""
        )

    reasons = [
        *((source, "missing_key") for source in REQUIRED_IDS),
        *SOURCE_REJECT_REASONS.items(),
    ]
    counts = array(*(count_rejects(source, reason) for source, reason in reasons))
    return (
        warehouse.read(QUARANTINE_TABLE)
        .agg(counts.alias("tallies"))
        .selectExpr("inline(tallies)")
    )


def find_dropped_items(tables: TableProvider) -> DataFrame:
    """Return Silver items missing from the fact table, with the first reason and lost revenue."""
    items = with_revenue(tables.read("silver_order_items"))
    dropped = lookup_join(
        items, read_sales(tables).select(*FACT.key), FACT.key, "left_anti"
    )
    for dim in ("product", "seller"):
        dim_ids = tables.read(f"dim_{dim}s").selectExpr(
            f"{dim}_id", f"true AS has_{dim}"
        )
        dropped = lookup_join(dropped, dim_ids, f"{dim}_id", "left")

    current_customers = tables.read("dim_customers").selectExpr(
        "customer_id", "true AS is_current"
    )
    customer_lookup = current_customers.join(
        map_customers_to_persons(tables), "customer_id", "full"
    )
    orders = (
        lookup_join(
            tables.read("silver_orders"), customer_lookup, "customer_id", "left"
        )
        .groupBy("order_id")
        .agg(
            expr("count(is_current) > 0 AS has_customer"),
            expr("count(customer_unique_id) > 0 AS has_person"),
        )
    )
    reason_sql = """
        CASE WHEN order_item_id IS NULL THEN 'no_item_number'
             WHEN has_customer IS NULL THEN 'no_order'
             WHEN has_product IS NULL THEN 'no_product'
             WHEN has_seller IS NULL THEN 'no_seller'
             WHEN has_customer THEN 'bad_date'
             WHEN has_person THEN 'superseded_customer'
             ELSE 'no_customer'
        END AS reason"""
    return lookup_join(dropped, orders, "order_id", "left").selectExpr(
        *FACT.key, reason_sql, "revenue AS lost_revenue"
    )


def silver_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows rejected by Silver cleaning, by source and reason."""
    return quarantine_rejected_lines(
        Warehouse.scratch(spark), open_tables(spark, folder)
    )


def fact_dropped_items(spark: SparkSession, folder: str) -> DataFrame:
    """Report Silver items missing from the fact table, with the reason and lost revenue."""
    return find_dropped_items(open_tables(spark, folder))


def _format_rejects(df: DataFrame, source: str, reason: str) -> DataFrame:
    return df.selectExpr(
        f"'raw_{source}' AS source_table",
        f"'{reason}' AS reason",
        f"to_json(struct({', '.join(SOURCES[source])})) AS line",
    )


def _find_superseded_customers(customers: DataFrame) -> DataFrame:
    # Deduplication keeps one of any identical rows, so assign stable row IDs to tell them apart.
    with_row_ids = materialize(
        customers.withColumn("number", monotonically_increasing_id())
    )
    candidates = with_row_ids.select(
        "customer_unique_id", "customer_id", *clean_address("customer"), "number"
    )
    deduplicated = keep_last(candidates, ["customer_unique_id"], ["customer_id"])
    return with_row_ids.join(deduplicated.select("number"), "number", "left_anti")


def _find_superseded_sellers(sellers: DataFrame) -> DataFrame:
    first_rows = sellers.groupBy("seller_id").agg(F.min("line_no").alias("line_no"))
    return sellers.join(first_rows.select("line_no"), "line_no", "left_anti")


def _find_untyped_payments(payments: DataFrame) -> DataFrame:
    typed_counts = payments.groupBy("order_id").agg(
        count("payment_type").alias("typed_lines")
    )
    return lookup_join(
        payments, typed_counts.filter("typed_lines = 0"), "order_id", "left_semi"
    )
