"""Join order items to their order, payment, customer, product and seller."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr

from tillhouse.catalog import FACT, TOTAL
from tillhouse.functions.times import date_key
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import KeySet, lookup_join
from tillhouse.operators.sieve import (
    CANDIDATE,
    deduplicate_candidates,
    mark_key_candidates,
    mark_duplicate_candidates,
)
from tillhouse.plans.silver import has_required_ids
from tillhouse.session import (
    PARQUET_CODEC,
    materialize,
    materialize_counted,
    run_concurrently,
)
from tillhouse.sources.calendar import in_calendar
from tillhouse.storage.warehouse import TableProvider

# Deduplication order: when source rows conflict, the highest-ranked version by these columns is loaded.
ORDER_RANK_COLUMNS = (
    "customer_id",
    "order_date_key",
    "order_status",
    "delivery_delay_days",
)
ITEM_RANK_COLUMNS = ("product_id", "seller_id", "price", "freight_value")

# Silver source tables for the fact table: items, orders and payments.
FACT_SOURCES = ("silver_order_items", "silver_orders", "silver_payments")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "delivery_delay_days",
)


@dataclass(frozen=True)
class FactInputs:
    """Silver items, orders and payments, plus the dimensions they reference.

    Each of the three dimensions has one row per natural key. Its other columns, whether
    surrogate keys or attributes, are passed through to the joined rows.
    """

    items: DataFrame
    orders: DataFrame
    payments: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame

    @classmethod
    def of(
        cls,
        silver: TableProvider,
        customers: DataFrame,
        products: DataFrame,
        sellers: DataFrame,
    ) -> FactInputs:
        """Build inputs from the given dimensions and the items, orders and payments in `silver`."""
        items, orders, payments = map(silver.read, FACT_SOURCES)
        return cls(
            items, orders.select(*ORDER_COLUMNS), payments, customers, products, sellers
        )

    @classmethod
    def keyed(cls, silver: TableProvider, gold: TableProvider) -> FactInputs:
        """Build inputs that look up surrogate keys in the stored dimensions."""
        return cls.of(silver, *_read_dimension_keys(gold))

    @classmethod
    def for_batch(
        cls,
        items: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        gold: TableProvider,
    ) -> FactInputs:
        """Build keyed inputs for a Silver batch. If it is small, prune dimensions to the keys it uses."""
        input_dfs = (items, orders.select(*ORDER_COLUMNS))
        (items, item_count), (orders, order_count) = run_concurrently(
            items.sparkSession,
            (partial(materialize_counted, df, PARQUET_CODEC) for df in input_dfs),
        )
        customers, products, sellers = _read_dimension_keys(gold)
        return cls(
            items,
            orders,
            payments,
            KeySet(orders.select("customer_id"), order_count).narrow(customers),
            KeySet(items.select("product_id"), item_count).narrow(products),
            KeySet(items.select("seller_id"), item_count).narrow(sellers),
        )

    def for_orders(self, keys_df: DataFrame) -> FactInputs:
        """Filter these inputs to the order IDs in `keys_df`, without a shuffle.

        The filter allows false positives: other orders may remain, each with all of its rows.
        """
        order_ids = keys_df.select("order_id")
        items, orders, payments = (
            mark_key_candidates(df, order_ids).filter(CANDIDATE).drop(CANDIDATE)
            for df in (self.items, self.orders, self.payments)
        )
        return replace(self, items=items, orders=orders, payments=payments)


def match_items(inputs: FactInputs) -> DataFrame:
    """Return one row per item with an item ID, a date in the calendar and a match in every dimension.

    `payment_value` is the order-level total, repeated on each of the order's items.

    Both orders and items may contain duplicates. Each side is deduplicated before the join, which
    selects the same row as ranking all combinations but avoids the join fan-out.
    """
    items = _deduplicate_items(inputs, _filter_items_with_id(inputs))
    return lookup_join(items, _deduplicate_orders(inputs), "order_id")


def match_item_versions(inputs: FactInputs) -> DataFrame:
    """Like `match_items`, but keep every version of an item for the caller to deduplicate."""
    items = _join_item_dimensions(inputs, _filter_items_with_id(inputs))
    return lookup_join(items, _deduplicate_orders(inputs), "order_id")


def deduplicate_item_versions(matched_df: DataFrame) -> DataFrame:
    """Keep the highest-ranked version of each matched item."""
    return keep_last(matched_df, FACT.key, (*ORDER_RANK_COLUMNS, *ITEM_RANK_COLUMNS))


def fact_rows(inputs: FactInputs) -> DataFrame:
    """Return the result of `match_items` for keyed inputs, without the dimensions' natural keys.

    For items without duplicates, each natural key is pruned right after its surrogate key lookup.
    """
    return match_items(inputs).drop("customer_id", "product_id", "seller_id")


def match_items_unvalidated(inputs: FactInputs) -> DataFrame:
    """Return all matches with a purchase timestamp, including duplicates, null item IDs and any year.

    Combinations of item and order versions are counted in `copies` rather than expanded: each key
    gets one row for those dated inside the calendar and one for those outside.
    """
    dated_orders = inputs.orders.filter("order_purchase_timestamp IS NOT NULL")
    order_versions = _join_order_dimensions(inputs, dated_orders)
    orders = keep_last(
        order_versions,
        ["order_id", "_in_calendar"],
        ORDER_RANK_COLUMNS,
        count_as="_orders",
    )
    items = _deduplicate_items(inputs, inputs.items, count_as="_items")
    return (
        lookup_join(items, _with_payment_total(inputs, orders), "order_id")
        .withColumn("copies", expr("_orders * _items"))
        .drop("_in_calendar", "_orders", "_items")
    )


def map_customers_to_persons(tables: TableProvider) -> DataFrame:
    """Map every `customer_id`, including superseded ones, to its highest `customer_unique_id`."""
    return (
        tables.read("bronze_customers")
        .filter(has_required_ids("customers"))
        .groupBy("customer_id")
        .agg(F.max("customer_unique_id").alias("customer_unique_id"))
    )


def match_items_to_persons(inputs: FactInputs, tables: TableProvider) -> DataFrame:
    """Like `match_items`, but resolve superseded customer IDs to the surviving customer record.

    `ordered_as` is the ID on the order and `customer_unique_id` identifies the person. The
    surviving customer is represented by the other columns of `inputs.customers`, not by its ID.
    """
    persons = tables.read("silver_customers").select(
        "customer_unique_id", "customer_id"
    )
    surviving_customers = lookup_join(persons, inputs.customers, "customer_id").drop(
        "customer_id"
    )
    customer_lookup = lookup_join(
        map_customers_to_persons(tables), surviving_customers, "customer_unique_id"
    )
    matched_df = match_items(replace(inputs, customers=customer_lookup))
    return matched_df.withColumnRenamed("customer_id", "ordered_as")


def find_invalid_items(inputs: FactInputs) -> DataFrame:
    """Return the items that would violate the fact table's constraints, with a `reason` column.

    Either `order_item_id` is null, or no version of the order has a purchase date in the calendar.
    """
    orders = _with_date_key(inputs.orders)
    has_valid_date = in_calendar("order_date_key").eqNullSafe(True)
    # Count the candidate orders so that, if there are few, neither table is shuffled for the join.
    candidate_keys = KeySet.of(orders.filter(~has_valid_date), "order_id")
    invalid_orders = materialize(
        candidate_keys.pick(orders)
        .groupBy("order_id")
        .agg(count_if(has_valid_date).alias("dated_versions"))
        .filter("dated_versions = 0")
    )
    if candidate_keys.are_few:
        invalid_orders = broadcast(invalid_orders)
    reason_sql = """
        CASE WHEN order_item_id IS NULL THEN 'no_item_number'
             WHEN dated_versions = 0 THEN 'bad_date'
        END"""
    return (
        lookup_join(inputs.items, invalid_orders, "order_id", "left")
        .select(*inputs.items.columns, expr(reason_sql).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _read_dimension_keys(gold: TableProvider) -> list[DataFrame]:
    return [
        gold.read(f"dim_{entity}s").select(f"{entity}_id", f"{entity}_key")
        for entity in ("customer", "product", "seller")
    ]


def _deduplicate_orders(inputs: FactInputs) -> DataFrame:
    # Filtering before ranking would make Spark parse timestamps twice for unmaterialized orders.
    order_versions = _join_order_dimensions(inputs, inputs.orders)
    deduped_df = keep_last(
        order_versions, ["order_id"], ["_in_calendar", *ORDER_RANK_COLUMNS]
    )
    return _with_payment_total(
        inputs, deduped_df.filter("_in_calendar").drop("_in_calendar")
    )


def _deduplicate_items(
    inputs: FactInputs, items: DataFrame, count_as: str | None = None
) -> DataFrame:
    item_versions = _join_item_dimensions(
        inputs, mark_duplicate_candidates(items, FACT.key), CANDIDATE
    )
    return deduplicate_candidates(item_versions, FACT.key, ITEM_RANK_COLUMNS, count_as)


def _filter_items_with_id(inputs: FactInputs) -> DataFrame:
    return inputs.items.filter("order_item_id IS NOT NULL")


def _with_date_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date_key", date_key("order_purchase_timestamp"))


def _join_order_dimensions(inputs: FactInputs, orders: DataFrame) -> DataFrame:
    projected_df = _with_date_key(orders).select("order_id", *ORDER_RANK_COLUMNS)
    return lookup_join(projected_df, inputs.customers, "customer_id").withColumn(
        "_in_calendar", in_calendar("order_date_key")
    )


def _join_item_dimensions(
    inputs: FactInputs, items: DataFrame, *extra_columns: str
) -> DataFrame:
    projected_df = items.select(*FACT.key, *ITEM_RANK_COLUMNS, *extra_columns)
    return lookup_join(
        lookup_join(projected_df, inputs.products, "product_id"),
        inputs.sellers,
        "seller_id",
    )


def _with_payment_total(inputs: FactInputs, orders: DataFrame) -> DataFrame:
    payment_totals = inputs.payments.select("order_id", "payment_value")
    return orders.join(payment_totals, "order_id", "left").withColumn(
        "payment_value", expr(f"coalesce(payment_value, CAST(0 AS {TOTAL}))")
    )
