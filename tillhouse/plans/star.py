"""Star schema queries: join sales fact rows to the dimension attributes that a report needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.catalog import FACT, PRODUCT_MEASURES, TOTAL
from tillhouse.functions.times import key_of_day
from tillhouse.operators.joins import KeySet, lookup_join
from tillhouse.plans.matching import FactInputs, map_customers_to_persons, match_items
from tillhouse.sources.calendar import DAY_ATTRIBUTES
from tillhouse.storage.warehouse import TableProvider, Warehouse

# Per dimension, maps each attribute's name on sales rows to its column in the dimension table.
ATTRIBUTES = {
    "dim_customers": {
        "customer_id": "customer_id",
        "customer_city": "city",
        "customer_state": "state",
    },
    "dim_products": {
        name: name for name in ("product_id", "category_english", *PRODUCT_MEASURES)
    },
    "dim_sellers": {
        "seller_id": "seller_id",
        "seller_city": "city",
        "seller_state": "state",
    },
    "dim_date": {name: name for name in ("full_date", *DAY_ATTRIBUTES)},
}

NATURAL_IDS = ("customer_id", "product_id", "seller_id")

# User-facing fact columns, with natural keys in place of surrogate keys.
ITEM_COLUMNS = (
    *FACT.key,
    *NATURAL_IDS,
    "order_date_key",
    "price",
    "freight_value",
    "payment_value",
    "order_status",
    "delivery_delay_days",
)

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def with_attributes(
    fact_df: DataFrame,
    gold: TableProvider,
    attributes: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Add the requested attributes to stored fact rows, joining only the dimensions needed.

    `at_most` is an upper bound on the fact row count. If it is small, each dimension is pruned to
    the referenced keys before the join.
    """
    items = fact_df
    for foreign_key, (dimension, dimension_key) in FACT.foreign_keys.items():
        select_exprs = _attribute_columns(dimension, attributes)
        if select_exprs:
            dimension_df = gold.read(dimension).selectExpr(
                f"{dimension_key} AS {foreign_key}", *select_exprs
            )
            if at_most is not None:
                dimension_df = KeySet(fact_df.select(foreign_key), at_most).narrow(
                    dimension_df
                )
            items = lookup_join(items, dimension_df, foreign_key)
    return items


def with_natural_ids(
    items: DataFrame, gold: TableProvider, fact_df: DataFrame
) -> DataFrame:
    """Add the `NATURAL_IDS` columns to items derived from the stored fact rows in `fact_df`.

    Product and seller IDs are looked up per distinct key pair, which saves one shuffle of `items`.
    """
    join_keys = ["product_key", "seller_key"]
    product_sellers = with_attributes(
        fact_df.select(*join_keys).distinct(), gold, ["product_id", "seller_id"]
    )
    return lookup_join(
        with_attributes(items, gold, ["customer_id"]), product_sellers, join_keys
    )


def read_fact_items(warehouse: Warehouse, name: str = FACT.name) -> DataFrame:
    """Read a fact table and look up the natural keys for its surrogate keys."""
    fact_df = warehouse.read(name)
    return with_natural_ids(fact_df, warehouse, fact_df)


def read_sales(
    tables: TableProvider, *attributes: str, days: DateRange | None = None
) -> DataFrame:
    """Return one row per fact item, with `revenue` and customer, product and seller attributes.

    A warehouse is read from its stored star schema, where `days` prunes year partitions and skips
    files outside the date range. For derived layers, the attributes are passed through the
    matching joins so that no dimension is joined twice.
    """
    if isinstance(tables, Warehouse):
        fact_df = tables.table(FACT.name).read(extras=True)
        if days:
            fact_df = fact_df.filter(
                col("order_year").between(*(day.year for day in days))
            )
        items = with_attributes(fact_df.select(*FACT.columns), tables, attributes)
    else:
        dimension_dfs = (
            _read_dimension(tables, dimension, attributes)
            for dimension in ("dim_customers", "dim_products", "dim_sellers")
        )
        items = match_items(FactInputs.of(tables, *dimension_dfs))
    if days:
        items = items.filter(col("order_date_key").between(*map(key_of_day, days)))
    return with_revenue(items)


def person_sales(tables: TableProvider, *attributes: str) -> DataFrame:
    """Return sales with their `customer_unique_id`, including those under superseded customer IDs.

    Rows are built from Silver and can include product and seller attributes.
    """
    products, sellers = (
        _read_dimension(tables, dimension, attributes)
        for dimension in ("dim_products", "dim_sellers")
    )
    inputs = FactInputs.of(tables, map_customers_to_persons(tables), products, sellers)
    return with_revenue(
        match_items(inputs).withColumnRenamed("customer_id", "ordered_as")
    )


def with_revenue(items: DataFrame) -> DataFrame:
    """Add `revenue` (price plus freight). Unlike `payment_value`, it is additive across items."""
    return items.withColumn("revenue", expr(f"CAST(price + freight_value AS {TOTAL})"))


def _read_dimension(
    tables: TableProvider, dimension: str, attributes: Sequence[str]
) -> DataFrame:
    select_exprs = _attribute_columns(dimension, (*NATURAL_IDS, *attributes))
    return tables.read(dimension).selectExpr(*select_exprs)


def _attribute_columns(dimension: str, attributes: Sequence[str]) -> list[str]:
    return [
        f"`{column}` AS `{alias}`"
        for alias, column in ATTRIBUTES[dimension].items()
        if alias in attributes
    ]
