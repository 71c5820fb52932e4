"""Measures shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import total


def aggregate_per_order(sales: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate items by order and `group_cols` into `item_count`, `revenue`, `paid`, `delay_days`.

    Payment and delay are order-level values repeated on every item, so `max` takes them once.
    Grouping by order first also mitigates skew by spreading a hot key's rows across all tasks.
    """
    return sales.groupBy("order_id", *group_cols).agg(
        expr("count(*) AS item_count"),
        total("revenue").alias("revenue"),
        expr("max(payment_value) AS paid"),
        expr("max(delivery_delay_days) AS delay_days"),
    )


def order_totals() -> list[Column]:
    """Return `item_count`, `order_count` and `revenue` aggregates for `aggregate_per_order` rows."""
    return [
        expr("zeroifnull(sum(item_count)) AS item_count"),
        expr("count(order_id) AS order_count"),
        total("revenue").alias("revenue"),
    ]
