"""Payment streams: running totals per order, and order-to-payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, mode

from tillhouse.functions.numbers import total
from tillhouse.plans.silver import clean_orders, payment_lines
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.live import LiveStream, start_live_table


def start_payment_totals(warehouse: Warehouse, inbox: Inbox) -> LiveStream:
    """Upsert each batch's order totals and most frequent payment types to `live_payment_totals`."""

    def compute_totals(payments: DataFrame) -> DataFrame:
        return aggregate_payments(payment_lines(payments))

    return start_live_table(
        warehouse, inbox, "live_payment_totals", ["payments"], compute_totals
    )


def start_order_payment_match(warehouse: Warehouse, inbox: Inbox) -> LiveStream:
    """Maintain `live_order_payments`, which flags unpaid orders and payments without an order."""

    def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
        return match_payments(clean_orders(orders), payment_lines(payments))

    sources = ["orders", "payments"]
    return start_live_table(warehouse, inbox, "live_order_payments", sources, reconcile)


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute Silver payments and their line counts in one aggregation, as streaming requires.

    The state per order is a running sum and one counter per payment type.
    """
    return (
        payments.groupBy("order_id")
        .agg(
            mode("payment_type", deterministic=True).alias("payment_type"),
            total("amount").alias("payment_value"),
            count("*").alias("payment_lines"),
        )
        .filter("payment_type IS NOT NULL")
    )


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order id in either input, with purchase time, payments and `match_state`.

    A stream-stream outer join would need a time bound and would buffer every row. Aggregating
    the union keeps one state row per order, and either side may arrive arbitrarily late.
    """
    events = orders.selectExpr(
        "order_id", "order_purchase_timestamp", "true AS is_order"
    ).unionByName(payments.select("order_id", "amount"), allowMissingColumns=True)
    match_state = """
        CASE WHEN count(is_order) = 0 THEN 'no_order'
             WHEN count(amount) = 0 THEN 'unpaid'
             ELSE 'matched'
        END"""
    return events.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"),
        count("amount").alias("payment_lines"),
        total("amount").alias("paid"),
        expr(match_state).alias("match_state"),
    )
