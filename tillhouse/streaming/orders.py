"""Order streams: raw ingestion, cleaned and deduplicated rows, and live daily counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedup import deduplicate_stream
from tillhouse.plans.bronze import append_lines
from tillhouse.plans.silver import clean_orders
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.live import LiveStream, add_counts, start_live_table
from tillhouse.streaming.runner import load_batch, start_file_stream


def start_bronze_orders(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Append every incoming row to `bronze_orders`.

    Progress is tracked per file, so unlike the watermark load this does not drop late orders. It
    still advances the watermark, so a batch load can take over without duplicating rows.
    """

    def load(target: Warehouse, lines: Mapping[str, DataFrame]) -> None:
        append_orders = partial(append_lines, target, "orders", lines["orders"])
        load_batch(target, {"bronze_orders": append_orders})

    return start_file_stream(warehouse, inbox, "bronze_orders", ["orders"], load)


def start_clean_orders(warehouse: Warehouse, inbox: Inbox) -> LiveStream:
    """Append cleaned orders to `live_orders`, deduplicating rows across batches."""

    def clean_and_deduplicate(lines: DataFrame) -> DataFrame:
        return deduplicate_stream(clean_orders(lines))

    return start_live_table(
        warehouse, inbox, "live_orders", ["orders"], clean_and_deduplicate
    )


def start_daily_orders(warehouse: Warehouse, inbox: Inbox) -> LiveStream:
    """Maintain order counts per purchase date and status in `live_daily_orders`."""

    def compute_increments(lines: DataFrame) -> DataFrame:
        return compute_daily_increments(clean_orders(lines))

    name = "live_daily_orders"
    return start_live_table(
        warehouse, inbox, name, ["orders"], compute_increments, add_counts
    )


def compute_daily_increments(orders: DataFrame) -> DataFrame:
    """Compute count increments per purchase date and status from a stream of orders.

    Every row increments `line_count`. An order increments `order_count` when it first appears in
    the group, and `delayed_orders` when it first appears there with a delay.
    """
    dated_orders = orders.filter("order_purchase_timestamp IS NOT NULL").selectExpr(
        "CAST(order_purchase_timestamp AS date) AS purchase_date",
        "order_status",
        "order_id",
        "IF(delivery_delay_days > 0, array('order', 'delayed'), array('order')) AS counts_as",
    )
    first_occurrences = deduplicate_stream(
        dated_orders.withColumn("counts_as", explode("counts_as"))
    )
    return (
        dated_orders.withColumn("counts_as", lit("line"))
        .unionByName(first_occurrences)
        .selectExpr(
            "purchase_date",
            "order_status",
            "int(counts_as = 'line') AS line_count",
            "int(counts_as = 'order') AS order_count",
            "int(counts_as = 'delayed') AS delayed_orders",
        )
    )
