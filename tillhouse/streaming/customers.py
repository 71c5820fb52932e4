"""Customer stream that maintains one current record per unique customer."""

from __future__ import annotations

from tillhouse.plans.silver import clean_customers
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox
from tillhouse.streaming.live import LiveStream, start_live_table


def start_customer_survivors(warehouse: Warehouse, inbox: Inbox) -> LiveStream:
    """Keep `live_customers` equal to Silver customers computed over all rows received so far.

    The Silver transformation is a single aggregation, so it runs on the stream unchanged. Each
    batch upserts the affected customers.
    """
    return start_live_table(
        warehouse, inbox, "live_customers", ["customers"], clean_customers
    )
