"""Tests for detecting stale fact rows without reprocessing unchanged orders."""

from __future__ import annotations

from pyspark.sql.functions import expr

from tests.samples import make_customer, item, order
from tests.support import assert_rows
from tillhouse.plans.fact import load_gold
from tillhouse.plans.matching import fact_rows
from tillhouse.quality.drift import find_stale_items


def test_only_orders_that_differ_from_source_are_reprocessed(
    warehouse, layers, monkeypatch
):
    order_ids = [
        "same",
        "dearer",
        "swapped",
        "outranked",
        "winning",
        "moved",
        "redated",
        "withdrawn",
    ]
    customers = [make_customer(), make_customer("c2", "u2")]
    orders = {order_id: [order(order_id)] for order_id in order_ids}
    items = {
        order_id: [item(order_id), item(order_id, 2, price="20")]
        for order_id in order_ids
    }

    def build_silver():
        return layers(
            customers=customers,
            orders=[record for records in orders.values() for record in records],
            order_items=[record for records in items.values() for record in records],
        )

    load_gold(warehouse, build_silver())
    items["dearer"][0] = item("dearer", price="99")
    items["swapped"] = [item("swapped", price="20"), item("swapped", 2)]
    items["outranked"] += 2 * [item("outranked", price="99")]
    items["winning"] += [item("winning", price="1")]
    orders["moved"] += [order("moved", "c2")]
    orders["redated"] = [order("redated", purchased="2023-03-01 10:00:00")]
    orders["withdrawn"] = []
    orders["new"], items["new"] = [order("new")], [item("new")]

    captured_inputs = []

    def spy_fact_rows(inputs):
        captured_inputs.append(inputs)
        return fact_rows(inputs)

    monkeypatch.setattr("tillhouse.quality.drift.fact_rows", spy_fact_rows)
    assert_rows(
        find_stale_items(warehouse, build_silver()).select(
            "order_id", "order_item_id", "changed_columns"
        ),
        [
            ("dearer", 1, "price"),
            ("outranked", 1, "price"),
            *(("swapped", position, "price") for position in (1, 2)),
            *(("moved", position, "customer_key") for position in (1, 2)),
            *(("redated", position, "order_date_key") for position in (1, 2)),
            *(("withdrawn", position, None) for position in (1, 2)),
        ],
    )
    (inputs,) = captured_inputs
    for df in (inputs.items, inputs.orders):
        assert df.filter("order_id IN ('same', 'new')").isEmpty()


def test_invalid_fact_rows_are_stale_even_if_they_match_source(warehouse, layers):
    order_ids = ["sound", "ancient", "sellerless"]
    load_gold(
        warehouse,
        layers(orders=[*map(order, order_ids)], order_items=[*map(item, order_ids)]),
    )
    fact_table = warehouse.table("fact_order_items")
    # Synthetic corruption: no load would produce these keys.
    corrupted_columns = {
        "order_date_key": expr("IF(order_id = 'ancient', 19990301, order_date_key)"),
        "seller_key": expr("IF(order_id = 'sellerless', -1, seller_key)"),
    }
    fact_table.replace(fact_table.read().withColumns(corrupted_columns))
    out_of_range_order = order("ancient", purchased="1999-03-01 10:00:00")
    silver = layers(
        orders=[order("sound"), out_of_range_order, order("sellerless")],
        order_items=[
            item("sound"),
            item("ancient"),
            {**item("sellerless"), "seller_id": None},
        ],
    )
    assert_rows(
        find_stale_items(warehouse, silver).select("order_id", "reason"),
        [("ancient", "unmatched"), ("sellerless", "unmatched")],
    )
