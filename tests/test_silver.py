"""Tests for the Silver cleaning rules, with one example per rule. The dirty records are synthetic."""

from __future__ import annotations

from decimal import Decimal

from tests.samples import (
    make_customer,
    item,
    order,
    make_payment,
    make_product,
    make_seller,
    make_translation,
)
from tests.support import assert_rows, make_source_df
from tillhouse.plans import silver


def test_clean_orders_requires_both_ids_and_keeps_duplicates(spark):
    early_order = order(
        order_status="\x1f DELIVERED\xa0",
        order_estimated_delivery_date="2024-03-10 00:00:00",
        order_delivered_customer_date="2024-03-09 12:00:00",
    )
    records = [
        early_order,
        early_order,
        order("o2", order_status=" "),
        order(None),
        order(customer_id=None),
    ]
    cleaned_df = silver.clean_orders(make_source_df(spark, "orders", records))
    assert_rows(
        cleaned_df.select("order_id", "order_status", "delivery_delay_days"),
        [("o1", "delivered", -1), ("o1", "delivered", -1), ("o2", "", None)],
    )


def test_clean_order_items_drops_negative_prices_and_defaults_unparseable_to_zero(
    spark,
):
    prices = ["12d", "-5", "-0.001", "1e3", None]
    records = [
        item(position=n, price=price, freight_value="-1")
        for n, price in enumerate(prices)
    ]
    cleaned_df = silver.clean_order_items(make_source_df(spark, "order_items", records))
    assert_rows(
        cleaned_df.select("order_item_id", "price", "freight_value"),
        [(0, 0, -1), (3, 1000, -1), (4, 0, -1)],
    )


def test_clean_customers_keeps_lexicographic_max_id_with_its_address(spark):
    records = [
        make_customer("10", city="zulu"),
        make_customer("9", city=None),
        make_customer("9", city=" Alba\n"),
    ]
    cleaned_df = silver.clean_customers(make_source_df(spark, "customers", records))
    assert_rows(cleaned_df, [("9", "u1", "01409", "alba", "AA")])


def test_case_conversion_uses_full_unicode_rules(spark):
    texts = ["Straße", "İZMİR", "ΟΔΟΣ", "ǅ ﬁ"]
    records = [
        make_seller(text, n, text, seller_state=text) for n, text in enumerate(texts)
    ]
    cleaned_df = silver.clean_sellers(make_source_df(spark, "sellers", records))
    assert_rows(
        cleaned_df, [(text, None, text.lower(), text.upper()) for text in texts]
    )


def test_clean_sellers_keeps_first_record_even_if_less_complete(spark):
    records = [
        make_seller(line_no=10, city="later"),
        make_seller(line_no=9, city=None),
        make_seller(None, 1),
    ]
    cleaned_df = silver.clean_sellers(make_source_df(spark, "sellers", records))
    assert_rows(cleaned_df, [("s1", None, None, None)])


def test_clean_products_translates_categories_with_null_safe_join(spark):
    products = [
        make_product("p1"),
        make_product("p2", None),
        make_product("p3", "Livros"),
        make_product("p4", "moda"),
    ]
    translations = [make_translation(), make_translation(english="novels")]
    translations += [
        make_translation(None, "none given"),
        make_translation("moda", None),
    ]
    cleaned_df = silver.clean_products(
        make_source_df(spark, "products", products),
        make_source_df(spark, "category_translation", translations),
    )
    assert_rows(
        cleaned_df.select("product_id", "category_english"),
        [("p1", "books"), ("p1", "novels"), ("p2", "none given")]
        + [("p3", "unknown"), ("p4", "unknown")],
    )


def test_clean_payments_uses_most_frequent_type_and_sums_all_lines(spark):
    types_by_order = {
        "most": ["voucher", "voucher", "card"],
        "tied": ["voucher", "card"],
        "partly typed": [None, None, "wallet"],
        "untyped": [None],
    }
    records = [
        make_payment(order_id, kind, "0.105")
        for order_id in types_by_order
        for kind in types_by_order[order_id]
    ]
    assert_rows(
        silver.clean_payments(make_source_df(spark, "payments", records)),
        [
            ("most", "voucher", Decimal("0.33")),
            ("tied", "card", Decimal("0.22")),
            ("partly typed", "wallet", Decimal("0.33")),
        ],
    )
