"""Source row factories for tests. All IDs, locations and malformed values are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.catalog import (
    CSV_RECORD_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    RUN_LOG_COLUMNS,
    SOURCES,
    content_columns,
)

SourceRows = Sequence[dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

EXTRACT_COLUMNS = {
    **{f"raw_{source}": columns for source, columns in SOURCES.items()},
    **{
        f"revised_{source}": {
            name: SOURCES[source][name] for name in content_columns(source)
        }
        for source in ("orders", "customers", "products")
    },
    "revised_order_items": dict.fromkeys(
        [*reversed(content_columns("order_items")), "change_reason", "seller_note"],
        "string",
    ),
    "redated_orders": dict.fromkeys(content_columns("orders"), "string"),
    "revised_sellers_csv": CSV_RECORD_COLUMNS,
    "run_log": RUN_LOG_COLUMNS,
}


def order(
    order_id="o1", customer_id="c1", purchased="2024-03-01 10:00:00", **cells
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": "delivered",
        "order_purchase_timestamp": purchased,
        "export_no": 1,
        **cells,
    }


def item(order_id="o1", position=1, price="10", **cells) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": "p1",
        "seller_id": "s1",
        "price": price,
        "freight_value": "2",
        "export_no": 1,
        **cells,
    }


def make_customer(customer_id="c1", unique_id="u1", city="alba", **cells) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id,
        "customer_zip_code_prefix": "01409",
        "customer_city": city,
        "customer_state": "AA",
        "export_no": 1,
        **cells,
    }


def make_payment(order_id="o1", kind="card", value="12", **cells) -> dict:
    return {
        "order_id": order_id,
        "payment_type": kind,
        "payment_value": value,
        "export_no": 1,
        **cells,
    }


def make_product(product_id="p1", category="livros", **cells) -> dict:
    return {"product_id": product_id, "product_category_name": category, **cells}


def make_seller(seller_id="s1", line_no=1, city="borda", **cells) -> dict:
    return {"seller_id": seller_id, "line_no": line_no, "seller_city": city, **cells}


def make_translation(name="livros", english="books") -> dict:
    return {"product_category_name": name, "product_category_name_english": english}


def make_valid_sources(**overrides: SourceRows) -> dict[str, SourceRows]:
    """Return rows for one complete order, by source. Keyword arguments override a source's rows."""
    return {
        "orders": [order()],
        "order_items": [item()],
        "customers": [make_customer()],
        "products": [make_product()],
        "payments": [make_payment()],
        "sellers": [make_seller()],
        "category_translation": [make_translation()],
        **overrides,
    }


def write_csv(path: Path, source: str, rows: SourceRows) -> None:
    """Write one source file, quoting only where needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(SOURCES[source]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)


def write_source_csvs(folder: Path, sources: Mapping[str, SourceRows]) -> str:
    for source in SOURCES.keys() & sources.keys():
        write_csv(folder / f"{source}.csv", source, sources[source])
    return str(folder)


def write_extracts(folder: Path, sources: Mapping[str, SourceRows]) -> str:
    """Write all extracts as Parquet, using an empty table for any missing from `sources`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in EXTRACT_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = list(sources.get(name.removeprefix("raw_"), []))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_adversarial_sources(seed: int) -> dict[str, SourceRows]:
    """Generate small, low-cardinality sources with many nulls, duplicates, ties and hot keys."""
    rng = random.Random(seed)

    def random_value(common_values: Sequence, edge_cases: Sequence = ()):
        return rng.choice(
            common_values
            if rng.random() < 0.85
            else [None, "", "NA", "null", *edge_cases]
        )

    def random_key(prefix: str, cardinality: int):
        index = 0 if rng.random() < 0.2 else rng.randrange(cardinality)
        return random_value(
            [f"{prefix}{index}"], [f"{prefix.upper()}1", f" {prefix}1", "none"] * 2
        )

    def random_timestamp():
        offset = timedelta(days=rng.randrange(45) * 9, hours=rng.choice([0, 12]))
        return random_value(
            [str(datetime(2023, 10, 1) + offset)],
            [
                "1999-12-31 23:59:59",
                "2031-01-01 00:00:00",
                "2024-02-30 00:00:00",
                "2024-03-10",
            ]
            + ["2024-03-10 02:30:00", "9999-12-31 00:00:00"],
        )

    def random_number():
        return random_value(
            ["10", "10", "2.675", " 7. ", "1e2", "33.3"],
            ["-5", "-0.001", "12d", "1e400"],
        )

    def random_address(prefix: str) -> dict:
        edge_case_cities = [" ", 'a "b", c\\', "\uff5e", "\U0001f4e6"]
        return {
            f"{prefix}_zip_code_prefix": random_value(["01409", "20000"]),
            f"{prefix}_city": random_value(
                ["Alba", " alba\n", "Borda"], edge_case_cities
            ),
            f"{prefix}_state": random_value(["aa", "BB", "\x1fbb\u3000"], [" "]),
        }

    def make_order_row() -> dict:
        timestamps = {name: random_timestamp() for name in ORDER_TIMESTAMP_COLUMNS}
        status = random_value(["delivered", " Delivered", "shipped"], [" "])
        ids = {"order_id": random_key("o", 70), "customer_id": random_key("c", 40)}
        return {**ids, "order_status": status, **timestamps}

    def make_item_row() -> dict:
        return {
            "order_id": random_key("o", 75),
            "order_item_id": rng.choice([1, 1, 2, 2, 3, 4, 5, 6, None]),
            "product_id": random_key("p", 18),
            "seller_id": random_key("s", 9),
            "shipping_limit_date": random_timestamp(),
            "price": random_number(),
            "freight_value": random_number(),
        }

    def make_revised_item_row() -> dict:
        position = random_value(
            ["1.0", "2.0", "3", " +04 ", "0.5e1"], ["1.5", "two", "3000000000"]
        )
        notes = {
            "change_reason": random_value(["repriced", 'a "b", c\\']),
            "seller_note": random_value(["a\r\nb", "a\n\nb", "\r", '"\n"']),
        }
        return {**make_item_row(), "order_item_id": position, **notes}

    def make_payment_row() -> dict:
        return {
            "order_id": random_key("o", 80),
            "payment_sequential": rng.choice([1, 2, None]),
            "payment_type": random_value(["card", "voucher", None], ["Card"]),
            "payment_installments": rng.choice([1, None]),
            "payment_value": random_number(),
        }

    def make_customer_row() -> dict:
        ids = {
            "customer_id": random_key("c", 38),
            "customer_unique_id": random_key("u", 90),
        }
        return {**ids, **random_address("customer")}

    def make_product_row() -> dict:
        measures = {name: random_number() for name in SOURCES["products"]}
        category = random_value(["livros", "jogos", "moda"], ["outros"])
        return {
            **measures,
            "product_id": random_key("p", 17),
            "product_category_name": category,
        }

    def make_run_log_row(run_id: int) -> dict:
        start = datetime(2024, 1, 25) + timedelta(hours=rng.randrange(40) * 12)
        finish = start + timedelta(
            seconds=rng.choice([0, 1.5, 60, 60, 10_800, 10_801, -1])
        )
        return {
            "id": run_id,
            "table_name": rng.choice(
                ["bronze_orders", "bronze_orders", "dim_date", "Dim_date"]
            ),
            "run_started_at": start,
            "run_finished_at": rng.choice([finish] * 30 + [None]),
            "status": rng.choice(
                ["success", "failed"] * 4 + ["running", "Success", None]
            ),
            "rows_loaded": rng.choice([0, 5, None]),
            "watermark_value": rng.choice([start, start - timedelta(days=9), None]),
            "error_message": rng.choice([None, "", "disk\nfull"]),
        }

    def make_rows(row_factory, count: int, with_export_no: bool = False) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.sample(rows, count // 8)
        return [
            {**row, "export_no": rng.randint(1, 3)} if with_export_no else row
            for row in rows
        ]

    records = [
        "s1,01409,Nova,cc",
        's8,,"a ""b"", c\n",NA',
        '"s9"',
        "s2,1,x,y,z",
        '"s3,1',
    ]
    records += [
        '"s4"x,1',
        None,
        "",
        ",1,x,y",
        's5,1,5" disk,\\',
        "s1,2,later,dd",
        "s6,1,x\n",
    ]
    return {
        "orders": make_rows(make_order_row, 140, with_export_no=True),
        "order_items": make_rows(make_item_row, 500, with_export_no=True),
        "customers": make_rows(make_customer_row, 90, with_export_no=True),
        "products": make_rows(make_product_row, 45),
        "payments": make_rows(make_payment_row, 150, with_export_no=True),
        "sellers": [
            {
                "line_no": 3 * n,
                "seller_id": random_key("s", 8),
                **random_address("seller"),
            }
            for n in range(25)
        ],
        "category_translation": [
            make_translation(),
            make_translation(),
            make_translation("jogos", "games"),
            make_translation("jogos", "toys"),
            make_translation("moda", "NA"),
            make_translation(None, "uncategorized"),
        ],
        "revised_orders": make_rows(make_order_row, 40),
        "revised_customers": make_rows(make_customer_row, 30),
        "revised_products": make_rows(make_product_row, 15),
        "revised_sellers_csv": [
            {"line_no": n, "csv_text": text} for n, text in enumerate(records)
        ],
        "run_log": [
            make_run_log_row(run_id) for run_id in rng.sample(range(1000), 200)
        ],
        "revised_order_items": make_rows(make_revised_item_row, 80),
        "redated_orders": make_rows(make_order_row, 12),
    }
