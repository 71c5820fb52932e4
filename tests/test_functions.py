"""Tests for column functions, using Python as the reference. Malformed inputs are synthetic."""

from __future__ import annotations

import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import expr

from tests.support import make_df
from tillhouse.functions.numbers import (
    negative_number_sql,
    number_or_zero,
    readable_number,
    whole_number,
)
from tillhouse.functions.text import (
    MISSING_MARKERS,
    WHITESPACE_CHARS,
    markers_to_null,
    strip_padding,
)
from tillhouse.functions.times import (
    date_key,
    date_from_key,
    readable_time,
    timestamp_ntz_literal,
    whole_days_between,
)
from tillhouse.sources.calendar import build_date_dimension


def apply(spark, column_fn, values) -> dict:
    df = make_df(spark, [(value,) for value in values], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_only_exact_markers_become_null(spark):
    values = ["none", "Null", " NA", "na", " "]
    df = make_df(
        spark, [(text, 1) for text in (*MISSING_MARKERS, *values)], "text string, n int"
    )
    non_null_df = markers_to_null(df).filter("text IS NOT NULL AND n = 1")
    assert len(set(MISSING_MARKERS)) == 19
    assert sorted(row.text for row in non_null_df.collect()) == sorted(values)


def test_integers_are_parsed_exactly(spark):
    valid = {
        "1": 1,
        "1.0": 1,
        " +02 ": 2,
        "3.": 3,
        "1.2e+01": 12,
        "-0": 0,
        "1500e-2": 15,
    }
    valid |= {"0e999999999": 0, "-2147483648": -(2**31), ".5E1": 5}
    invalid = [
        "1.5",
        "1.001",
        "1,0",
        "1d",
        "two",
        "3000000000",
        "1e999999999",
        "1e-999999999",
    ]
    invalid += ["1." + "0" * 50 + "1", "\u0661", ".", "", None]
    assert apply(spark, whole_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_strip_padding_matches_python_strip(spark):
    assert WHITESPACE_CHARS == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    values = [f"{pad}a{pad}b{pad}" for pad in WHITESPACE_CHARS] + [
        "\u200ba\u200b",
        WHITESPACE_CHARS,
        "",
        "à ",
    ]
    assert apply(spark, strip_padding, values) == {
        text: text.strip() for text in values
    }


def test_parsed_decimals_round_half_away_from_zero(spark):
    expected = {
        " 12 ": "12",
        "\t12\n": "12",
        "+7.": "7",
        ".5": "0.5",
        "1e3": "1000",
        "2.5E+01": "25",
        "7.e1": "70",
        "2.675": "2.68",
        "-2.675": "-2.68",
        "5e-3": "0.01",
        "99999999.994": "99999999.99",
        "0" * 60 + "1": "1",
        "0." + "4" * 60: "0.44",
        "0e400": "0",
        "1e-400": "0",
        "1e-999999999": "0",
        "1e-99999999999": "0",
    }
    assert apply(spark, readable_number, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_invalid_numbers_parse_to_null_or_zero(spark):
    invalid = [
        "12d",
        "12f",
        "12,50",
        "$ 5",
        "1_000",
        "0x1A",
        "inf",
        "NaN",
        "1e400",
        "1e8",
        ".",
    ]
    invalid += [
        "99999999.995",
        "123456789012",
        "１２",
        "\xa012",
        "1e",
        "- 1",
        "1 2",
        "",
        None,
    ]
    assert set(apply(spark, readable_number, invalid).values()) == {None}
    assert set(apply(spark, number_or_zero, invalid).values()) == {0}


def test_negative_numbers_are_detected_before_rounding(spark):
    negative = ["-5", " -0.001", "-.004", "-1e-400"]
    others = ["-0", "-0.00e5", "5", "-12d", "-123456789012", None]
    actual = apply(
        spark, lambda column: expr(negative_number_sql(column)), negative + others
    )
    assert actual == {**dict.fromkeys(negative, True), **dict.fromkeys(others, False)}


def test_only_valid_timestamps_are_parsed(spark):
    # The second value falls in a DST gap in the session time zone, but must still parse.
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1678-01-01 00:00:00"]
    valid += ["2261-12-31 23:59:59"]
    invalid = [
        "2024-01-02",
        "02/01/2024",
        " 2024-01-02 00:00:00",
        "2024-01-02 00:00:00\n",
    ]
    invalid += ["2024-01-02T00:00:00", "2024-01-02 00:00:00.5", "2023-02-29 00:00:00"]
    invalid += ["2024-01-02 24:00:00", "2024-01-02 23:59:60", "2024-13-01 00:00:00"]
    invalid += ["1677-12-31 23:59:59", "2262-01-01 00:00:00", "2024-1-2 0:0:0", None]
    assert apply(spark, readable_time, valid + invalid) == {
        **{text: datetime.fromisoformat(text) for text in valid},
        **dict.fromkeys(invalid),
    }


def test_days_between_are_rounded_down_and_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 10)
    expected = {
        datetime(2024, 3, 9, 12): -1,
        datetime(2024, 3, 9): -1,
        datetime(2024, 3, 8, 23, 59, 59): -2,
        datetime(2024, 3, 10, 23, 59, 59): 0,
        datetime(2024, 3, 11): 1,
        None: None,
    }
    df = make_df(
        spark, [(start, end) for end in expected], "a timestamp_ntz, b timestamp_ntz"
    )
    assert dict(df.select("b", whole_days_between("a", "b")).collect()) == expected


def test_date_keys_round_trip(spark):
    timestamp = datetime(2024, 12, 31, 23, 59, 59, 5)
    df = spark.range(1).select(timestamp_ntz_literal(timestamp).alias("at"))
    row = (
        df.withColumn("key", date_key("at"))
        .withColumn("day", date_from_key("key"))
        .first()
    )
    assert tuple(row) == (timestamp, 20241231, date(2024, 12, 31))


def test_date_dimension_matches_python_for_every_date(spark):
    days = build_date_dimension(spark).collect()
    assert (len(days), days[0].date_key, days[-1].date_key) == (
        11_323,
        20000101,
        20301231,
    )
    for row in days:
        day = row.full_date
        assert tuple(row) == (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            f"{day:%A}",
            day.weekday() >= 5,
        )
