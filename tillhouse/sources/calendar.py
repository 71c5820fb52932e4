"""Calendar generation for the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.times import date_key, key_of_day

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 12, 31)

# Date attributes as SQL expressions over `full_date`. Uses ISO weeks and English names.
DAY_ATTRIBUTES = {
    "year": "year(full_date)",
    "quarter": "quarter(full_date)",
    "month": "month(full_date)",
    "month_name": "date_format(full_date, 'MMMM')",
    "week": "weekofyear(full_date)",
    "day_of_week": "date_format(full_date, 'EEEE')",
    "is_weekend": "weekday(full_date) >= 5",
}


def day_attributes(*names: str) -> list[Column]:
    """Return the named date dimension attributes, derived from the `full_date` column."""
    return [expr(f"{DAY_ATTRIBUTES[name]} AS `{name}`") for name in names]


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension: one row per calendar day, with its date key and attributes."""
    return (
        spark.range(0, (LAST_DAY - FIRST_DAY).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{FIRST_DAY}', CAST(id AS int)) AS full_date")
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            *day_attributes(*DAY_ATTRIBUTES),
        )
    )


def in_calendar(date_key_col: str) -> Column:
    """Check whether a date key is within the calendar range. Returns null for a null key."""
    return col(date_key_col).between(key_of_day(FIRST_DAY), key_of_day(LAST_DAY))
