"""Estimate freight cost from weight, volume and route, as a baseline for detecting outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import FACT, PRODUCT_MEASURES
from tillhouse.operators.regression import fit_least_squares
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.session import materialize

FEATURES = {
    "weight": "CAST(weight_g AS double)",
    "volume": "CAST(length_cm * height_cm * width_cm AS double)",
    "interstate": "IF(seller_state <> customer_state, 1D, 0D)",
}


def expected_freight(items: DataFrame) -> DataFrame:
    """Fit a linear regression for freight cost and return each item's prediction.

    Cleaning fills missing values with 0, so only items with positive freight and product
    measurements are included.
    """
    training_df = materialize(
        items.filter(
            f"least(freight_value, {', '.join(PRODUCT_MEASURES)}) > 0"
        ).selectExpr(
            *FACT.key,
            "freight_value",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    prediction = fit_least_squares(training_df, list(FEATURES), "freight_value")
    return training_df.select(
        *FACT.key, "freight_value", prediction.alias("expected_freight")
    )


def freight_cost_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's actual freight cost and the cost predicted from its size and route."""
    tables = open_tables(spark, folder)
    return expected_freight(
        read_sales(tables, *PRODUCT_MEASURES, "seller_state", "customer_state")
    )
