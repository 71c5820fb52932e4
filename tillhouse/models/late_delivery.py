"""Predict the probability of late delivery from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.layers import open_tables
from tillhouse.plans.star import read_sales
from tillhouse.session import materialize

SCORING_START_DATE = date(2024, 7, 1)

# These columns are target-encoded as the late rate of past orders with the same value.
RISK_FACTORS = ("customer_state", "seller_state", "seller_id")

# Weight of the prior, in orders, when smoothing a value's late rate toward the overall rate.
PRIOR_ORDERS = 20


def predict_late_probabilities(
    items: DataFrame, scoring_start: date = SCORING_START_DATE
) -> DataFrame:
    """Train a logistic regression and score orders placed on or after `scoring_start`.

    Training uses delivered orders placed before that date. If they are all late or all on time,
    every prediction is their late rate. If there are none, every prediction is 0.5.
    """
    order_factors = materialize(_build_order_risk_factors(items, scoring_start))
    distinct_orders = order_factors.filter("factor = 'customer_state'")
    n_train, n_late = distinct_orders.selectExpr("count(label)", "sum(label)").first()
    late_rate = n_late / n_train if n_train else 0.5
    orders = _build_order_features(order_factors, late_rate)
    probability = lit(late_rate)
    if n_train and 0 < n_late < n_train:
        orders = materialize(orders)
        probability = _fit_logistic_regression(orders.filter("label IS NOT NULL"))
    return orders.filter("scored").select(
        "order_id", "was_late", probability.alias("late_probability")
    )


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late probability and actual outcome for each order from July 2024 onward."""
    return predict_late_probabilities(
        read_sales(open_tables(spark, folder), *RISK_FACTORS, "weight_g")
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over `features`.

    This avoids `model.transform`, which serializes the training summary, and with it the
    SparkSession, to the executors. That fails once the session has observed metrics, which
    happens on every table load.
    """
    vectors = training_df.select(
        "label", array_to_vector(col("features")).alias("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, start=lit(model.intercept))))


def _build_order_risk_factors(items: DataFrame, scoring_start: date) -> DataFrame:
    """Return one row per order, risk factor and value. Only training orders have a `label`."""
    stack_args = ", ".join(f"'{name}', coalesce({name}, '')" for name in RISK_FACTORS)
    return (
        items.selectExpr(
            "*", f"stack({len(RISK_FACTORS)}, {stack_args}) AS (factor, value)"
        )
        .groupBy("order_id", "factor", "value")
        .agg(
            expr(f"max(order_date_key) >= {scoring_start:%Y%m%d} AS scored"),
            expr("max(delivery_delay_days) > 0 AS was_late"),
            expr("count(*) AS items"),
            expr("max(freight_value) AS freight"),
            expr("max(weight_g) AS weight"),
            expr("max(IF(seller_state = customer_state, 0, 1)) AS interstate"),
        )
        .withColumn("label", expr("IF(scored, NULL, int(was_late))"))
    )


def _build_order_features(order_factors: DataFrame, late_rate: float) -> DataFrame:
    factor_stats = order_factors.groupBy("factor", "value").agg(
        expr("count(label) AS past_orders"), expr("count_if(label = 1) AS past_late")
    )
    # Use leave-one-out encoding so a training order's label does not leak into its features.
    smoothed_rate_sql = f"""
        (past_late - zeroifnull(label) + {PRIOR_ORDERS * late_rate!r}D)
        / (past_orders - int(label IS NOT NULL) + {PRIOR_ORDERS})"""
    features = [
        *(
            f"max(IF(factor = '{name}', ln({smoothed_rate_sql}), NULL))"
            for name in RISK_FACTORS
        ),
        "ln(sum(IF(factor = 'seller_id', items, 0)))",
        "ln(count_if(factor = 'seller_id'))",
        "log1p(greatest(max(freight), 0))",
        "double(max(freight) <= 0)",
        "log1p(greatest(max(weight), 0))",
        "double(max(interstate))",
    ]
    return (
        lookup_join(order_factors, factor_stats, ["factor", "value"])
        .groupBy("order_id")
        .agg(
            *(F.max(name).alias(name) for name in ("scored", "was_late", "label")),
            expr(f"array({', '.join(features)}) AS features"),
        )
    )
