"""Tests for approximate aggregations and models, checked against error bounds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    assert_rows,
    assert_results_equal,
    make_df,
    run_sql,
    run_spec_sql,
)
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.freight import freight_cost_regression
from tillhouse.models.late_delivery import (
    late_delivery_classifier,
    predict_late_probabilities,
)
from tillhouse.models.segments import customer_segments, segment_persons
from tillhouse.reports.customers import approx_distinct_buyers
from tillhouse.reports.delivery import approx_delivery_time_quantiles
from tillhouse.reports.payments import allocate_payments
from tillhouse.sql_specs import build_spec_sql


@pytest.fixture(params=["sample_folder", "hostile_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    exact = run_sql(
        folder,
        f"""SELECT category_english, month_start, count(*), count(DISTINCT customer_unique_id)
            FROM ({build_spec_sql("person_sales")}) GROUP BY ROLLUP (category_english, month_start)""",
    )
    expected = {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in exact.to_pylist()
    }
    estimates = approx_distinct_buyers(spark, folder).collect()
    assert len(estimates) == len(expected)
    for level, category, month, item_count, buyer_count in estimates:
        assert level == ("month" if month else "category" if category else "all")
        assert item_count == expected[category, month][0]
        assert buyer_count == pytest.approx(
            expected[category, month][1], rel=0.05, abs=2
        )


def test_delivery_time_quantiles_are_within_rank_error(spark, folder):
    months = run_sql(
        folder,
        f"""SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
                   list(epoch(order_delivered_customer_date - order_purchase_timestamp)) AS seconds
            FROM ({build_spec_sql("silver_orders")})
            WHERE order_delivered_customer_date - order_purchase_timestamp IS NOT NULL
            GROUP BY month_start""",
    )
    durations = {
        row["month_start"]: sorted(row["seconds"]) for row in months.to_pylist()
    }
    estimates = approx_delivery_time_quantiles(spark, folder).collect()
    assert len(estimates) == len(durations)
    for month, count, *quantiles in estimates:
        assert count == len(durations[month])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(durations[month], 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_expected_freight_matches_least_squares_fit(spark, folder):
    measures = ["weight_g", "length_cm", "height_cm", "width_cm", "freight_value"]
    items = (
        run_spec_sql(folder, "sales").to_pandas().astype(dict.fromkeys(measures, float))
    )
    items = items[(items[measures] > 0).all(axis=1)].sort_values(
        ["order_id", "order_item_id"]
    )
    has_both_states = items.seller_state.notna() & items.customer_state.notna()
    design_matrix = np.column_stack(
        [
            np.ones(len(items)),
            items.weight_g,
            items.length_cm * items.height_cm * items.width_cm,
            has_both_states & (items.seller_state != items.customer_state),
        ]
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, items.freight_value)[0]
    fitted = sorted(freight_cost_regression(spark, folder).collect())
    assert [row.expected_freight for row in fitted] == pytest.approx(expected)


def test_segments_converge_and_are_ordered_by_revenue(spark, folder):
    segments = customer_segments(spark, folder)
    persons = run_spec_sql(folder, "customer_lifetime_value").select(
        segments.columns[:-1]
    )
    assert_results_equal(segments.drop("segment"), persons)

    result = segments.toArrow().to_pandas().astype({"revenue": float})
    points = np.column_stack(
        [
            result.recency_days,
            np.log1p(result.order_count),
            np.log1p(result.revenue.clip(lower=0)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    avg_revenue = result.groupby("segment").revenue.mean()
    assert list(avg_revenue.index) == [1, 2, 3, 4, 5]
    assert avg_revenue.is_monotonic_increasing
    centroids = np.array(
        [points[result.segment == seg].mean(axis=0) for seg in avg_revenue.index]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert (nearest == result.segment).mean() >= 0.98


def test_fewer_distinct_points_than_clusters_get_one_segment_each(spark):
    persons = make_df(
        spark,
        [("a", 7, 1, -5), ("b", 7, 1, 0), ("c", 7, 1, 90), ("d", 7, 1, 10)],
        "customer_unique_id string, recency_days int, order_count long, revenue decimal(18,2)",
    )
    assert_rows(
        segment_persons(persons).select("customer_unique_id", "segment"),
        [("a", 1), ("b", 1), ("d", 2), ("c", 3)],
    )


def test_late_delivery_classifier_meets_min_auc_on_holdout_months(spark, sample_folder):
    scores = late_delivery_classifier(spark, sample_folder)
    holdout_query = f"""SELECT DISTINCT order_id, delivery_delay_days > 0 AS was_late
                        FROM ({build_spec_sql("fact_items")}) WHERE order_date_key >= 20240701"""
    assert_results_equal(
        scores.drop("late_probability"), run_sql(sample_folder, holdout_query)
    )
    rows = scores.collect()
    assert all(0 <= row.late_probability <= 1 for row in rows)
    late_scores, on_time_scores = (
        np.array([row.late_probability for row in rows if row.was_late is label])
        for label in (True, False)
    )
    assert (late_scores[:, None] > on_time_scores).mean() >= 0.7


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_folder):
    items = spark.createDataFrame(run_spec_sql(sample_folder, "sales"))
    flip_labels_sql = (
        "IF(order_date_key >= 20240701, 1 - delivery_delay_days, delivery_delay_days)"
    )
    before, after = (
        dict(predict_late_probabilities(df).drop("was_late").collect())
        for df in (
            items,
            items.withColumn("delivery_delay_days", expr(flip_labels_sql)),
        )
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(("delay", "probability"), [(None, 0.5), (0, 0.0), (4, 1.0)])
def test_classifier_uses_base_rate_without_both_classes(
    spark, hostile_folder, delay, probability
):
    items = spark.createDataFrame(run_spec_sql(hostile_folder, "sales"))
    scores = predict_late_probabilities(
        items.withColumn("delivery_delay_days", lit(delay).cast("int"))
    )
    assert_rows(scores.select("late_probability").distinct(), [(probability,)])


def test_single_month_of_history_gives_flat_forecast(spark):
    schema = "category_english string, order_date_key int, revenue decimal(18,2)"
    items = make_df(spark, [("books", 20241105, 3), ("books", 20241130, 4)], schema)
    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]
    assert_rows(
        forecast_revenue(items), [("books", month, 0.0, 7.0) for month in months]
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_buyers,
        approx_delivery_time_quantiles,
        freight_cost_regression,
        late_delivery_classifier,
        customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_payment_allocations_sum_to_total_and_are_within_a_cent_of_pro_rata(spark):
    orders = {
        "thirds": ("100.00", ["1", "1", "1"]),
        "refund": ("-0.05", ["7", "-3", "0.01", "2"]),
        "weightless": ("0.10", ["0", "-1", "0"]),
        "huge": ("9999999999999999.99", ["199999999.98", "0.01", "199999999.97"]),
    }
    rows = [
        (order_id, position, Decimal(revenue), Decimal(payment))
        for order_id, (payment, revenues) in orders.items()
        for position, revenue in enumerate(revenues)
    ]
    amounts_ddl = "revenue decimal(18,2), payment_value decimal(18,2)"
    items = make_df(spark, rows, f"order_id string, order_item_id int, {amounts_ddl}")
    allocated = sorted(allocate_payments(items).collect())
    for order_id, (payment, revenues) in orders.items():
        amounts = [
            Fraction(row.allocated) for row in allocated if row.order_id == order_id
        ]
        weights = [max(Fraction(revenue), 0) for revenue in revenues]
        weights = weights if any(weights) else [1] * len(weights)
        shares = [Fraction(payment) * weight / sum(weights) for weight in weights]
        assert sum(amounts) == Fraction(payment)
        assert all(
            abs(amount - share) < Fraction(1, 100)
            for amount, share in zip(amounts, shares)
        )
