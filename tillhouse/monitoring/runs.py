"""Run log reports: attempt history, reliability metrics, failure streaks and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from tillhouse.functions.times import month_start_from_timestamp, seconds_between
from tillhouse.operators.flags import flag_rows
from tillhouse.operators.joins import union_all
from tillhouse.operators.running import with_preceding_values, with_preceding_sums
from tillhouse.plans.layers import open_tables
from tillhouse.plans.loads import Retries
from tillhouse.storage.run_log import RUN_LOG, STATUSES

# Maximum expected duration of a load.
TIME_LIMIT_SECONDS = 3 * 60 * 60

START_ORDER = ("run_started_at", "id")


def build_attempt_history(run_log: DataFrame) -> DataFrame:
    """Return every load attempt and its outcome, numbered per table by start time."""
    counted = with_preceding_sums(
        run_log.selectExpr("*", "1 AS tries"), ["table_name"], START_ORDER, ["tries"]
    )
    return counted.selectExpr(
        "table_name",
        "CAST(tries_before + 1 AS int) AS attempt",
        "status",
        "rows_loaded",
        "watermark_value",
        "error_message IS NOT NULL AS has_error",
    )


def summarize_monthly_health(run_log: DataFrame) -> DataFrame:
    """Aggregate run outcomes, row counts and durations per table and month.

    Duration metrics only include successful runs with valid start and finish times.
    """
    duration = seconds_between("run_started_at", "run_finished_at")
    is_valid_success = expr("status = 'success' AND run_finished_at >= run_started_at")
    runs = run_log.select(
        "table_name",
        month_start_from_timestamp("run_started_at").alias("month_start"),
        *START_ORDER,
        "status",
        "rows_loaded",
        when(is_valid_success, duration.cast("double")).alias("seconds"),
        when(is_valid_success, 1).otherwise(0).alias("timed"),
    )
    group_cols = ["table_name", "month_start"]
    # Compute the exact percentile from ranks: Spark's built-in buffers a whole group in one task.
    reaches_p95 = "(timed_before + 1) * 100 >= timed_overall * 95"
    return (
        with_preceding_sums(runs, group_cols, ["seconds", "id"], ["timed"])
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS run_count"),
            expr("count_if(status = 'success') AS successes"),
            expr("count_if(status = 'failed') AS failures"),
            expr("count(*) - count_if(status IN ('success', 'failed')) AS others"),
            expr(
                "sum(IF(status = 'success', zeroifnull(rows_loaded), 0)) AS rows_loaded"
            ),
            expr("avg(seconds) AS mean_seconds"),
            expr(f"min(seconds) FILTER (WHERE {reaches_p95}) AS p95_seconds"),
            expr("max(seconds) AS max_seconds"),
            max_by("status", struct(*START_ORDER)).alias("last_status"),
        )
    )


def find_failure_streaks(
    run_log: DataFrame, max_retries: int = Retries.times
) -> DataFrame:
    """Return each streak of consecutive failed loads per table, with its recovery time."""
    outcomes = run_log.filter("status IN ('success', 'failed')").selectExpr(
        "table_name",
        *START_ORDER,
        "run_finished_at",
        "error_message",
        "CAST(status = 'success' AS int) AS successes",
    )
    # Gaps and islands: a streak and the success that ends it share the same prior success count.
    failure_order = "IF(successes = 0, (run_started_at, id), NULL)"
    return (
        with_preceding_sums(outcomes, ["table_name"], START_ORDER, ["successes"])
        .groupBy("table_name", "successes_before")
        .agg(
            expr(f"min({failure_order}) AS first_failure"),
            expr("count_if(successes = 0) AS failures"),
            expr(f"max_by(error_message, {failure_order}) AS last_error"),
            expr("max(IF(successes = 1, run_finished_at, NULL)) AS recovered_at"),
        )
        .filter("failures > 0")
        .selectExpr(
            "table_name",
            "first_failure.id AS first_run_id",
            "first_failure.run_started_at AS started_at",
            "failures",
            "last_error",
            f"failures > {max_retries:d} AS retries_exhausted",
            "recovered_at",
        )
    )


def detect_anomalies(
    run_log: DataFrame, limit_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return one row per run and anomaly `kind`, using the latest start as the current time."""
    runs = run_log.withColumn(
        "latest_start", run_log.agg(F.max("run_started_at")).scalar()
    )
    status = col("status")
    run_checks = {
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "bad_finish": status.isin("success", "failed")
        & expr("run_finished_at IS NULL OR run_finished_at < run_started_at"),
        "over_limit": seconds_between("run_started_at", "run_finished_at")
        > limit_seconds,
        "stuck": (status == "running")
        & (seconds_between("run_started_at", "latest_start") > limit_seconds),
    }
    successes = run_log.filter(status == "success").select(
        "table_name", *START_ORDER, "watermark_value"
    )
    watermarks = with_preceding_values(
        successes, ["table_name"], START_ORDER, ["watermark_value"]
    )
    watermark_checks = {
        "watermark_lost": expr(
            "watermark_value IS NULL AND watermark_value_before IS NOT NULL"
        ),
        "watermark_fell": expr("watermark_value < watermark_value_before"),
    }
    return union_all(
        flag_rows(df, checks).selectExpr("id AS run_id", "table_name", "kind")
        for df, checks in ((runs, run_checks), (watermarks, watermark_checks))
    )


def run_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report load reliability, volume and duration per table and month."""
    return summarize_monthly_health(open_tables(spark, folder).read(RUN_LOG))


def run_log_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report consecutive load failures per table and when each streak recovered."""
    return find_failure_streaks(open_tables(spark, folder).read(RUN_LOG))


def run_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid, stuck and long-running loads, and lost or regressed watermarks."""
    return detect_anomalies(open_tables(spark, folder).read(RUN_LOG))
