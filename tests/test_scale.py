"""Tests for scalability: skew handling, predicate pushdown, and partition and column pruning."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import assert_rows, plan, settings
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.matching import FactInputs, fact_rows, match_item_versions
from tillhouse.plans.star import read_sales
from tillhouse.reports.products import rank_top_products
from tillhouse.reports.revenue import compute_revenue_by_status

NUM_ROWS = 120_000


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto-broadcast and lower the AQE thresholds so skew is detected on small data."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        # Hot keys must be split even when the session does not force skew join optimization.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, spark_conf):
        yield


def largest_task_share(df: DataFrame, tmp_path) -> float:
    """Return the fraction of rows written by the largest task in the final stage."""
    output_dir = str(tmp_path / f"rows-{id(df)}")
    df.withColumn("task", spark_partition_id()).write.parquet(output_dir)
    counts = dict(
        df.sparkSession.read.parquet(output_dir).groupBy("task").count().collect()
    )
    assert sum(counts.values()) == NUM_ROWS
    return max(counts.values()) / NUM_ROWS


def make_skewed_df(spark) -> DataFrame:
    """Build a skewed DataFrame in which every third row has `key` '0'."""
    df = spark.range(NUM_ROWS, numPartitions=16)
    return df.selectExpr("id", "string(IF(id % 3 = 0, 0, id)) AS key")


def test_lookup_join_splits_hot_key_but_plain_join_does_not(
    spark, like_a_cluster, tmp_path
):
    df = make_skewed_df(spark).withColumn("payload", expr("md5(string(id))"))
    key_counts = df.groupBy("key").count()
    plain_join_df = df.join(key_counts, "key")
    lookup_join_df = lookup_join(df, key_counts, "key")
    assert largest_task_share(plain_join_df, tmp_path) > 1 / 3
    assert largest_task_share(lookup_join_df, tmp_path) < 0.1


def make_skewed_fact_inputs(spark, item_id_sql: str) -> FactInputs:
    """Build inputs where a third of the orders and items share one value for every join key."""
    keys = spark.range(NUM_ROWS).selectExpr("id", "string(id) AS key")
    return FactInputs(
        items=make_skewed_df(spark).selectExpr(
            "key AS order_id",
            f"int({item_id_sql}) AS order_item_id",
            "key AS product_id",
            "key AS seller_id",
            "xxhash64(id) AS price",
            "xxhash64(-id) AS freight_value",
        ),
        orders=make_skewed_df(spark).selectExpr(
            "key AS order_id",
            "key AS customer_id",
            "TIMESTAMP_NTZ '2024-03-01 10:00:00' AS order_purchase_timestamp",
            "'delivered' AS order_status",
            "int(id) AS delivery_delay_days",
        ),
        payments=keys.selectExpr("key AS order_id", "decimal(id) AS payment_value"),
        **{
            f"{dimension}s": keys.selectExpr(
                f"key AS {dimension}_id", f"id AS {dimension}_key"
            )
            for dimension in ("customer", "product", "seller")
        },
    )


def test_item_matching_distributes_skewed_order_across_tasks(
    spark, like_a_cluster, tmp_path
):
    assert (
        largest_task_share(
            match_item_versions(make_skewed_fact_inputs(spark, "id")), tmp_path
        )
        < 0.1
    )


def test_order_and_item_versions_do_not_cause_join_explosion(spark):
    # Joining 40,000 order versions to 40,000 item versions would produce 1.6 billion rows.
    hot_item = fact_rows(make_skewed_fact_inputs(spark, "1")).filter("order_id = '0'")
    assert_rows(
        hot_item.select("order_item_id", "delivery_delay_days"), [(1, NUM_ROWS - 3)]
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    query_plan = plan(keep_last(make_skewed_df(spark), ["key"]))
    assert re.search(r"partial_max.*\) Exchange", query_plan, re.DOTALL)
    assert "Window" not in query_plan


def test_top_products_are_limited_to_ten_before_shuffle(sample_warehouse):
    query_plan = plan(
        rank_top_products(
            read_sales(sample_warehouse, "product_id", "category_english")
        )
    )
    assert "row_number(), 10, Partial" in query_plan


def test_report_prunes_columns_and_skips_unused_dimension_joins(sample_warehouse):
    query_plan = plan(compute_revenue_by_status(read_sales(sample_warehouse)))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", query_plan)
    columns = {"order_id", "order_status", "price", "freight_value", "payment_value"}
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_order_year_filter_prunes_partitions(spark, sample_warehouse):
    sample_warehouse.register_views(["fact_order_items"])
    query_plan = plan(
        spark.sql("SELECT sum(price) FROM fact_order_items WHERE order_year = 2024")
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ = 2024", query_plan)


def test_sales_date_range_prunes_partitions_and_pushes_down_date_filter(
    sample_warehouse,
):
    march = read_sales(
        sample_warehouse, "seller_id", days=(date(2024, 3, 1), date(2024, 3, 31))
    )
    assert re.search(r"PartitionFilters: .*order_year#\d+ >= 2024", plan(march))
    assert "LessThanOrEqual(order_date_key,20240331)" in plan(march)
    all_sales = read_sales(sample_warehouse)
    assert (
        0 < march.count() == all_sales.filter("order_date_key DIV 100 = 202403").count()
    )
