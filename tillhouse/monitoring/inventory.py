"""Row counts and summary metrics computed from the warehouse's stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tillhouse.catalog import BRONZE, FACT, GOLD, RUN_TABLES, TABLES, TableSpec
from tillhouse.functions.numbers import total
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import union_all
from tillhouse.operators.merge import compare_contents
from tillhouse.plans.silver import SILVER_TRANSFORMS
from tillhouse.quality.checks import QualityGateError
from tillhouse.storage.table import TableVersion
from tillhouse.storage.warehouse import Warehouse


def count_table_rows(
    warehouse: Warehouse, specs: Iterable[TableSpec] = RUN_TABLES
) -> DataFrame:
    """Return `table_name`, `layer` and `stored_rows` for each table."""
    return union_all(
        warehouse.read(spec.name).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{spec.layer}' AS layer",
            "count(*) AS stored_rows",
        )
        for spec in specs
    )


def summarize_run(
    warehouse: Warehouse, failure: QualityGateError | None = None
) -> DataFrame:
    """Return each table's status, row count and quality gate result after a run.

    Pass `failure` if the run failed a quality gate. The status comes from the table's latest load,
    except that Gold tables are 'skipped' when the Silver gate failed.
    """
    failed_layer = failure.layer if failure else None
    layer = col("layer")
    is_skipped = (layer == "gold") & lit(failed_layer == "silver")
    is_checked = (layer != "bronze") & ~is_skipped
    latest_loads = keep_last(
        warehouse.run_log.read().select("table_name", "run_started_at", "status"),
        ["table_name"],
        ["run_started_at"],
    )
    return (
        count_table_rows(warehouse)
        .join(latest_loads, "table_name", "left")
        .select(
            "table_name",
            "layer",
            when(is_skipped, "skipped").otherwise(col("status")).alias("status"),
            "stored_rows",
            when(is_checked, ~layer.eqNullSafe(failed_layer)).alias(
                "layer_checks_passed"
            ),
        )
    )


def summarize_quality_gates(
    warehouse: Warehouse, failure: QualityGateError | None = None
) -> DataFrame:
    """Return a one-row run summary with failed Silver checks and selected table row counts."""
    failed_checks = (
        list(failure.failures) if failure and failure.layer == "silver" else []
    )
    count_aliases = {
        "silver_orders": "silver_order_rows",
        "dim_customers": "dim_customer_rows",
        FACT.name: "fact_rows",
    }
    return count_table_rows(warehouse, (TABLES[name] for name in count_aliases)).select(
        lit(len(failed_checks)).alias("failed_checks"),
        lit("; ".join(failed_checks) or None).cast("string").alias("failed_names"),
        lit(not failed_checks).alias("gold_loaded"),
        *(
            expr(f"sum(IF(table_name = '{name}', stored_rows, 0)) AS {alias}")
            for name, alias in count_aliases.items()
        ),
    )


def summarize_bronze(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null cell count and watermark of each Bronze table."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec.name)
        version = table.version()
        null_count_sql = " + ".join(
            f"count_if({name} IS NULL)" for name in spec.columns
        )
        return table.read(version).select(
            lit(spec.name).alias("table_name"),
            expr("count(*) AS rows_loaded"),
            expr(f"{null_count_sql} AS null_cells"),
            timestamp_ntz_literal(version.watermark).alias("watermark_value"),
        )

    return union_all(map(summarize_table, BRONZE))


def summarize_silver(warehouse: Warehouse) -> DataFrame:
    """Return the input (Bronze) and output row counts for each Silver table."""
    counts = []
    for name, (_, inputs) in SILVER_TRANSFORMS.items():
        name_sql = f"'{name}' AS table_name"
        counts += [
            warehouse.read(inputs[0]).selectExpr(
                name_sql, "count(*) AS rows_in", "0L AS rows_out"
            ),
            warehouse.read(name).selectExpr(
                name_sql, "0L AS rows_in", "count(*) AS rows_out"
            ),
        ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(expr("sum(rows_in) AS rows_in"), expr("sum(rows_out) AS rows_out"))
    )


def summarize_gold(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys per Gold table, and dimension rows the fact table references."""
    fact = warehouse.read(FACT.name)
    foreign_keys = {
        dimension: column for column, (dimension, _) in FACT.foreign_keys.items()
    }

    def summarize_table(spec: TableSpec) -> DataFrame:
        keys = warehouse.read(spec.name).selectExpr(
            f"{spec.primary_key} AS key", "true AS stored"
        )
        referenced_rows_sql = "NULL"
        if spec.name in foreign_keys:
            keys = keys.union(fact.selectExpr(foreign_keys[spec.name], "false"))
            referenced_rows_sql = "zeroifnull(sum(IF(used, copies, 0)))"
        return (
            keys.groupBy("key")
            .agg(
                expr("count_if(stored) AS copies"), expr("bool_or(NOT stored) AS used")
            )
            .selectExpr(
                f"'{spec.name}' AS table_name",
                "zeroifnull(sum(copies)) AS stored_rows",
                "count_if(copies > 0 AND key IS NOT NULL) AS distinct_keys",
                f"CAST({referenced_rows_sql} AS bigint) AS referenced_rows",
            )
        )

    return union_all(map(summarize_table, GOLD))


def summarize_fact_partitions(warehouse: Warehouse, since: TableVersion) -> DataFrame:
    """Summarize each `order_year` fact partition and flag those rewritten after version `since`."""
    table = warehouse.table(FACT.name)
    current = table.version()
    rewritten_years = table.partitions(set(current.files) - set(since.files))
    return (
        table.read(current, extras=True)
        .groupBy("order_year")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            total("price + freight_value").alias("revenue"),
            F.min("order_date_key").alias("first_date_key"),
            F.max("order_date_key").alias("last_date_key"),
        )
        .withColumn("rewritten", col("order_year").isin(rewritten_years))
    )


def get_current_versions(warehouse: Warehouse) -> dict[str, TableVersion]:
    """Return the current table versions in all three layers, for use with `count_changes_since`."""
    return {spec.name: warehouse.table(spec.name).version() for spec in RUN_TABLES}


def count_changes_since(
    warehouse: Warehouse, versions: Mapping[str, TableVersion]
) -> DataFrame:
    """Return previous, current and changed row counts per table, ignoring audit timestamps."""

    def count_changes(name: str) -> DataFrame:
        table = warehouse.table(name)
        previous = versions[name]
        current = table.version()
        # Data files are immutable, so versions with identical file lists only need a row count.
        if previous.files == current.files:
            count_exprs = (
                "count(*) AS rows_first",
                "count(*) AS rows_second",
                "0L AS rows_changed",
            )
            return table.read(current).selectExpr(*count_exprs)
        return compare_contents(table.read(previous), table.read(current))

    return union_all(
        count_changes(name).selectExpr(f"'{name}' AS table_name", "*")
        for name in versions
    )
