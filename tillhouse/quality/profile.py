"""Profile source data before loading: missing values, padding, parse failures and hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.catalog import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURES, SOURCES, TEXT
from tillhouse.functions.numbers import readable_number
from tillhouse.functions.text import is_missing_marker, strip_padding
from tillhouse.functions.times import readable_time
from tillhouse.operators.joins import union_all
from tillhouse.plans.layers import open_tables
from tillhouse.quality.gates import check_layer
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import TableProvider

# Source columns that Silver converts to typed values, mapped to their parsers.
TYPED_COLUMNS: Mapping[str, Mapping[str, Callable[[str], Column]]] = {
    "orders": dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, readable_time),
    "order_items": {
        "shipping_limit_date": readable_time,
        "price": readable_number,
        "freight_value": readable_number,
    },
    "payments": {"payment_value": readable_number},
    "products": {f"product_{measure}": readable_number for measure in PRODUCT_MEASURES},
}


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per string column. Value statistics exclude nulls and null markers."""
    unpivoted_df = union_all(
        _unpivot_cells(
            df, table, {name: col(name) for name, dtype in df.dtypes if dtype == TEXT}
        )
        for table, df in tables.items()
    )
    return (
        unpivoted_df.groupBy("source_table", "column_name", "cell")
        .agg(F.sum("cells").alias("cells"))
        .withColumn("value", when(~is_missing_marker("cell"), col("cell")))
        .groupBy("source_table", "column_name")
        .agg(
            F.sum("cells").alias("total_rows"),
            _count_cells_where(isnull("cell")).alias("null_cells"),
            _count_cells_where(is_missing_marker("cell")).alias("marker_cells"),
            count("value").alias("distinct_values"),
            _count_cells_where(strip_padding("value") != col("value")).alias(
                "padded_cells"
            ),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )


def profile_parse_failures(bronze: TableProvider) -> DataFrame:
    """Return missing, valid and invalid counts and the top unparseable value per typed column."""

    # Discard values that parse successfully so that only unparseable strings are shuffled.
    def get_parse_status(column: str, parser: Callable[[str], Column]) -> Column:
        invalid_value = when(parser(column).isNull(), col(column))
        return struct(isnull(column).alias("missing"), invalid_value.alias("offender"))

    unpivoted_df = union_all(
        _unpivot_cells(
            bronze.read(f"bronze_{source}"),
            f"raw_{source}",
            {
                column: get_parse_status(column, parser)
                for column, parser in parsers.items()
            },
        )
        for source, parsers in TYPED_COLUMNS.items()
    )
    top_invalid_sql = (
        "min_by(offender, (-cells, offender)) FILTER (WHERE offender IS NOT NULL)"
    )
    return (
        unpivoted_df.select("source_table", "column_name", "cell.*", "cells")
        .groupBy("source_table", "column_name", "missing", "offender")
        .agg(F.sum("cells").alias("cells"))
        .groupBy("source_table", "column_name")
        .agg(
            _count_cells_where(col("missing")).alias("missing_cells"),
            _count_cells_where(~col("missing") & isnull("offender")).alias(
                "readable_cells"
            ),
            _count_cells_where(isnotnull("offender")).alias("unreadable_cells"),
            expr(top_invalid_sql).alias("top_unreadable"),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Return keys that make up at least `min_percent` of a column's non-null values, with counts.

    The first pass uses a frequent-items sketch to find at most 200 / `min_percent` candidates per
    column, with no false negatives. The second counts only those, so other keys are never shuffled.
    """
    candidates = df.freqItems(list(columns), support=min_percent / 200).first()
    candidate_columns = (
        when(col(column).isin(values), col(column)).alias(column)
        for column, values in zip(columns, candidates, strict=True)
    )
    not_null_flags = (isnotnull(column).alias(f"{column}_filled") for column in columns)
    stack_args = ", ".join(
        f"'{column}', `{column}`, `{column}_filled`" for column in columns
    )
    return (
        df.select(*candidate_columns, *not_null_flags)
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, key_value, filled)"
        )
        .filter("filled")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_lines"))
        .withColumn(
            "total_lines", F.sum("approx_lines").over(Window.partitionBy("column_name"))
        )
        .filter(
            f"key_value IS NOT NULL AND approx_lines * 100 >= total_lines * {min_percent:d}"
        )
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, padding, cardinality and lengths for the extracts' string columns."""
    extracts = Extracts(spark, folder)
    return profile_text({f"raw_{source}": extracts.cells(source) for source in SOURCES})


def coercion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the timestamps and numbers that cleaning silently coerces to null or zero."""
    return profile_parse_failures(open_tables(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sellers and products that each account for at least 1% of order item rows."""
    items_df = open_tables(spark, folder).read("bronze_order_items")
    return find_hot_keys(items_df, ["seller_id", "product_id"])


def bronze_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run threshold checks on raw sources for null ids, negative amounts and duplicate orders."""
    return check_layer(open_tables(spark, folder), "bronze")


def _unpivot_cells(
    df: DataFrame, table_name: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight row per column so empty tables appear."""
    weighted_df = df.withColumns(dict(columns)).select(*columns, lit(1).alias("cells"))
    placeholder_df = df.sparkSession.sql("SELECT 0 AS cells")
    return (
        weighted_df.unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot("cells", list(columns), "column_name", "cell")
        .selectExpr(f"'{table_name}' AS source_table", "*")
    )


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cells")).otherwise(0))
