"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.samples import EXTRACT_COLUMNS, SourceRows
from tillhouse.catalog import SOURCES, to_ddl
from tillhouse.sql_specs import build_spec_sql
from tillhouse.storage.table import Table

# explain() prints to stdout, which is shared by all threads.
_EXPLAIN_LOCK = Lock()


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so reading it does not start a Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_source_df(spark: SparkSession, source: str, rows: SourceRows) -> DataFrame:
    return make_df(spark, list(rows), to_ddl(SOURCES[source]))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert row_multiset(df) == Counter(expected)


def plan(df: DataFrame) -> str:
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(*plans: str) -> list[set[str]]:
    """Return the input column names of each shuffle in the given query plans."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame collected or written within the context."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def record_and_run(df):
            plans.append(plan(df))
            return action(df)

        return record_and_run

    with (
        patch.object(df_class, "collect", with_plan_capture(df_class.collect)),
        patch.object(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        ),
    ):
        yield plans


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of extracts."""
    with duckdb.connect() as connection:
        for name in EXTRACT_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def run_spec_sql(folder: str, name: str) -> pa.Table:
    return run_sql(folder, build_spec_sql(name))


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        expected_values = pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9, abs=1e-9
        )
        assert actual[name].drop_null().to_pylist() == expected_values


def assert_valid_surrogate_keys(df: DataFrame, column: str) -> None:
    keys = [row[0] for row in df.select(column).collect()]
    assert len(set(keys)) == len(keys)
    assert all(key > 0 for key in keys)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_multiple_files(spark: SparkSession):
    """Temporarily force even small loads to write one file per shuffle partition."""
    overrides = {
        "adaptive.coalescePartitions.enabled": "false",
        "files.minPartitionNum": "64",
    }
    return settings(
        spark, {f"spark.sql.{name}": value for name, value in overrides.items()}
    )


def inject_publish_failure(table_name: str, after_publish: bool = False):
    """Patch `Table.publish` to fail just before or just after publishing the given table."""
    original_publish = Table.publish

    def failing_publish(table, draft):
        if table.spec.name != table_name:
            return original_publish(table, draft)
        if after_publish:
            original_publish(table, draft)
        raise OSError(f"crash while publishing {table_name}")

    return patch.object(Table, "publish", failing_publish)
