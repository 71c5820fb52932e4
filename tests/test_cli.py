"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.samples import item, order, make_valid_sources, write_source_csvs
from tests.support import assert_rows
from tillhouse import cli


@pytest.fixture
def tillhouse(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command, checks its exit code and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*arguments: object, exit_code: int = 0) -> str:
        assert cli.main(list(map(str, arguments))) == exit_code
        return capsys.readouterr().out

    return run


def test_individual_stages_quality_checks_and_queries(tillhouse, warehouse, tmp_path):
    source_dir = write_source_csvs(tmp_path, make_valid_sources())
    warehouse_dir = warehouse.folder
    (tmp_path / "orders.csv").rename(tmp_path / "today.csv")

    tillhouse("ingest", source_dir, warehouse_dir, "--file", "orders", "today.csv")
    tillhouse("clean", warehouse_dir)
    tillhouse("check", warehouse_dir, "silver")
    tillhouse("check", warehouse_dir, "gold", exit_code=1)
    tillhouse("load", warehouse_dir)
    output = tillhouse(
        "sql", warehouse_dir, "SELECT order_year, price FROM fact_order_items"
    )
    assert "|2024      |10.00|" in output

    tillhouse(
        "report", warehouse_dir, "revenue_by_status", "--output", tmp_path / "out"
    )
    assert pq.read_table(tmp_path / "out")["revenue"].to_pylist() == [12]


@pytest.mark.parametrize(
    "command", [["check", "silver"], ["clean"], ["report", "revenue_by_day"]]
)
def test_nonexistent_warehouse_is_not_treated_as_empty(tillhouse, tmp_path, command):
    tillhouse(command[0], tmp_path / "mistyped", *command[1:], exit_code=1)
    assert not (tmp_path / "mistyped").exists()


def test_incremental_runs_with_lookback_and_maintenance_commands(
    tillhouse, warehouse, tmp_path
):
    updated_sources = {
        "orders": [order(), order("late", purchased="2024-02-27 00:00:00")],
        "order_items": [item(), item("late")],
    }
    for sources in (make_valid_sources(), make_valid_sources(**updated_sources)):
        source_dir = write_source_csvs(tmp_path, sources)
        tillhouse("run", source_dir, warehouse.folder, "--incremental", "--lookback", 7)
    silver_runs_df = warehouse.run_log.read().filter("table_name = 'silver_orders'")
    assert_rows(silver_runs_df.select("rows_loaded"), [(1,), (1,)])

    tillhouse("refresh", warehouse.folder, "daily_seller_sales")
    daily_sales_df = warehouse.read("daily_seller_sales").select(
        "order_date_key", "revenue"
    )
    assert_rows(daily_sales_df, [(20240227, 12), (20240301, 12)])

    retired_output = tillhouse("retired", warehouse.folder, "--keep-versions", 1)
    assert "/bronze_payments/data/" in retired_output
    assert "/bronze_orders/" not in retired_output
