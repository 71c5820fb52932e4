"""Tests for versioned tables, upserts and the run log."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.samples import make_translation
from tests.support import (
    assert_rows,
    assert_valid_surrogate_keys,
    make_df,
    force_multiple_files,
    make_source_df,
)
from tillhouse.catalog import RUN_TABLES
from tillhouse.operators.joins import KeySet
from tillhouse.storage.run_log import LoadAttempt
from tillhouse.storage.table import ConcurrentLoadError
from tillhouse.storage.upsert import ConstraintError, find_rows, upsert

SELLER_SCHEMA = "seller_id string, city string, state string, zip_prefix string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("bronze_category_translation")


def names(spark, *values):
    return make_source_df(
        spark, "category_translation", [make_translation(v, v) for v in values]
    )


def upsert_sellers(warehouse, *rows, **options):
    sellers_df = make_df(
        warehouse.spark, [(*row, "AA", None) for row in rows], SELLER_SCHEMA
    )
    return upsert(warehouse, "dim_sellers", sellers_df, **options)


def test_created_tables_are_empty_with_declared_schemas(warehouse):
    warehouse.create_tables()
    warehouse.create_tables()
    assert warehouse.table_names() == [spec.name for spec in RUN_TABLES]
    for spec in RUN_TABLES:
        assert warehouse.read(spec.name).dtypes == list(spec.columns.items())
        assert warehouse.table(spec.name).version().number == 1
    assert warehouse.read("fact_order_items").isEmpty()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(names(spark, "a"))
    snapshot_df = table.read()
    assert table.replace(names(spark, "b", "c")) == 2
    assert_rows(snapshot_df, [("a", "a")])
    assert_rows(table.read(), [("b", "b"), ("c", "c")])
    assert_rows(table.read(table.version(1)), [("a", "a")])


def test_unpublished_and_failed_writes_are_invisible(spark, table):
    table.append(names(spark, "a"))
    table.stage(names(spark, "b"), table.version())
    failing_df = spark.range(9).select(
        expr("IF(id = 8, raise_error('broken input'), 'x') AS product_category_name"),
        expr("'x' AS product_category_name_english"),
    )
    with pytest.raises(Exception, match="broken input"):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", "a")])


def test_publish_after_concurrent_load_raises(spark, table):
    base_version = table.version()
    staged = table.stage(names(spark, "slow"), base_version)
    table.append(names(spark, "fast"))
    with pytest.raises(ConcurrentLoadError):
        table.publish(base_version.swap(staged.files))
    assert_rows(table.read(), [("fast", "fast")])


def test_version_defaults_to_latest(table):
    for number in range(1, 20):
        table.publish(replace(table.version(), last_key=number))
        assert (table.version().number, table.version().last_key) == (number, number)


def test_compaction_preserves_rows_and_audit_timestamps(spark, table):
    for name in "aab":
        table.append(names(spark, name))
    rows_before = table.read(extras=True).collect()
    table.compact()
    assert len(table.version().files) == len(table.read().inputFiles()) == 1
    assert_rows(table.read(extras=True), list(map(tuple, rows_before)))
    age = datetime.now(UTC).replace(tzinfo=None) - rows_before[0]["_ingested_at"]
    assert timedelta(0) < age < timedelta(minutes=30)


def test_compaction_merges_updates_without_rewriting_large_initial_load(
    spark, warehouse
):
    table = warehouse.table("live_payment_totals")
    for order_count, line_count in ((5000, 1), (3, 2), (2, 3)):
        totals_df = spark.range(order_count, numPartitions=1).selectExpr(
            "md5(string(id)) AS order_id",
            "'card' AS payment_type",
            "1 AS payment_value",
            f"{line_count} AS payment_lines",
        )
        table.append(totals_df)
    large_file = table.version().files[0]
    assert table.compact(file_bytes=50_000) == 3
    assert table.version().files[:-1] == [large_file]
    assert_rows(
        table.read().groupBy("payment_lines").count(), [(1, 4997), (2, 1), (3, 2)]
    )


def test_retired_files_exclude_retained_versions_and_running_loads(spark, table):
    (orphan_file,) = table.stage(names(spark, "crashed"), table.version()).files
    for name in "abc":
        table.replace(names(spark, name))
    table.stage(names(spark, "running"), table.version())
    v1_file, v2_file = (table.version(number).files[0] for number in (1, 2))

    def get_retired_files(keep_versions: int) -> set[str]:
        return {
            path.rpartition("/data/")[2] for path in table.retired_files(keep_versions)
        }

    assert get_retired_files(9) == {orphan_file}
    assert get_retired_files(2) == {orphan_file, v1_file}
    assert get_retired_files(1) == {orphan_file, v1_file, v2_file}
    with pytest.raises(ValueError):
        table.retired_files(0)


def test_upsert_preserves_surrogate_keys_and_rows_missing_from_source(warehouse):
    upsert_sellers(warehouse, ("stays", "x"), ("moves", "x"), ("leaves", "x"))
    keys = dict(
        warehouse.read("dim_sellers").select("seller_id", "seller_key").collect()
    )
    result = upsert_sellers(warehouse, ("stays", "x"), ("moves", None), ("joins", "y"))
    sellers_df = warehouse.read("dim_sellers")
    assert (result.offered, result.inserted, result.updated) == (3, 1, 1)
    assert_rows(
        sellers_df.select("seller_id", "city"),
        [("stays", "x"), ("moves", None), ("leaves", "x"), ("joins", "y")],
    )
    assert (
        keys.items()
        <= dict(sellers_df.select("seller_id", "seller_key").collect()).items()
    )
    assert_valid_surrogate_keys(sellers_df, "seller_key")


def test_upsert_rewrites_only_files_with_changed_rows(spark, warehouse):
    table = warehouse.table("dim_sellers")
    with force_multiple_files(spark):
        upsert_sellers(warehouse, *((f"s{number}", "x") for number in range(200)))
    files_before = table.version().files
    keys = table.read().select("seller_id", "seller_key").collect()
    upsert_sellers(warehouse, ("s1", "x"), ("s2", "x"))
    assert table.version().files == files_before and len(files_before) == 8
    upsert_sellers(warehouse, ("s1", "x"), ("s2", "y"))
    assert len(set(files_before) - set(table.version().files)) == 1
    assert_rows(table.read().filter("city = 'y'").select("seller_id"), [("s2",)])
    assert_rows(table.read().select("seller_id", "seller_key"), list(map(tuple, keys)))


def test_version_manifest_listing_folders_is_still_readable(spark, warehouse, table):
    (file,) = table.stage(names(spark, "a"), table.version()).files
    manifest = {"number": 1, "folders": [file.partition("/")[0]], "watermark": None}
    versions_dir = Path(warehouse.folder, table.spec.name, "versions")
    versions_dir.mkdir()
    (versions_dir / "0000000001.json").write_text(json.dumps({"version": manifest}))
    assert_rows(table.read(), [("a", "a")])


def test_upsert_without_updatable_columns_only_inserts(warehouse):
    upsert_sellers(warehouse, ("a", "x"))
    upsert_sellers(warehouse, ("a", "y"), ("b", "y"), updatable=())
    assert_rows(
        warehouse.read("dim_sellers").select("seller_id", "city"),
        [("a", "x"), ("b", "y")],
    )


def test_upsert_with_prefiltered_target_leaves_other_rows_unchanged(spark, warehouse):
    upsert_sellers(warehouse, ("a", "x"), ("b", "x"))
    keys_df = make_df(spark, [("b",), ("c",), ("unused",)], "seller_id string")
    matched_df = find_rows(
        warehouse.table("dim_sellers"), KeySet.of(keys_df, "seller_id")
    )
    result = upsert_sellers(warehouse, ("b", "y"), ("c", "y"), stored=matched_df)
    assert (result.inserted, result.updated) == (1, 1)
    cities_df = warehouse.read("dim_sellers").select("seller_id", "city")
    assert_rows(cities_df, [("a", "x"), ("b", "y"), ("c", "y")])


def test_upsert_rejects_null_and_duplicate_keys_even_for_unchanged_rows(warehouse):
    upsert_sellers(warehouse, ("a", "x"))
    with pytest.raises(
        ConstraintError, match="2 rows with a null key; 1 repeated keys"
    ):
        upsert_sellers(
            warehouse, ("a", "x"), ("a", "x"), (None, "x"), (None, "x"), ("fine", "x")
        )
    assert_rows(warehouse.read("dim_sellers").select("seller_id"), [("a",)])


def test_attempt_is_logged_at_start_and_updated_on_success(warehouse):
    log = warehouse.run_log
    assert log.read().isEmpty()
    with log.attempt("bronze_orders") as attempt:
        assert_rows(log.read().select("status", "run_finished_at"), [("running", None)])
        attempt.rows_loaded, attempt.watermark_value = 2**40, datetime(
            2024, 3, 10, 2, 30
        )
    assert log.read().first().asDict() == vars(attempt)
    assert attempt.status == "success"


def test_run_log_is_partitioned_by_attempt_start_date(warehouse):
    midnight = datetime(2024, 3, 2)
    for started_at in (midnight - timedelta(seconds=1), midnight):
        entry = LoadAttempt("dim_date", run_started_at=started_at)
        warehouse.run_log.record(entry)
        finished_at = midnight + timedelta(hours=1)
        warehouse.run_log.record(
            replace(entry, status="success", run_finished_at=finished_at)
        )
    recent_df = warehouse.run_log.read(since=midnight.date())
    assert_rows(recent_df.select("run_started_at", "status"), [(midnight, "success")])
    assert all("/day=2024-03-02/" in path for path in recent_df.inputFiles())
    assert_rows(warehouse.run_log.read().select("status"), [("success",)] * 2)


def test_failure_is_logged_and_reraised(warehouse):
    with pytest.raises(OSError), warehouse.run_log.attempt("dim_date") as attempt:
        attempt.rows_loaded = 5
        raise OSError('disk "a"\nis full')
    assert_rows(
        warehouse.run_log.read().select("status", "rows_loaded", "error_message"),
        [("failed", 0, 'OSError: disk "a"\nis full')],
    )


@pytest.mark.parametrize(
    "entry",
    [
        LoadAttempt(""),
        LoadAttempt("dim_date", run_started_at=None),
        LoadAttempt("dim_date", status="done"),
    ],
)
def test_invalid_log_entries_are_rejected(warehouse, entry):
    with pytest.raises(ValueError):
        warehouse.run_log.record(entry)
    assert warehouse.run_log.read().isEmpty()
