"""Tests for session configuration, the shared folder and concurrent jobs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.session import (
    apply_default_settings,
    materialize,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def test_scratch_data_is_written_to_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert {
        Path(urlparse(uri).path).parents[1] for uri in materialized_df.inputFiles()
    } == {shared_folder}
    assert Path(new_scratch_path(spark, "trial")).parent == shared_folder


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.openCostInBytes": "1m",
    }
    assert apply_default_settings(session, defaults) == [
        "spark.sql.files.openCostInBytes"
    ]
    assert [session.conf.get(name) for name in defaults] == ["America/New_York", "1m"]


def test_concurrent_jobs_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
