"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# IDs account for most of a table's size and compress poorly with Snappy, Spark's default codec.
PARQUET_CODEC = "zstd"

STARTUP_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One run compiles several hundred classes, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; `settings` adds to or overrides them."""
    builder = SparkSession.builder.appName("tillhouse")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    if _is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        apply_default_settings(spark, {"spark.sql.shuffle.partitions": str(cores)})
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any settings not already set on the session, and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because other machines could not read a local folder and it would be lost with its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives joins accurate size statistics,
    so Spark broadcasts the result exactly when it is small. `codec` defaults to the session's codec.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder, compression=codec)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_counted(
    rows: DataFrame, codec: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, count("*").alias("rows")), codec
    )
    return materialized, observation.get["rows"]


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs run to completion before the first failure, if any, is raised.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
