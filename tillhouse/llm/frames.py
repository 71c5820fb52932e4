"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.llm.arrays import combine_counts
from tillhouse.session import materialize_counted

# Broadcast threshold for rows with a few numeric columns, about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000

_VALUES_PER_TASK = 1_000_000


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return rows.withColumns({name: struct[name] for name in field_names})


def columns_except(rows: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except `excluded`, quoting names to handle special characters."""
    return [
        col(f"`{name.replace('`', '``')}`") for name in rows.drop(*excluded).columns
    ]


def sum_counts(
    rows: DataFrame, count_fn: Callable, key_type: str = "long"
) -> DataFrame:
    """Return the total `n` per `key`, where `count_fn` maps Arrow batches to (keys, counts) pairs.

    Counts are pre-aggregated within each task, so a hot key shuffles only one row per task.
    """
    partial_counts = rows.mapInArrow(
        lambda batches: combine_counts(count_fn(batches)), f"key {key_type}, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def estimate_num_partitions(spark: SparkSession, values: int) -> int:
    """Estimate the output partition count for a table built from `values` numbers or narrow rows.

    Shuffle partitions are sized for the full corpus. Using that many for a table of ids would
    produce many small files, where the overhead of creating and opening them dominates.
    """
    return max(spark.sparkContext.defaultParallelism, values // _VALUES_PER_TASK)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count the narrow side of a join, and broadcast it if it is small enough.

    This avoids shuffling the wide side, which holds texts or sets. Above `BROADCAST_ROWS`, the
    join falls back to a shuffle, with the same result.
    """
    materialized, row_count = materialize_counted(rows)
    return broadcast(materialized) if row_count <= BROADCAST_ROWS else materialized


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` does not appear in `excluded_docs`."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
