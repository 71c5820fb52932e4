"""Upserts, surrogate key assignment and table comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.functions.positions import PARTITION_ROW_INDEX_SQL

OUTCOME = "outcome"

# Maximum number of tasks that can assign surrogate keys in parallel.
MAX_TASKS = 2**20

# Number of hash buckets used to compare two tables. Only buckets that differ are shuffled.
COMPARISON_BUCKETS = 1024


def merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
    deleting: bool = False,
) -> DataFrame:
    """Return the post-upsert state of each source row. Both inputs must have one row per key.

    New keys take all source values. Existing keys take only `update_cols`, including nulls.
    Columns present on only one side pass through. Adds an `outcome` of 'inserted', 'updated' or
    'unchanged'. If `deleting` is set, rows found only in the target are returned as 'deleted'.
    """
    target_cols = target_df.columns
    source_cols = source_df.columns

    def build_merge_expr(name: str) -> str:
        if name in key_cols:
            return f"`{name}`"
        if name not in source_cols:
            return f"stored.`{name}`"
        if name not in target_cols:
            return f"offered.`{name}`"
        keep_target = "_offered IS NULL" if name in update_cols else "_exists"
        return f"IF({keep_target}, stored.`{name}`, offered.`{name}`) AS `{name}`"

    is_unchanged = " AND ".join(
        f"stored.`{name}` <=> offered.`{name}`" for name in update_cols
    )
    outcome_sql = f"""
        CASE WHEN _exists IS NULL THEN 'inserted'
             WHEN _offered IS NULL THEN 'deleted'
             WHEN {is_unchanged or "true"} THEN 'unchanged'
             ELSE 'updated'
        END AS {OUTCOME}"""
    existing = target_df.selectExpr("*", "true AS _exists").alias("stored")
    return (
        source_df.selectExpr("*", "true AS _offered")
        .alias("offered")
        .join(existing, list(key_cols), "full" if deleting else "left")
        .selectExpr(
            *map(build_merge_expr, dict.fromkeys(target_cols + source_cols)),
            outcome_sql,
        )
    )


def assign_surrogate_keys(
    df: DataFrame, surrogate_col: str, last_used: int
) -> DataFrame:
    """Fill nulls in `surrogate_col` with unique keys greater than `last_used`.

    Keys are interleaved across partitions, which avoids a sort or shuffle but leaves gaps. A load
    consumes key space in proportion to its largest partition, so a stream of small batches can
    run indefinitely. The keys are only stable once the rows are written.
    """
    new_key_sql = f"""
        IF(spark_partition_id() < {MAX_TASKS},
           {last_used + 1:d} + {PARTITION_ROW_INDEX_SQL} * {MAX_TASKS} + spark_partition_id(),
           raise_error('Cannot number rows in more than {MAX_TASKS} tasks'))"""
    return df.withColumn(
        surrogate_col, expr(f"coalesce(`{surrogate_col}`, {new_key_sql})")
    )


def classify_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], surrogate_col: str
) -> DataFrame:
    """Return `after` plus deleted rows, with `outcome` and the old surrogate key (`key_before`)."""
    value_cols = [
        name for name in before.columns if name not in (*key_cols, surrogate_col)
    ]
    previous = before.withColumnRenamed(surrogate_col, "key_before")
    return merge_rows(previous, after, key_cols, value_cols, deleting=True)


def find_changed_groups(
    first: DataFrame, second: DataFrame, group_expr: Column
) -> DataFrame:
    """Return the `group_expr` values, as `_group`, whose rows differ between the two tables.

    Only partial aggregates are shuffled. Groups are compared by row count and two checksums (sums
    of 64-bit row hashes), so a difference is missed only if both checksums collide.
    """
    # Hashing skips nulls, so include null flags to detect a value moving into a null column.
    hash_inputs = [*map(isnull, first.columns), *first.columns]
    hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(19,0)") for seed in (1, 2)
    )
    mismatches = (F.sum(value * col("_side")) != 0 for value in (lit(1), *hashes))
    return (
        first.selectExpr("*", "1 AS _side")
        .unionByName(second.selectExpr("*", "-1 AS _side"))
        .groupBy(group_expr.alias("_group"))
        .agg(greatest(*mismatches).alias("_differs"))
        .filter("_differs")
        .select("_group")
    )


def compare_contents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row of counts: `rows_first`, `rows_second` and `rows_changed` (unmatched rows).

    Matching is null-safe, and duplicates are matched one to one. Rows are only compared in the
    buckets reported by `find_changed_groups`.
    """
    bucket = pmod(F.hash(*first.columns), lit(COMPARISON_BUCKETS))
    changed_buckets = broadcast(find_changed_groups(first, second, bucket))
    combined = first.selectExpr("*", "1 AS _side").unionByName(
        second.selectExpr("*", "-1 AS _side")
    )
    unmatched = (
        combined.join(changed_buckets, bucket == col("_group"), "left_semi")
        .groupBy(*first.columns)
        .agg(expr("abs(sum(_side)) AS _unpaired"))
    )
    return (
        combined.select("_side")
        .unionByName(unmatched.select("_unpaired"), allowMissingColumns=True)
        .selectExpr(
            "count_if(_side = 1) AS rows_first",
            "count_if(_side = -1) AS rows_second",
            "coalesce(sum(_unpaired), 0) AS rows_changed",
        )
    )
