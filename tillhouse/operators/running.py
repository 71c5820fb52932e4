"""Running aggregates over ordered groups of any size.

A plain window function processes each group in one task. These operators instead range-partition
the rows into partitions of similar size. Each partition is scanned independently, then combined
with the aggregate of earlier partitions from a summary with one row per partition and group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lead,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.session import materialize

SortOrder = Sequence[str | Column]


def with_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Add per-group sums: `<column>_before` over preceding rows, `<column>_overall` over all rows.

    `order_by` must be unique within each group. An empty preceding sum is 0.
    """
    return _scan(
        df,
        group_cols,
        order_by,
        columns,
        aggregate=F.sum,
        combine=lambda prefix, local: zeroifnull(prefix) + zeroifnull(local),
    )


def with_preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Like `with_preceding_sums`, but use the last non-null value instead of the sum."""
    return _scan(
        df,
        group_cols,
        order_by,
        columns,
        aggregate=lambda name: last(name, ignorenulls=True),
        combine=lambda prefix, local: coalesce(local, prefix),
    )


def rank_within(
    df: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the 1-based rank by descending score within each group. Ties share a rank."""
    df = materialize(df)
    score_counts = df.groupBy(*group_cols, score_col).agg(count("*").alias("tied"))
    ranks = with_preceding_sums(
        score_counts, group_cols, [desc(score_col)], ["tied"]
    ).select(*group_cols, score_col, (col("tied_before") + 1).alias(rank_col))
    return join_null_safe(df, ranks, [*group_cols, score_col])


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    local_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    summary_window = Window.partitionBy(*group_cols).orderBy("_slice")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    def aggregate_over(
        window: WindowSpec, frame_end: int, name_format: str
    ) -> list[Column]:
        frame = window.rowsBetween(start, frame_end)
        return [
            aggregate(name).over(frame).alias(name_format.format(name))
            for name in columns
        ]

    # Range bounds are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumn("_slice", spark_partition_id())
        .select(
            "*",
            *aggregate_over(local_window, -1, "_within_{}"),
            *aggregate_over(local_window, 0, "_through_{}"),
            lead("_slice").over(local_window).isNull().alias("_closes_slice"),
        )
    )
    partition_summary = (
        partitioned.filter("_closes_slice")
        .select(
            "_slice",
            *group_cols,
            *(col(f"_through_{name}").alias(name) for name in columns),
        )
        .select(
            "_slice",
            *group_cols,
            *aggregate_over(summary_window, -1, "_earlier_{}"),
            *aggregate_over(summary_window, end, "{}_overall"),
        )
    )
    return join_null_safe(
        partitioned, partition_summary, ["_slice", *group_cols]
    ).select(
        *df.columns,
        *(
            combine(col(f"_earlier_{name}"), col(f"_within_{name}")).alias(
                f"{name}_before"
            )
            for name in columns
        ),
        *(f"{name}_overall" for name in columns),
    )
