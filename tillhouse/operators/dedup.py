"""Deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, struct


def keep_last(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the last row in `order_by` order (ascending, nulls first).

    The remaining columns break ties, so the result is deterministic. This uses an aggregate
    rather than a window, so each task shuffles one row per key regardless of skew.
    If set, `count_as` names an extra column holding each key's input row count.
    """
    return _deduplicate_by_key(F.max, df, key_cols, order_by, count_as)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order_by` order. See `keep_last`."""
    return _deduplicate_by_key(F.min, df, key_cols, order_by, None)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of an update-mode stream once, in the first batch that contains it.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregate combines them
    before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _deduplicate_by_key(
    aggregate: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    columns = df.columns
    other_cols = [name for name in columns if name not in (*key_cols, *order_by)]
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(*key_cols)
        .agg(
            aggregate(struct(*order_by, *other_cols)).alias("_kept"),
            *(count("*").alias(name) for name in count_cols),
        )
        .selectExpr(
            *(
                f"`{name}`" if name in key_cols else f"_kept.`{name}`"
                for name in columns
            ),
            *count_cols,
        )
    )
