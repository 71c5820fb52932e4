"""Checks for duplicate keys and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.text import string_literal_sql
from tillhouse.operators.joins import union_all
from tillhouse.operators.sieve import CANDIDATE, mark_duplicate_candidates


class ForeignKeyRelation(NamedTuple):
    """A named foreign key from a column of `child` to a column of `parent`."""

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `count`."""
    return (
        mark_duplicate_candidates(df, key_cols)
        .filter(CANDIDATE)
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
    )


def find_orphan_keys(relations: Iterable[ForeignKeyRelation]) -> DataFrame:
    """Return each null or unmatched `missing_key` per `relation`, with its `child_rows` count.

    Child and parent keys are unioned and aggregated instead of joined per relation. This needs a
    single shuffle, in which each task writes a key only once regardless of skew.
    """
    all_keys = union_all(
        df.selectExpr(
            f"{string_literal_sql(name)} AS relation",
            f"`{column}` AS missing_key",
            f"{ref_count} AS uses",
        )
        for name, child, child_column, parent, parent_column in relations
        for df, column, ref_count in (
            (child, child_column, 1),
            (parent, parent_column, 0),
        )
    )
    return (
        all_keys.groupBy("relation", "missing_key")
        .agg(expr("sum(uses) AS child_rows"), expr("min(uses) = 0 AS in_parent"))
        .filter("child_rows > 0 AND (NOT in_parent OR missing_key IS NULL)")
        .drop("in_parent")
    )
