"""Declarative threshold checks, evaluated in a single job with all failures reported together."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.text import string_literal_sql
from tillhouse.operators.joins import union_all
from tillhouse.operators.keys import (
    ForeignKeyRelation,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.storage.warehouse import TableProvider

logger = logging.getLogger(__name__)

COMPARISONS = {"eq": "=", "gt": ">", "le": "<="}


@dataclass(frozen=True)
class Metric:
    """An integer-valued SQL `aggregate` over a named table or a DataFrame derived from tables."""

    rows: str | Callable[[TableProvider], DataFrame]
    aggregate: str = "count(*)"


@dataclass(frozen=True)
class Check:
    """A check that compares `measure` to `threshold` using `comparison` ('eq', 'gt' or 'le')."""

    name: str
    measure: Metric
    comparison: str = "eq"
    threshold: int = 0

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"Unknown comparison {self.comparison!r} in check {self.name!r}"
            )


class QualityGateError(ValueError):
    """Raised when a layer fails its checks. `failures` maps check names to observed values."""

    def __init__(self, layer: str, failures: Mapping[str, int]):
        self.layer = layer
        self.failures = dict(sorted(failures.items()))
        details = "; ".join(
            f"{name} (observed {count})" for name, count in self.failures.items()
        )
        super().__init__(f"The {layer} quality gate failed: {details}")


def row_count(table: str, where: str | None = None) -> Metric:
    """Build a metric counting a table's rows, optionally filtered by a SQL predicate."""
    return Metric(table, f"count_if({where})") if where else Metric(table)


def repeated_keys(table: str, *key_columns: str, where: str = "true") -> Metric:
    """Build a metric counting the key values that appear in more than one row."""
    return Metric(
        lambda tables: find_duplicate_keys(
            tables.read(table).filter(where), key_columns
        )
    )


def orphan_count(table: str, column: str, parent: str) -> Metric:
    """Build a metric counting rows whose `column` is null or not in that column of `parent`."""

    def find_orphans(tables: TableProvider) -> DataFrame:
        relation = ForeignKeyRelation(
            column, tables.read(table), column, tables.read(parent), column
        )
        return find_orphan_keys([relation])

    return Metric(find_orphans, "zeroifnull(sum(child_rows))")


def evaluate_checks(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return one row per check: `check_name`, `observed`, `comparison`, `threshold` and `passed`.

    Checks on the same source share one scan. A check fails if its metric evaluates to null.
    """
    checks_by_source = defaultdict(list)
    for check in checks:
        checks_by_source[check.measure.rows].append(check)
    return union_all(
        (tables.read(source) if isinstance(source, str) else source(tables)).selectExpr(
            f"inline(array({', '.join(map(_build_result_sql, source_checks))}))"
        )
        for source, source_checks in checks_by_source.items()
    )


def enforce_checks(layer: str, checks: Sequence[Check], tables: TableProvider) -> None:
    """Evaluate all checks and, if any fail, raise one `QualityGateError` listing every failure."""
    results = evaluate_checks(checks, tables).collect()
    failures = {
        result.check_name: result.observed for result in results if not result.passed
    }
    if failures:
        raise QualityGateError(layer, failures)
    logger.info("All %d %s checks passed", len(results), layer)


def _build_result_sql(check: Check) -> str:
    observed_sql = f"bigint({check.measure.aggregate})"
    return f"""struct(
        {string_literal_sql(check.name)} AS check_name,
        {observed_sql} AS observed,
        '{check.comparison}' AS comparison,
        bigint({check.threshold:d}) AS threshold,
        ({observed_sql} {COMPARISONS[check.comparison]} {check.threshold:d}) IS TRUE AS passed)"""
