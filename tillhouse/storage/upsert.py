"""Upserts on Parquet, with stable surrogate keys and constraints validated before publishing.

Only inserted and updated rows are written, plus the remaining rows of files that contained an
updated or deleted row. An insert-only load rewrites no files, and a no-op load adds no data.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, expr

from tillhouse.catalog import TableSpec
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import KeySet
from tillhouse.operators.keys import (
    ForeignKeyRelation,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.operators.merge import OUTCOME, merge_rows, assign_surrogate_keys
from tillhouse.operators.sieve import anti_join_keys
from tillhouse.session import PARQUET_CODEC, materialize, run_concurrently
from tillhouse.storage.table import FILE, Table, TableVersion
from tillhouse.storage.warehouse import Warehouse


class ConstraintError(ValueError):
    """Raised when a batch violates a table's constraints. None of the batch is published."""

    def __init__(self, table_name: str, violations: Mapping[str, int]):
        self.violations = {
            violation: count for violation, count in violations.items() if count
        }
        details = "; ".join(
            f"{count} {violation}" for violation, count in self.violations.items()
        )
        super().__init__(f"Batch for {table_name} refused: {details}")


class UpsertResult(NamedTuple):
    """Metrics collected while merging the incoming rows."""

    offered: int
    inserted: int
    updated: int
    deleted: int
    written: int
    null_keys: int
    repeated_keys: int
    outdated_files: Sequence[str]
    last_key: int


def upsert(
    warehouse: Warehouse,
    name: str,
    offered: DataFrame,
    *,
    updatable: Sequence[str] | None = None,
    stored: DataFrame | None = None,
) -> UpsertResult:
    """Atomically insert the new keys of `offered` into a table and update the existing ones.

    No rows are deleted. Raises `ConstraintError` on a null or duplicate key, or on an orphan
    foreign key.

    Args:
        updatable: The columns to overwrite. Defaults to those declared in the table spec. If
            empty, existing rows are left unchanged.
        stored: Rows from `find_rows` or `read_join_candidates` that include every incoming key
            already in the table. Avoids reading and shuffling the whole table for a small batch.
    """
    table = warehouse.table(name)
    base = table.version()
    updatable = table.spec.updatable if updatable is None else updatable
    # The initial load of a clustered table has no existing rows to match and is clustered by other
    # columns, so shuffling it by key would only serve to detect duplicates.
    by_key = bool(base.files) or not table.spec.cluster_by
    merged = _merge(table, base, stored, offered, updatable, by_key=by_key)
    return _apply_merge(warehouse, table, base, merged, by_key=by_key)


def restate(
    warehouse: Warehouse,
    name: str,
    offered: DataFrame,
    *,
    stored: DataFrame | None = None,
    source_version: int = 0,
) -> UpsertResult:
    """Like `upsert`, but overwrite every column and delete the keys missing from `offered`.

    With `stored`, only those rows can be deleted. `source_version` is published with the rows.
    """
    table = warehouse.table(name)
    base = replace(table.version(), source_version=source_version)
    merged = _merge(table, base, stored, offered, table.spec.attributes, deleting=True)
    return _apply_merge(warehouse, table, base, merged)


def replace_partitions(
    warehouse: Warehouse,
    name: str,
    partition_values: Collection[int],
    offered: DataFrame,
) -> UpsertResult:
    """Atomically overwrite the given partitions from `offered`, without rewriting other files.

    Rows keep their surrogate keys, including rows that move to another partition. A key stored
    in another partition stays there until that partition is replaced.
    """
    table = warehouse.table(name)
    spec, base = table.spec, table.version()
    column, expression = spec.partition
    merged = _merge(table, base, None, offered, spec.attributes, deleting=True)
    in_partitions = coalesce(column, expr(expression)).isin(list(partition_values))
    return _apply_merge(
        warehouse, table, base, merged.filter(in_partitions), whole_files=True
    )


def find_rows(table: Table, keys: KeySet) -> DataFrame:
    """Return the stored rows that match `keys`.

    For a small key set, only the key columns are read from files with no match. For a large one,
    pruning files would cost a second shuffle of the table.
    """
    return keys.pick(_read_candidate_files(table, keys))


def read_join_candidates(table: Table, keys: KeySet) -> DataFrame:
    """Like `find_rows`, for a later join on `keys`: never shuffles, but may return extra rows."""
    return keys.narrow(_read_candidate_files(table, keys))


def replace_rows(table: Table, keys: KeySet, rows: DataFrame) -> None:
    """Replace all stored rows that match `keys` with `rows`."""
    base = table.version()
    table.publish(
        _rewrite_files(
            table, base, _find_files_with_keys(table, keys), keys.values, rows
        )
    )


def _read_candidate_files(table: Table, keys: KeySet) -> DataFrame:
    return table.read_files(
        _find_files_with_keys(table, keys) if keys.are_few else table.version().files
    )


def _find_files_with_keys(table: Table, keys: KeySet) -> list[str]:
    files = table.version().files
    if not (files and keys.count):
        return []
    matching_files = keys.pick(table.read_files(files)).select(FILE).distinct()
    return [file for (file,) in matching_files.collect()]


def _merge(
    table: Table,
    base: TableVersion,
    stored: DataFrame | None,
    offered: DataFrame,
    updatable: Sequence[str],
    deleting: bool = False,
    by_key: bool = True,
) -> DataFrame:
    spec = table.spec
    stored = table.read_files(base.files) if stored is None else stored
    typed_rows = offered.selectExpr(
        *(
            f"CAST(`{name}` AS {spec.columns[name]})"
            for name in (*spec.key, *spec.attributes)
        )
    )
    if by_key:
        source_rows = keep_last(typed_rows, spec.key, count_as="_copies")
    else:
        source_rows = typed_rows.selectExpr("*", "1L AS _copies")
    merged = merge_rows(stored, source_rows, spec.key, updatable, deleting)
    return (
        assign_surrogate_keys(merged, spec.surrogate, base.last_key)
        if spec.surrogate
        else merged
    )


def _apply_merge(
    warehouse: Warehouse,
    table: Table,
    base: TableVersion,
    merged: DataFrame,
    whole_files: bool = False,
    by_key: bool = True,
) -> UpsertResult:
    """Publish the merged rows that are new or changed, if all constraints hold.

    With `whole_files`, `merged` contains every row of the affected files, and all are written.
    If `by_key` is false, the merge did not count duplicate keys, so they are counted here.
    """
    spec = table.spec
    should_write = "true" if whole_files else f"{OUTCOME} <> 'unchanged'"
    has_null_key = " OR ".join(f"{column} IS NULL" for column in spec.key)
    metrics = [
        "count(_copies) AS offered",
        *(
            f"count_if({OUTCOME} = '{outcome}') AS {outcome}"
            for outcome in ("inserted", "updated", "deleted")
        ),
        f"count_if({should_write}) AS written",
        f"zeroifnull(sum(IF({has_null_key}, _copies, 0))) AS null_keys",
        f"count_if(_copies > 1 AND NOT ({has_null_key})) AS repeated_keys",
        f"collect_set(IF({should_write}, {FILE}, NULL)) AS outdated_files",
        f"greatest(max({spec.surrogate or 0}), {base.last_key}) AS last_key",
    ]
    observation = Observation()
    observed = merged.observe(observation, *map(expr, metrics))
    changes = observed.filter(should_write).select(*spec.columns, OUTCOME)
    if not (base.files or spec.cluster_by or spec.foreign_keys):
        # These rows replace nothing and are not read again, so stage them without materializing.
        staged = base.swap(table.stage(changes, base).files)
        return _publish_if_valid(table, staged, UpsertResult(**observation.get), {})

    # Materialize the changes so their new surrogate keys stay stable across later shuffles.
    changes = materialize(changes, PARQUET_CODEC)
    result = UpsertResult(**observation.get)
    if not by_key and result.written > 1:
        duplicate_keys = find_duplicate_keys(
            changes.filter(f"NOT ({has_null_key})"), spec.key
        )
        result = result._replace(repeated_keys=duplicate_keys.count())

    staged, orphan_counts = base, {}
    if result.written:
        rows = changes.filter(f"{OUTCOME} <> 'deleted'")
        replaced_keys = changes.filter(f"{OUTCOME} <> 'inserted'").select(*spec.key)
        outdated = result.outdated_files
        retained_version, files_to_rewrite = (
            (base.swap([], outdated), []) if whole_files else (base, outdated)
        )
        staged, orphan_counts = run_concurrently(
            warehouse.spark,
            [
                lambda: _rewrite_files(
                    table, retained_version, files_to_rewrite, replaced_keys, rows
                ),
                lambda: _count_orphan_rows(warehouse, spec, rows, result.written),
            ],
        )
    return _publish_if_valid(table, staged, result, orphan_counts)


def _publish_if_valid(
    table: Table,
    staged: TableVersion,
    result: UpsertResult,
    orphan_counts: dict[str, int],
) -> UpsertResult:
    violations = {
        "rows with a null key": result.null_keys,
        "repeated keys": result.repeated_keys,
    }
    violations |= orphan_counts
    if any(violations.values()):
        raise ConstraintError(table.spec.name, violations)
    table.publish(replace(staged, last_key=result.last_key))
    return result


def _rewrite_files(
    table: Table,
    base: TableVersion,
    files: Sequence[str],
    replaced_keys: DataFrame,
    rows: DataFrame,
) -> TableVersion:
    """Stage a version that rewrites `files` without `replaced_keys` and adds `rows`."""
    if files:
        retained_rows = anti_join_keys(table.read_files(files), replaced_keys)
        rows = rows.unionByName(retained_rows, allowMissingColumns=True)
    return base.swap(table.stage(rows, base).files, removed=files)


def _count_orphan_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, row_count: int
) -> dict[str, int]:
    if not spec.foreign_keys:
        return {}

    def build_relation(column: str, parent: str, key: str) -> ForeignKeyRelation:
        parent_rows = KeySet(rows.selectExpr(f"{column} AS {key}"), row_count).narrow(
            warehouse.read(parent)
        )
        return ForeignKeyRelation(
            f"{column} is not in {parent}", rows, column, parent_rows, key
        )

    relations = (
        build_relation(column, *target) for column, target in spec.foreign_keys.items()
    )
    counts = find_orphan_keys(relations).groupBy("relation").sum("child_rows").collect()
    return {f"rows whose {name}": orphan_count for name, orphan_count in sorted(counts)}
