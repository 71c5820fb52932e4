"""A versioned Parquet table with atomic commits.

A load stages its files in a new folder under `data/`, invisible to readers. It commits by listing
them in the next numbered manifest under `versions/`. Files are never overwritten or deleted, so a
failed load leaves the table unchanged, and a DataFrame keeps reading the version it was opened on.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, substring_index

from tillhouse.catalog import LOAD_NO, TEXT, TIMESTAMP, TableSpec, to_ddl
from tillhouse.files import HadoopFolder
from tillhouse.operators.dedup import keep_last
from tillhouse.session import PARQUET_CODEC, create_empty_df

# The column in which `read_files` returns each row's data file.
FILE = "_file"

# Target file size for compaction.
TARGET_FILE_BYTES = 128 * 2**20


class ConcurrentLoadError(RuntimeError):
    """A concurrent load of the same table committed first."""


class Batch(NamedTuple):
    """A job run or streaming micro-batch that must be applied to a table only once."""

    job: str
    id: str


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 represents a table that does not exist yet.

    Attributes:
        files: Paths of the table's data files, relative to `data/`.
        watermark: The point from which the next incremental load resumes.
        last_key: The highest surrogate key assigned so far.
        batches: The ID of the last batch applied by each job.
        source_version: For a table derived incrementally from another, the upstream version number
            that it reflects; 0 if unknown.
    """

    number: int = 0
    files: Sequence[str] = ()
    watermark: datetime | None = None
    last_key: int = 0
    batches: Mapping[str, str] = field(default_factory=dict)
    source_version: int = 0

    @property
    def load_count(self) -> int:
        """The number of distinct loads that wrote this version's files."""
        return len(set(map(_parse_load_folder, self.files)))

    def swap(self, added: Sequence[str], removed: Sequence[str] = ()) -> TableVersion:
        """Return a copy of this version with the given files added and removed."""
        removed_files = set(removed)
        retained_files = [file for file in self.files if file not in removed_files]
        return replace(self, files=[*retained_files, *added])


class StagedWrite(NamedTuple):
    """The files and row count of an uncommitted write."""

    files: Sequence[str]
    rows: int


@dataclass(frozen=True)
class Table:
    """A warehouse table. If `batch` is set, every version this instance commits records it."""

    spark: SparkSession
    root: HadoopFolder
    spec: TableSpec
    batch: Batch | None = None

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the current version."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return TableVersion()
        metadata = json.loads(self.root.read_text(self._version_file(number)))[
            "version"
        ]
        watermark = metadata.pop("watermark")
        # Legacy manifests list folders instead of individual files.
        if "folders" in metadata:
            metadata["files"] = [
                file
                for folder in metadata.pop("folders")
                for file in self._listed(folder)
            ]
        return TableVersion(
            watermark=watermark and datetime.fromisoformat(watermark), **metadata
        )

    def holds_batch(self) -> bool:
        """Return whether this table's batch was already committed, e.g. before a restart."""
        return (
            bool(self.batch)
            and self.version().batches.get(self.batch.job) == self.batch.id
        )

    def read(
        self, version: TableVersion | None = None, extras: bool = False
    ) -> DataFrame:
        """Read the declared columns, or all stored and partition columns if `extras` is set."""
        return self._current_rows((version or self.version()).files, extras)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read all columns of the given staged or committed files, plus each row's file path."""
        if not files:
            return create_empty_df(self.spark, {**self._all_columns(), FILE: TEXT})
        path_segments_sql = ", ".join(
            f"'{name}=' || {name}" for name in ("load", *self._partition_columns())
        )
        return self._scan(files).selectExpr(
            *self._all_columns(),
            f"concat_ws('/', {path_segments_sql}, _metadata.file_name) AS {FILE}",
        )

    def retains(self, files: Iterable[str]) -> bool:
        """Return whether all the given files from an earlier version still exist."""
        return all(self.root.exists(f"{self.spec.name}/data/{file}") for file in files)

    def partitions(self, files: Iterable[str]) -> list[int]:
        """Return the distinct partition values of files in a partitioned table, ascending."""
        return sorted(set(map(_parse_partition_value, files)))

    def partition_files(
        self, version: TableVersion, partition_values: Container[int]
    ) -> list[str]:
        """Return the version's files in the given partitions. The table must be partitioned."""
        return [
            file
            for file in version.files
            if _parse_partition_value(file) in partition_values
        ]

    def stage(
        self, df: DataFrame, base_version: TableVersion, file_count: int | None = None
    ) -> StagedWrite:
        """Cast rows to the declared schema and stage them for the version after `base_version`.

        Existing audit timestamps and load numbers are preserved; missing ones are filled in.
        """
        spec = self.spec
        load_folder = _format_load_prefix(base_version.number + 1) + uuid.uuid4().hex
        df = df.selectExpr(*self._stored_values(df.columns, base_version.number + 1))
        if spec.cluster_by:
            sort_columns = [*self._partition_columns(), *spec.cluster_by]
            df = df.repartitionByRange(*filter(None, [file_count]), *sort_columns)
            df = df.sortWithinPartitions(*sort_columns)
        elif file_count:
            df = df.repartition(file_count)

        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self._data_path(load_folder),
            partitionBy=self._partition_columns() or None,
            compression=PARQUET_CODEC,
        )
        row_count = observation.get["rows"]
        return StagedWrite(
            self._listed(self._folder_pattern(load_folder)) if row_count else [],
            row_count,
        )

    def publish(self, pending_version: TableVersion) -> TableVersion:
        """Commit `pending_version`, a modified copy of the current version, as the next version."""
        batches = {
            **pending_version.batches,
            **dict([self.batch] if self.batch else []),
        }
        version = replace(
            pending_version, number=pending_version.number + 1, batches=batches
        )
        manifest = {"schema": self._all_columns(), "version": asdict(version)}
        try:
            self.root.create_text(
                self._version_file(version.number),
                json.dumps(manifest, default=str, indent=2),
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.spec.name} changed during the load"
            ) from error
        return version

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's contents and return the number of rows written."""
        base_version = self.version()
        staged = self.stage(df, base_version)
        self.publish(replace(base_version, files=staged.files, source_version=0))
        return staged.rows

    def append(self, df: DataFrame) -> int:
        """Append to the table and return the number of rows written."""
        base_version = self.version()
        staged = self.stage(df, base_version)
        self.publish(replace(base_version.swap(staged.files), source_version=0))
        return staged.rows

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact recent loads into files of about `file_bytes`; return the rewritten row count.

        The oldest loads are skipped as long as each is at least `file_bytes` in size and larger
        than all later loads combined. This keeps the file count low without rewriting a large table
        after a few small appends.
        """
        base_version = self.version()
        bytes_by_load = Counter()
        for file in base_version.files:
            bytes_by_load[_parse_load_folder(file)] += self.root.size(
                f"{self.spec.name}/data/{file}"
            )
        for load_folder, load_bytes in list(bytes_by_load.items()):
            if (
                load_bytes < file_bytes
                or load_bytes <= bytes_by_load.total() - load_bytes
            ):
                break
            del bytes_by_load[load_folder]
        if not bytes_by_load:
            return 0
        files_to_compact = [
            file
            for file in base_version.files
            if _parse_load_folder(file) in bytes_by_load
        ]
        file_count = math.ceil(bytes_by_load.total() / file_bytes)
        staged = self.stage(
            self._current_rows(files_to_compact, extras=True), base_version, file_count
        )
        self.publish(base_version.swap(staged.files, removed=files_to_compact))
        return staged.rows

    def retired_files(self, keep_versions: int = 2) -> list[str]:
        """Return the paths of data files not referenced by the last `keep_versions` versions.

        Intended for a retention job. Files that a load may still be writing are excluded.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest_number = self._latest_number()
        retained_versions = range(latest_number + 1)[-keep_versions:]
        referenced_files = {
            file for number in retained_versions for file in self.version(number).files
        }
        return [
            self._data_path(file)
            for file in self._listed(self._folder_pattern("load=*"))
            if file not in referenced_files
            and file < _format_load_prefix(latest_number + 1)
        ]

    def _scan(self, files: Sequence[str]) -> DataFrame:
        """Read all columns plus `load`. File names are omitted to avoid widening every scan."""
        schema = {**self._all_columns(), "load": TEXT}
        if not files:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._data_path("")
        )
        return reader.parquet(*map(self._data_path, files))

    def _current_rows(self, files: Sequence[str], extras: bool) -> DataFrame:
        df = self._scan(files)
        columns = list(self._all_columns() if extras else self.spec.columns)
        if self.spec.latest_wins and len(set(map(_parse_load_folder, files))) > 1:
            load_no = substring_index("load", "-", 1).alias("load")
            df = keep_last(df.select(*columns, load_no), self.spec.key, ["load"])
        return df.selectExpr(*columns)

    def _stored_values(self, input_columns: Sequence[str], load_no: int) -> list[str]:
        """Build a SQL expression for each stored column, given the available `input_columns`."""
        spec = self.spec
        audit_defaults = {
            spec.audit: "convert_timezone('UTC', localtimestamp())",
            LOAD_NO: str(load_no),
        }

        def build_column_sql(name: str) -> str:
            if name in spec.columns:
                return f"`{name}`"
            if name in self._partition_columns():
                return spec.partition[1]
            return f"coalesce({name if name in input_columns else 'NULL'}, {audit_defaults.get(name, 'NULL')})"

        columns = self._all_columns().items()
        return [
            f"CAST({build_column_sql(name)} AS {data_type}) AS `{name}`"
            for name, data_type in columns
        ]

    def _listed(self, folder_pattern: str) -> list[str]:
        """List the data files in folders matching a glob pattern, relative to `data/`."""
        prefix = f"{self.spec.name}/data/"
        paths = self.root.matching(f"{prefix}{folder_pattern}/part-*.parquet")
        return [path.removeprefix(prefix) for path in paths]

    def _folder_pattern(self, load_folder: str) -> str:
        return "/".join(
            [load_folder, *(f"{name}=*" for name in self._partition_columns())]
        )

    def _data_path(self, relative_path: str) -> str:
        return self.root.locate(f"{self.spec.name}/data/{relative_path}")

    def _partition_columns(self) -> list[str]:
        return [self.spec.partition[0]] if self.spec.partition else []

    def _all_columns(self) -> dict[str, str]:
        audit_schema = {self.spec.audit: TIMESTAMP} if self.spec.audit else {}
        partition_schema = dict.fromkeys(self._partition_columns(), "int")
        return {
            **self.spec.columns,
            **audit_schema,
            **self.spec.extras,
            **partition_schema,
        }

    def _version_file(self, number: int) -> str:
        return f"{self.spec.name}/versions/{number:010d}.json"

    def _latest_number(self) -> int:
        """Return the latest version number.

        Version numbers are contiguous, so a binary search avoids listing every manifest.
        """

        def is_missing(number: int) -> bool:
            return not self.root.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _format_load_prefix(version_number: int) -> str:
    """Return a version's load folder prefix, zero-padded so that folders sort in version order."""
    return f"load={version_number:010d}-"


def _parse_load_folder(file: str) -> str:
    return file.partition("/")[0]


def _parse_partition_value(file: str) -> int:
    return int(file.split("/")[1].partition("=")[2])
