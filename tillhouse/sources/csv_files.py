"""Lossless reader for source CSV files that uses the same grammar regardless of file size.

A first pass detects each file's header and whether it contains multiline records. Files are then
parsed in parallel, each against its own header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    raise_error,
    to_json,
    when,
)

from tillhouse.catalog import (
    STRING_MAP,
    SOURCES,
    TEXT,
    UNDECLARED,
    content_columns,
    integer_columns,
)
from tillhouse.functions.numbers import whole_number
from tillhouse.functions.text import markers_to_null
from tillhouse.operators.joins import union_all
from tillhouse.session import create_empty_df
from tillhouse.sources.csv_records import FIELD_PATTERN, field_at, with_fields
from tillhouse.sources.csv_splitting import assemble_records, read_lines

# Holds all fields of a row with an unparseable value in an integer column; null for valid rows.
REJECTED = "_rejected"


class HeaderError(ValueError):
    """A source file's header is missing, malformed, lacks declared columns or has duplicates."""


@dataclass(frozen=True)
class CsvDelivery:
    """A folder containing `<source>.csv` for each source, unless overridden in `file_names`.

    Each path may be a single file or a folder of part files.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def path(self, source: str) -> str:
        """Return the path to the source's CSV data."""
        return f"{self.folder}/{self.file_names.get(source, source + '.csv')}"

    def lines(self, source: str) -> DataFrame:
        """Read the source's rows with `read_csv`."""
        return read_csv(self.spark, self.path(source), source)


def read_csv(spark: SparkSession, paths: str | Sequence[str], source: str) -> DataFrame:
    """Read one row per CSV record, with the declared columns, `UNDECLARED` and `REJECTED`.

    Columns are matched by header name. Missing-value markers become null, integers may be written
    like `1.0`, and all other text is preserved. Records end in LF or CRLF; blank lines are skipped
    and short records are padded with null. A record with invalid quoting or too many fields fails
    the read, because its values may have shifted into the wrong columns.
    """
    if not paths:
        return create_empty_df(
            spark, {**SOURCES[source], UNDECLARED: STRING_MAP, REJECTED: STRING_MAP}
        )
    lines_df = read_lines(spark, paths)
    files_by_layout = _group_files_by_layout(lines_df, source)
    if not files_by_layout:
        raise HeaderError(f"The {source} file is empty")

    columns_by_header = {
        header: _parse_header(header, source) for header, _ in files_by_layout
    }
    # Generate line numbers for the seller file unless it already includes them.
    needs_line_no = "line_no" in SOURCES[source] and any(
        "line_no" not in names for names in columns_by_header.values()
    )

    def filter_by_files(df: DataFrame, files: list[str]) -> DataFrame:
        return df.filter(col("file").isin(files)) if len(files_by_layout) > 1 else df

    files_to_assemble = [
        files
        for (_, is_single_line), files in files_by_layout.items()
        if needs_line_no or not is_single_line
    ]
    assembled_df = (
        assemble_records(filter_by_files(lines_df, sum(files_to_assemble, [])))
        if files_to_assemble
        else None
    )

    def get_records(header: str, is_single_line: bool) -> DataFrame:
        return (
            lines_df.filter(col("csv_text") != header)
            if is_single_line and not needs_line_no
            else assembled_df
        )

    return union_all(
        _apply_source_schema(
            filter_by_files(get_records(header, is_single_line), files),
            columns_by_header[header],
            source,
        )
        for (header, is_single_line), files in files_by_layout.items()
    )


def fail_on_rejected(df: DataFrame, source: str) -> DataFrame:
    """Fail the read on any rejected row and drop `REJECTED`, for readers without a quarantine."""
    error_expr = _raise_record_error(
        f"Unreadable integer in the {source} file", to_json(REJECTED)
    )
    return df.filter(when(isnull(REJECTED), True).otherwise(error_expr)).drop(REJECTED)


def _group_files_by_layout(
    lines_df: DataFrame, source: str
) -> dict[tuple[str, bool], list[str]]:
    """Group files by header and by whether they can be parsed line by line.

    Line-by-line parsing requires single-line records and a header that appears only once.
    """
    # Only lines containing a column name can be headers, so all other lines share one group.
    has_column_name_sql = " OR ".join(
        f"contains(csv_text, '{name}')" for name in content_columns(source)
    )
    layouts_df = (
        lines_df.filter("csv_text <> ''")
        .withColumn("row_id", monotonically_increasing_id())
        .groupBy("file", expr(f"IF({has_column_name_sql}, csv_text, '') AS header"))
        .agg(
            expr("min(IF(block = 0, row_id, NULL)) AS first_id"),
            expr("count(*) AS copies"),
            expr("bool_or(opens) AS opens"),
        )
        .groupBy("file")
        .agg(
            expr("min_by(header, first_id)"),
            expr("min_by(copies, first_id) = 1 AND NOT bool_or(opens)"),
        )
    )
    files_by_layout = defaultdict(list)
    for file, header, is_single_line in sorted(layouts_df.collect()):
        files_by_layout[header or "", is_single_line].append(file)
    return files_by_layout


def _parse_header(header: str, source: str) -> list[str]:
    if not re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", header):
        raise HeaderError(f"The {source} file has a malformed header: {header[:200]!r}")
    (fields,) = csv.reader([header])
    header_columns = [
        name or f"column_{position}" for position, name in enumerate(fields, start=1)
    ]
    if missing_columns := [
        name for name in content_columns(source) if name not in header_columns
    ]:
        raise HeaderError(
            f"The {source} file lacks the columns {', '.join(missing_columns)}"
        )
    if len(set(header_columns)) < len(header_columns):
        raise HeaderError(f"The {source} file names a column twice: {header}")
    return header_columns


def _apply_source_schema(
    records_df: DataFrame, header_columns: list[str], source: str
) -> DataFrame:
    # Header names can contain any character, so use positional aliases until the final select.
    aliases = {name: f"_{position}" for position, name in enumerate(header_columns)}
    int_columns = [name for name in integer_columns(source) if name in aliases]
    generated_columns = [
        name for name in records_df.columns if name == "line_no" and name not in aliases
    ]

    def build_typed_column(name: str, data_type: str) -> Column:
        if name in aliases:
            return (
                col(aliases[name])
                if data_type == TEXT
                else whole_number(aliases[name], data_type)
            )
        return col(name) if name in generated_columns else lit(None).cast(data_type)

    def build_field_map(columns: list[str]) -> Column:
        if not columns:
            return lit(None).cast(STRING_MAP)
        return map_from_arrays(
            lit(columns), array(*(aliases[name] for name in columns))
        )

    invalid_int_conditions = [
        f"({aliases[name]} IS NOT NULL AND {name} IS NULL)" for name in int_columns
    ]
    error_expr = _raise_record_error(
        f"Malformed record in the {source} file", col("csv_text")
    )
    fields_df = with_fields(records_df, len(header_columns), error_expr).select(
        *generated_columns,
        *(
            field_at(position).alias(f"_{position}")
            for position in range(len(header_columns))
        ),
    )
    # A filter on an integer column references its raw field many times. Without the generator,
    # each reference would repeat the parsing expression and exceed the JVM's method size limit.
    return (
        markers_to_null(fields_df)
        .selectExpr("inline(array(struct(*)))" if int_columns else "*")
        .withColumns(
            {
                name: build_typed_column(name, data_type)
                for name, data_type in SOURCES[source].items()
            }
        )
        .select(
            *SOURCES[source],
            build_field_map(
                [name for name in header_columns if name not in SOURCES[source]]
            ).alias(UNDECLARED),
            when(
                expr(" OR ".join(["false", *invalid_int_conditions])),
                build_field_map(header_columns),
            ).alias(REJECTED),
        )
    )


def _raise_record_error(message: str, record: Column) -> Column:
    return raise_error(concat(lit(f"{message}: "), record))
