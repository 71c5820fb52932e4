"""Split CSV files into records in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. This module reads the file as plain text lines, which Spark can split
into blocks. The few lines that can open or close a quoted field determine which lines form
multiline records, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import PARQUET_CODEC, materialize
from tillhouse.sources.csv_records import FIELD_PATTERN, QUOTED_TEXT_PATTERN

# Longer records fail the read, since a stray pair of quotes could pull a whole file into one task.
MAX_RECORD_LINES = 1_000_000

# SQL predicates on a line's `value`: it ends inside quotes if it starts outside, and vice versa.
_OPENS_QUOTE_SQL = rf"""contains(value, '"') AND value RLIKE r'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'"""
_CLOSES_QUOTE_SQL = rf"""contains(value, '"') AND value RLIKE r'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'"""


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line's `file`, `block`, `csv_text`, `ending` and `opens`/`closes` quote flags."""
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS csv_text",
        r"IF(endswith(value, '\r'), '\r\n', '\n') AS ending",
        f"{_OPENS_QUOTE_SQL} AS opens",
        f"{_CLOSES_QUOTE_SQL} AS closes",
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records with `file` and `csv_text`, excluding each file's header.

    `line_no` is the number of the record's first line, counted across files in name order. A line
    whose quote is never closed is returned on its own, as a malformed record.
    """
    lines_df = materialize(
        lines_df.withColumn("row_id", monotonically_increasing_id()), PARQUET_CODEC
    )
    lines_df = lookup_join(
        lines_df, _compute_block_offsets(lines_df), ["file", "block"]
    )
    lines_df = lines_df.withColumn("line", expr("row_id + shift")).filter(
        "line > header_line"
    )
    lines_df = lookup_join(
        lines_df, _find_multiline_record_parts(lines_df), "line", "left"
    )
    part_sql = "IF(is_last, csv_text, csv_text || ending)"
    multiline_df = (
        lines_df.filter("first_line IS NOT NULL")
        .groupBy("file", col("first_line").alias("line_no"))
        .agg(expr(f"sort_array(collect_list((line, {part_sql} AS part))) AS parts"))
        .selectExpr("file", "line_no", "array_join(parts.part, '') AS csv_text")
    )
    single_line_df = lines_df.filter("first_line IS NULL").selectExpr(
        "file", "line AS line_no", "csv_text"
    )
    return single_line_df.unionByName(multiline_df)


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's offset from row IDs to line numbers (`shift`) and its `header_line`."""
    # The windows process only one row per file split.
    return materialize(
        lines_df.groupBy("file", "block")
        .agg(
            expr("count(*) AS size"),
            expr("max(row_id) AS last_id"),
            expr("min(IF(csv_text = '', NULL, row_id)) AS first_filled"),
        )
        .selectExpr("*", "sum(size) OVER (ORDER BY file, block) - last_id AS shift")
        .selectExpr(
            "file",
            "block",
            "shift",
            "min(first_filled + shift) OVER (PARTITION BY file) AS header_line",
        )
    )


def _find_multiline_record_parts(lines_df: DataFrame) -> DataFrame:
    """Return each `line` of every multiline record, with the record's `first_line` and `is_last`.

    Each block is evaluated for both initial states: outside quotes and inside quotes. Chaining the
    end states across a file's blocks then determines each block's actual initial state.
    """
    preceding_lines = _before(
        Window.partitionBy("file", "block", "entered").orderBy("line")
    )
    line_toggles_state = col("opens") & col("closes")
    starts_in_quotes = _starts_inside_quotes(
        col("entered"),
        when(~line_toggles_state, col("opens")),
        line_toggles_state,
        preceding_lines,
    )
    transitions_df = (
        lines_df.filter("opens OR closes")
        .select("file", "block", "line", "opens", "closes")
        .repartition("file", "block")
        .withColumn("entered", expr("explode(array(false, true))"))
        .withColumn("inside", starts_in_quotes)
        .withColumn("start", expr("IF(opens AND NOT inside, line, NULL)"))
        .withColumn("start_in_block", F.max("start").over(preceding_lines))
    )

    def get_end_state(initial_state: str) -> Column:
        filter_sql = f"FILTER (WHERE entered = {initial_state})"
        ends_in_quotes_sql = f"max_by(IF(inside, NOT closes, opens), line) {filter_sql}"
        return expr(
            f"struct({ends_in_quotes_sql} AS inside, max(start) {filter_sql} AS start)"
        )

    preceding_blocks = _before(Window.partitionBy("file").orderBy("block"))
    block_reset_state = expr(
        "IF(from_outside.inside = from_inside.inside, from_inside.inside, NULL)"
    )
    block_toggles_state = expr("from_outside.inside AND NOT from_inside.inside")
    last_record_start = expr("IF(entered, from_inside.start, from_outside.start)")
    block_states_df = (
        transitions_df.groupBy("file", "block")
        .agg(
            get_end_state("false").alias("from_outside"),
            get_end_state("true").alias("from_inside"),
        )
        .withColumn(
            "entered",
            _starts_inside_quotes(
                lit(False), block_reset_state, block_toggles_state, preceding_blocks
            ),
        )
        .select(
            "file",
            "block",
            "entered",
            F.max(last_record_start).over(preceding_blocks).alias("start_before"),
        )
    )
    line_numbers_sql = f"""
        IF(line - first_line < {MAX_RECORD_LINES},
           sequence(first_line, line),
           raise_error('Malformed record of over {MAX_RECORD_LINES} lines in ' || file))"""
    return materialize(
        transitions_df.filter("inside AND closes")
        .join(block_states_df, ["file", "block", "entered"])
        .withColumn("first_line", coalesce("start_in_block", "start_before"))
        .withColumn("part", explode(expr(line_numbers_sql)))
        .selectExpr("first_line", "part = line AS is_last", "part AS line")
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _starts_inside_quotes(
    initial_state: Column,
    reset_state: Column,
    toggles_state: Column,
    preceding_rows: WindowSpec,
) -> Column:
    """Return whether a line or block starts inside quotes.

    Each preceding row either resets the quote state to a non-null `reset_state`, toggles it (as a
    lone quote does), or leaves it unchanged.
    """
    has_odd_toggles = count_if(toggles_state).over(preceding_rows) % 2 == 1
    base_state = last(reset_state != has_odd_toggles, ignorenulls=True).over(
        preceding_rows
    )
    return coalesce(base_state, initial_state) != has_odd_toggles
