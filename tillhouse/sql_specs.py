"""Executable specifications that independently define each job's expected output in DuckDB SQL.

A specification is a `.sql` file in the `sql` folder of its package. It reads the extracts and
`run_log` as tables, and may reference other specifications by name.
`FROM silver_orders(raw_orders := other)` references one with an input overridden. The tests compare
every job with its specification; no Spark job runs this SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_PADDING_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_NUMBER_PATTERN = (
    r"^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$"
)
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# SQL macros that specifications call like single-column functions; `@` is the column placeholder.
CELL_MACROS = {
    "cell": f"CASE WHEN @ NOT IN ({_NULL_MARKERS}) THEN @ END",
    "unpadded": f"regexp_replace(@, '^{_PADDING_PATTERN}|{_PADDING_PATTERN}$', '', 'g')",
    "readable_number": f"TRY_CAST(regexp_extract(@, '{_NUMBER_PATTERN}', 1) AS DECIMAL(10, 2))",
    "whole_number": f"""CASE WHEN TRY_CAST(regexp_extract(@, '{_NUMBER_PATTERN}', 1) AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(regexp_extract(@, '{_NUMBER_PATTERN}', 1) AS DOUBLE) AS INTEGER) END""",
    "readable_time": f"""CASE WHEN regexp_full_match(@, '{_TIMESTAMP_PATTERN}')
        AND left(@, 4) BETWEEN '1678' AND '2261' THEN TRY_CAST(@ AS TIMESTAMP) END""",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(CELL_MACROS)})\(([\w.]+)\)")
_TABLE_REFERENCE_PATTERN = re.compile(
    r"\b(?P<clause>FROM|JOIN) (?P<table>\w+)(?P<arguments>\(\w+ := [^)]*\))?"
)
_ARGUMENT_PATTERN = re.compile(r"(\w+) := (\w+)")


def read_specs(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Return the SQL text of every specification under a folder, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(folder.glob("*/sql/*.sql"))
    }


def build_spec_sql(name: str, specs: Mapping[str, str] | None = None) -> str:
    """Build a complete SQL statement for the named specification, with its dependencies as CTEs."""
    specs = specs or read_specs()
    cte_names_by_sql: dict[str, str] = {}

    def resolve_table(table: str, overrides: Mapping[str, str]) -> str:
        if table in overrides or table not in specs:
            return overrides.get(table, table)

        def rewrite_reference(match: re.Match) -> str:
            arguments = _ARGUMENT_PATTERN.findall(match["arguments"] or "")
            local_overrides = {
                old: resolve_table(new, overrides) for old, new in arguments
            }
            return f"{match['clause']} {resolve_table(match['table'], {**overrides, **local_overrides})}"

        sql = _TABLE_REFERENCE_PATTERN.sub(rewrite_reference, specs[table])
        return cte_names_by_sql.setdefault(sql, f"{table}_{len(cte_names_by_sql) + 1}")

    result_table = resolve_table(name, {})
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for sql, cte_name in cte_names_by_sql.items()
    )
    statement = f"WITH {cte_definitions}\nSELECT * FROM {result_table}"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({CELL_MACROS[match[1]].replace('@', match[2])})", statement
    )
