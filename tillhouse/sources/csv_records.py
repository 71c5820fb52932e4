"""The CSV record grammar shared by all readers in the library.

Spark's CSV reader tolerates invalid quoting and rewrites line endings inside quoted fields. This
parser either preserves every character of a well-formed record or flags the record as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    split,
    when,
)

from tillhouse.catalog import content_columns
from tillhouse.functions.text import markers_to_null

# A field is quoted (inner quotes doubled) or unquoted. Possessive quantifiers keep matching linear.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'


def parse_records(records_df: DataFrame, source: str) -> DataFrame:
    """Parse each row's `csv_text` record and add the source's fields as string columns.

    Null and empty records are dropped. Missing trailing fields and missing-value markers are null.
    A record with invalid quoting or too many fields has `malformed` set and all its fields null.
    """
    columns = content_columns(source)
    field_exprs = {name: field_at(position) for position, name in enumerate(columns)}
    return markers_to_null(
        with_fields(records_df, len(columns))
        .withColumns({"malformed": isnull("fields"), **field_exprs})
        .drop("fields")
    )


def with_fields(
    records_df: DataFrame, field_count: int, on_malformed: Column | None = None
) -> DataFrame:
    """Split `csv_text` into a `fields` array, using `on_malformed` for malformed records.

    Null and empty records are dropped. Most records are either unquoted or have quotes only around
    every field. These take a fast path that splits on the delimiter without regex matching.
    """
    record = col("csv_text")
    is_single_line = ~record.contains("\n")
    is_unquoted = is_single_line & ~record.contains('"') & ~record.contains("\r")
    unquoted_text = expr(
        r"""replace(substr(csv_text, 2, length(csv_text) - 2), '","', '\n')"""
    )
    is_all_quoted = is_single_line & record.like('"%"') & ~unquoted_text.contains('"')
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})")
    )
    fields = (
        when(is_unquoted, split(record, ","))
        .when(is_all_quoted, split(unquoted_text, "\n"))
        .when(record.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), regex_fields)
    )
    validated_fields = when(
        array_size("pieces") <= field_count, col("pieces")
    ).otherwise(on_malformed)
    # The generator ensures the fields are computed once, however many filters reference them.
    return (
        records_df.filter("csv_text <> ''")
        .withColumn("pieces", fields)
        .withColumn("fields", explode(array(validated_fields)))
        .drop("pieces")
    )


def field_at(position: int) -> Column:
    """Return the unquoted value at a zero-based position in `fields`, or null if out of range."""
    field_sql = f"get(fields, {position})"
    return expr(f"""
        IF(startswith({field_sql}, '"'),
           replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"'),
           {field_sql})""")
