"""Missing-value handling and whitespace trimming for source strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, expr, lit

# Strings that spreadsheets and data tools write for missing values. Case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the separators U+001C to U+001F, in code point order.
WHITESPACE_CHARS = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def string_literal_sql(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_missing_marker(name: str) -> Column:
    """Check whether the value exactly matches a missing-value marker; null for null input."""
    return expr(f"`{name}` IN ({_MISSING_MARKERS_SQL})")


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in all string columns, leaving other values as is."""
    return df.selectExpr(
        *(
            (
                f"IF(`{name}` IN ({_MISSING_MARKERS_SQL}), NULL, `{name}`) AS `{name}`"
                if dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def strip_padding(name: str) -> Column:
    """Trim leading and trailing whitespace. Spark's plain `trim` would only remove spaces."""
    return btrim(name, lit(WHITESPACE_CHARS))
