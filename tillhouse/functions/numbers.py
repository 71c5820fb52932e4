"""Numeric string parsing and exact decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from tillhouse.catalog import AMOUNT, TOTAL

_MANTISSA_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\s*+\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++\s*+\z"
_NUMBER_PARTS_PATTERN = r"(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_NEGATIVE_PATTERN = r"\A\s*+-[0.]*+[1-9]"


def _parse_number_sql(name: str) -> str:
    # Range-check scientific notation as a double first: rounding 1e-999999999 as a decimal would
    # compute a billion digits.
    return f"""
        CASE
            WHEN `{name}` RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(`{name}` AS {AMOUNT})
            WHEN NOT `{name}` RLIKE r'{_SCIENTIFIC_PATTERN}' THEN NULL
            WHEN abs(try_cast(`{name}` AS double)) < 1e-3 THEN CAST(0 AS {AMOUNT})
            WHEN abs(try_cast(`{name}` AS double)) < 1e9 THEN try_cast(`{name}` AS {AMOUNT})
        END"""


def readable_number(name: str) -> Column:
    """Parse a string column as decimal(10,2), rounding half away from zero; null if invalid.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding ASCII
    whitespace. A plain cast would also accept strings such as `12d` or non-ASCII digits.
    """
    return expr(_parse_number_sql(name))


def number_or_zero(name: str) -> Column:
    """Parse a string column as decimal(10,2), defaulting to 0 if null or invalid."""
    return expr(f"coalesce({_parse_number_sql(name)}, CAST(0 AS {AMOUNT}))")


def whole_number(name: str, kind: str = "int") -> Column:
    """Parse an exact integer value, such as `1.0`, as the integer type `kind`; null otherwise."""
    column = f"`{name}`"
    integer_part, fractional_part, exponent = (
        rf"regexp_extract({column}, r'\A\s*+[+-]?{_NUMBER_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    significant_digits = f"trim(TRAILING '0' FROM {integer_part} || {fractional_part})"
    scale = f"length({significant_digits}) - length({integer_part})"
    # Fast path: most values are already in Spark's canonical form and need no regex matching.
    return expr(f"""
        CASE
            WHEN string(try_cast({column} AS {kind})) <=> {column} THEN try_cast({column} AS {kind})
            WHEN NOT {column} RLIKE r'{_DECIMAL_PATTERN}|{_SCIENTIFIC_PATTERN}' THEN NULL
            WHEN {significant_digits} = '' THEN CAST(0 AS {kind})
            WHEN {scale} > zeroifnull(try_cast({exponent} AS double)) THEN NULL
            WHEN abs(try_cast({column} AS double)) < 1e19
                THEN try_cast(try_cast({column} AS decimal(20,0)) AS {kind})
        END""")


def negative_number_sql(name: str) -> str:
    """Build a SQL predicate for valid numbers that are negative before rounding, e.g. `-0.001`."""
    return f"((`{name}` RLIKE r'{_NEGATIVE_PATTERN}' AND {_parse_number_sql(name)} IS NOT NULL) IS TRUE)"


def total(amount_sql: str) -> Column:
    """Sum a decimal SQL expression exactly, returning 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount_sql}), 0) AS {TOTAL})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division rounds early; null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
