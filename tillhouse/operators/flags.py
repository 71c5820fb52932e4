"""Row-level flagging of rule violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, when


def flag_rows(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in `kind`."""
    flags = array(*(when(condition, kind) for kind, condition in conditions.items()))
    return df.withColumn("kind", explode(flags)).filter("kind IS NOT NULL")
