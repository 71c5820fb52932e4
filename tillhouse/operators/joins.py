"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.session import PARQUET_CODEC, materialize_counted

# Maximum number of keys to broadcast: about 100 MB as a hash table of ids.
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class KeySet:
    """Materialized keys for filtering large tables. `count` is an upper bound on their number."""

    values: DataFrame
    count: int
    is_distinct: bool = False

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> KeySet:
        """Build a key set from the distinct values of `columns`."""
        values = df.select(*columns).distinct()
        return cls(*materialize_counted(values, PARQUET_CODEC), is_distinct=True)

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self.count <= BROADCAST_KEYS

    def pick(self, df: DataFrame) -> DataFrame:
        """Semi join `df` to the keys, broadcasting small key sets to avoid a shuffle."""
        if self.are_few:
            return df.join(broadcast(self.values), self.values.columns, "left_semi")
        values = self.values if self.is_distinct else self.values.distinct()
        return lookup_join(df, values, values.columns, "left_semi")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` with `pick` before a join on these keys that ignores unmatched rows.

        Large key sets skip the filter, since it would shuffle every row just as the join does.
        """
        return self.pick(df) if self.are_few else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large `df` to a lookup table with one row per key, tolerating skewed join keys.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only when both sides come directly from a shuffle
    and no later step relies on its partitioning. A table just grouped by the join key does not
    qualify, so one task would process the entire hot key. Adding a derived flag to the join key
    forces dedicated shuffles, which AQE can always split. The flag is false for almost every key,
    so it adds very little to the compressed shuffle size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    flag_sql = f"hash({', '.join(f'`{name}`' for name in join_keys)}) = 0 AS _key_flag"
    return (
        df.selectExpr("*", flag_sql)
        .join(lookup_df.selectExpr("*", flag_sql), [*join_keys, "_key_flag"], how)
        .drop("_key_flag")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on shared column names, using null-safe equality."""
    renamed = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
