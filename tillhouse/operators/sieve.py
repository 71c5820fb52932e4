"""Bloom filter prefiltering to avoid shuffling rows that cannot match.

The filter is stored as a small table: each key sets three bits in one of its 64-bit words. It has
no false negatives but allows false positives, so an exact join or aggregate must follow. More keys
raise the false positive rate, which shuffles more rows but does not change the result.

Inputs are read more than once and must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, shiftright, xxhash64

from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import lookup_join

# Maximum rows in a Bloom filter table, regardless of key count: about 10 MB as a hash table.
SIEVE_WORDS = 2**18

# Boolean column marking the rows that pass the Bloom filter. Never null.
CANDIDATE = "_candidate"

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def mark_key_candidates(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `CANDIDATE` flag for rows that may match `keys` on the columns of `keys`."""
    return _mark_candidates(
        df, keys.columns, keys.select(xxhash64(*keys.columns).alias("_hash"))
    )


def mark_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a `CANDIDATE` flag for rows whose key may be duplicated. Only hashes are shuffled."""
    hash_counts = df.groupBy(xxhash64(*key_cols).alias("_hash")).count()
    return _mark_candidates(df, key_cols, hash_counts.filter("count > 1"))


def prefilter_by_hashes(
    df: DataFrame, key_cols: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Return rows whose key's `xxhash64` is in the single-column `hashes`, plus false positives."""
    return split_candidates(_mark_candidates(df, key_cols, hashes.toDF("_hash")))[0]


def split_candidates(marked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into Bloom filter candidates and non-candidates."""
    is_candidate = col(CANDIDATE)
    return marked_df.filter(is_candidate).drop(CANDIDATE), marked_df.filter(
        ~is_candidate
    ).drop(CANDIDATE)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `df` to the distinct `keys`, shuffling only the rows that may match."""
    candidates, non_candidates = split_candidates(mark_key_candidates(df, keys))
    return non_candidates.unionByName(
        lookup_join(candidates, keys, keys.columns, "left_anti")
    )


def deduplicate_candidates(
    marked_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Apply `keep_last` to the rows flagged by `mark_duplicate_candidates`.

    Rows known to have a unique key pass through without a shuffle.
    """
    candidates, unique_df = split_candidates(marked_df)
    if count_as:
        unique_df = unique_df.withColumn(count_as, lit(1).cast("bigint"))
    return unique_df.unionByName(keep_last(candidates, key_cols, order_by, count_as))


def _mark_candidates(
    df: DataFrame, key_cols: Sequence[str], hashes: DataFrame
) -> DataFrame:
    word_index = pmod(shiftright("_hash", 18), lit(SIEVE_WORDS))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({_MASK}) AS _bits")
    )
    return (
        df.withColumn("_hash", xxhash64(*key_cols))
        .join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(CANDIDATE, expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0"))
        .drop("_hash", "_word", "_bits")
    )
