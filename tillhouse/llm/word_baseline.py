"""A smoothed word unigram model, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it is kept in a DataFrame. A bounded set of the most
frequent words is broadcast to score most tokens map-side. Only the remaining words need a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm.arrays import list_array, segment_sums
from tillhouse.llm.frames import columns_except, sum_counts
from tillhouse.llm.text import (
    find_words,
    struct_array,
    iter_text_chunks,
    make_text_udf,
    to_valid_utf8,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_MAX_BROADCAST_WORD_LENGTH = 64
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class WordCounts:
    """A word frequency table (`word`, `n`), its totals, and the common words to broadcast."""

    table: DataFrame
    tokens: int
    distinct: int
    ends: int
    common: pa.Table


def count_words(docs: DataFrame, max_broadcast_words: int = 1 << 19) -> WordCounts:
    """Count the ASCII-lowercased words in `text`, plus one end-of-text token per document."""

    def iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            yield find_words(pc.ascii_lower(texts)).strings().value_counts().flatten()
            yield [_END_TOKEN], [len(texts)]

    counts = materialize(
        sum_counts(docs.select(to_valid_utf8()), iter_partial_counts, "string").toDF(
            "word", "n"
        )
    )
    bucket = floor(log2("n"))
    histogram = (
        counts.groupBy(bucket.alias("level"))
        .agg(
            count("*").alias("distinct"),
            F.sum("n").alias("tokens"),
            F.sum(when(col("word") == _END_TOKEN, col("n")).otherwise(0)).alias("ends"),
        )
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_buckets = histogram["level"].filter(
        np.cumsum(histogram["distinct"].to_numpy()) <= max_broadcast_words
    )
    common_words = counts.filter(
        bucket.isin(top_buckets.to_pylist())
        & (octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    totals = (
        sum(histogram[name].to_pylist()) for name in ("tokens", "distinct", "ends")
    )
    return WordCounts(counts, *totals, common_words.toArrow().combine_chunks())


def score_documents(
    docs: DataFrame, counts: WordCounts, smoothing: float = 0.1
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to every row, and drop `text`.

    A token with count c has probability (c + s) / (N + s * (V + 1)), where N is the total token
    count, V the vocabulary size and s the smoothing constant. `base_score` is the sum of the log10
    probabilities of the text's tokens. A null or blank text has only the end-of-text token.
    Existing columns with these names are replaced.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts.common)
    score_udf = make_text_udf(
        lambda texts: _score_common_words(texts, broadcast_counts.value, smoothing),
        "struct<n_words: long, n_common: long, gain: double, others: array<string>>",
        _CHUNK_BYTES,
    )
    passthrough_cols = columns_except(
        docs, "text", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    common_scores = materialize(
        docs.select(
            struct(*passthrough_cols).alias("row"), score_udf("text").alias("words")
        ).select("row", "words.*", monotonically_increasing_id().alias("row_no"))
    )
    rare_scores = (
        lookup_join(
            common_scores.selectExpr("row_no", "explode(others) AS word"),
            counts.table,
            "word",
        )
        .groupBy("row_no")
        .agg(
            count("*").alias("n_others"),
            F.sum(log10(1 + col("n") / smoothing)).alias("other_gain"),
        )
    )
    # Each token's score is the out-of-vocabulary score plus a gain based on its count.
    unknown_score = math.log10(
        smoothing / (counts.tokens + smoothing * (counts.distinct + 1))
    )
    gain = (
        col("gain") + zeroifnull("other_gain") + math.log10(1 + counts.ends / smoothing)
    )
    n_tokens = col("n_words") + 1
    return common_scores.join(rare_scores, "row_no", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (col("n_common") + zeroifnull("n_others") + min(counts.ends, 1)).alias(
            "n_known"
        ),
        lit(counts.tokens).cast("long").alias("train_tokens"),
        (n_tokens * unknown_score + gain).alias("base_score"),
    )


def _score_common_words(
    texts: pa.Array, common_words: pa.Table, smoothing: float
) -> pa.Array:
    words = find_words(pc.ascii_lower(texts))
    strings = words.strings()
    indices = (
        pc.index_in(strings, common_words["word"])
        .fill_null(len(common_words))
        .to_numpy()
    )
    gains = np.append(np.log10(1 + common_words["n"].to_numpy() / smoothing), 0)
    unmatched = np.flatnonzero(indices == len(common_words))
    unmatched_offsets = np.searchsorted(unmatched, words.offsets)
    return struct_array(
        n_words=np.diff(words.offsets),
        n_common=np.diff(words.offsets - unmatched_offsets),
        gain=segment_sums(gains[indices], words.offsets),
        others=list_array(unmatched_offsets, strings.take(unmatched)),
    )
