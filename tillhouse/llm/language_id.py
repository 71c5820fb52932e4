"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of all labelled texts into a fixed-size matrix. Prediction
broadcasts that matrix and multiplies each batch's sparse count matrix by it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import segment_value_counts, segment_sums
from tillhouse.llm.frames import broadcast_model, sum_counts, with_struct_fields
from tillhouse.llm.text import (
    SEPARATOR,
    between,
    to_code_point_positions,
    separated_bytes,
    struct_array,
    iter_text_chunks,
    make_text_udf,
    to_valid_utf8,
)

UNDETERMINED = "und"
# With the default number of buckets, the model matrix is 128 MB at this limit.
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_GOLDEN_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters for language identification.

    `log_probabilities` has one row per language and one column per n-gram hash bucket.
    `longest` is the maximum n-gram length.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int


def train_language_model(
    docs: DataFrame, max_n: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on `text` and `lang`, hashing n-grams up to length `max_n` into 2**hash_bits buckets.

    Rows with a null label or no letters are skipped, and rows are not deduplicated. If no rows
    remain, the model has no languages. More than `MAX_LANGUAGES` labels raise a `ValueError`.
    """
    labelled = docs.select(to_valid_utf8(), "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(doc_counts)

    def count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, texts in iter_text_chunks(batches):
            buckets, counts, offsets = ngram_counts(texts, max_n, hash_bits)
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            yield np.repeat(lang_ids << hash_bits, np.diff(offsets)) + buckets, counts

    feature_counts = sum_counts(labelled, count_ngrams_by_language).toArrow()
    matrix = np.full((len(languages), 1 << hash_bits), smoothing, np.float32)
    matrix.reshape(-1)[feature_counts["key"].to_numpy()] += feature_counts[
        "n"
    ].to_numpy()
    # Mask n-grams unseen in training; they would favour the language with the least data.
    seen = (matrix > np.float32(smoothing)).any(axis=0)
    matrix /= matrix.sum(axis=1, where=seen, dtype=np.float64, keepdims=True)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(
        languages, np.log(priors), np.log(matrix) * seen, max_n, hash_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its posterior.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. All rows are kept, and existing `lang_pred`
    and `score` columns are replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(texts, model_broadcast.value),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(docs, predict_udf("text"), ["lang_pred", "score"])


def ngram_counts(texts: pa.Array, max_n: int, hash_bits: int) -> tuple[np.ndarray, ...]:
    """Return the text-by-bucket n-gram count matrix in CSR form: (buckets, counts, row offsets)."""
    code_points, offsets = _folded_code_points(texts)
    buckets = np.empty((len(code_points), max_n), np.uint32)
    prefix_hashes = np.zeros_like(code_points)
    for order in range(max_n):
        hashes = (prefix_hashes ^ code_points) * _GOLDEN_32
        buckets[:, order] = hashes >> np.uint32(32 - hash_bits)
        prefix_hashes = np.roll(hashes, 1)
        # Reset the hash at the start of each text so n-grams never cross text boundaries.
        prefix_hashes[offsets[:-1][np.diff(offsets) > 0]] = (order + 1) << 24
    return segment_value_counts(buckets.reshape(-1), offsets * max_n)


def _folded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return their code points and offsets.

    Normalized text is lowercase, with one space after each word and no other ASCII non-letters.
    """
    data, offsets = separated_bytes(pc.utf8_lower(texts))
    in_word = between(data, "a", "z") | ((data >= 0x80) & (data != SEPARATOR))
    keep_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    normalized = np.where(in_word, data, np.uint8(_SPACE))[keep_indices]
    code_points = np.frombuffer(
        normalized.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, to_code_point_positions(
        normalized, np.searchsorted(keep_indices, offsets)
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages:
        buckets, counts, offsets = ngram_counts(texts, model.longest, model.bits)
        buckets, counts = buckets.astype(np.intp), counts.astype(np.float64)
        log_likelihoods = [
            segment_sums(row[buckets] * counts, offsets)
            for row in model.log_probabilities
        ]
        log_joint = (np.column_stack(log_likelihoods) + model.log_priors)[has_letters]
        predictions[has_letters] = log_joint.argmax(axis=1)
        scores[has_letters] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return struct_array(lang_pred=labels.take(predictions), score=scores)
