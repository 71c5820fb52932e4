"""Document quality classifier using ordinal regression on hashed text features.

The features are a text's distinct words and stems, plus thresholded style metrics such as
repetition. They are extracted in Spark. The model is fitted on a bounded sample of the rated
documents, and is then broadcast to grade all documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tillhouse.llm.arrays import (
    segment_value_counts,
    list_array,
    mix64,
    lengths_to_offsets,
    iter_segment_blocks,
    segment_sums,
    top_bits,
)
from tillhouse.llm.frames import broadcast_model, with_struct_fields
from tillhouse.llm.ordinal import fit_cumulative_link, sigmoid
from tillhouse.llm.text import (
    Words,
    alphanumeric,
    between,
    sliding_uint64,
    find_words,
    not_blank,
    struct_array,
    text_bytes,
    make_text_udf,
)
from tillhouse.session import materialize

# Byte prefixes approximate a word's stem, so that its inflected forms share a weight.
_STEM_BYTES = (4, 5, 7)
# A text gets one feature per ratio threshold it exceeds and per length threshold it falls below.
_RATIO_THRESHOLDS = np.array(
    [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
_LENGTH_THRESHOLDS = np.array(
    [1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024, 2048]
)
_SHORT_WORD, _LONG_WORD = 3, 16


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the quality model.

    Training uses a hash-based sample of at most `sample_rows` rated documents and
    `sample_features` features in total. `penalty` is the L1 penalty, in nats per unit of weight.
    """

    sample_rows: int = 20_000
    sample_features: int = 6_000_000
    penalty: float = 2.0
    iterations: int = 80


@dataclass(frozen=True)
class QualityModel:
    """Ascending `grades` with `thresholds` between them, and the `weights` of sorted `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on document `text` and the numeric `grade` in `ratings`, joined on `doc_id`.

    Ratings without a document or a grade are ignored, and null text is treated as empty. Rows are
    deduplicated, and a document with several grades yields one example per grade. With only one
    distinct grade the model always predicts it; with none, the model is empty and predicts null.
    """
    labels, hashes, offsets = _sort_by_sample_hash(
        _sample_training_data(docs, ratings, config)
    )
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))

    features, doc_freqs = np.unique(hashes, return_counts=True)
    # Each row contributes at most 1 to a weight's gradient, so a feature can only get a nonzero
    # weight if its document frequency exceeds the L1 penalty.
    features = features[doc_freqs > config.penalty]
    columns, offsets = _index_features_in_place(hashes, offsets, features)
    weights, thresholds = fit_cumulative_link(
        columns, offsets, levels, config.penalty, config.iterations
    )
    return QualityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` columns.

    `keep` is true if that probability is at least `min_probability`. Null text is treated as
    empty. An empty model predicts nulls and sets `keep` on every row. No rows are filtered out,
    and existing columns with these names are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    grade_udf = make_text_udf(
        lambda texts: _predict_grades(texts, model_broadcast.value, min_grade),
        "struct<expected_grade: double, tail_probability: double>",
    )
    keep = coalesce(col("tail_probability") >= min_probability, lit(True))
    return with_struct_fields(
        docs, grade_udf("text"), ["expected_grade", "tail_probability"]
    ).withColumn("keep", keep)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids and their offsets.

    Word and stem features have non-negative ids; style features have negative ids.
    """
    words = find_words(pc.utf8_lower(texts), alphanumeric)
    word_hashes = words.hashes()
    forms = np.empty((len(word_hashes), 1 + len(_STEM_BYTES)), np.int32)
    forms[:] = top_bits(word_hashes, 31)[:, None]
    prefixes = sliding_uint64(words.data)[words.starts]
    lengths = words.ends - words.starts
    for column, size in enumerate(_STEM_BYTES, 1):
        stems = top_bits(mix64(prefixes << np.uint64(64 - 8 * size)), 31)
        np.copyto(forms[:, column], stems, where=lengths >= size)
    hashes, _, offsets = segment_value_counts(
        forms.reshape(-1), words.offsets * forms.shape[1]
    )

    text_indices, style_indices = np.nonzero(
        _extract_style_features(texts, words, word_hashes)
    )
    features = np.insert(hashes, offsets[text_indices], -1 - style_indices)
    return features, offsets + np.searchsorted(text_indices, np.arange(len(offsets)))


def _extract_style_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Return per-text indicators for character classes, word lengths, repetition and word count."""

    def segment_ratios(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(
            offsets
        ).clip(1)

    data, byte_offsets = text_bytes(texts)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = False
    n_words = np.diff(words.offsets)
    n_distinct = np.diff(
        segment_value_counts(hashes.astype(np.int32), words.offsets)[2]
    )
    ratios = [
        segment_ratios(between(data, "A", "Z"), byte_offsets),
        segment_ratios(between(data, "0", "9"), byte_offsets),
        segment_ratios(not_blank(data) & ~alphanumeric(data), byte_offsets),
        segment_ratios(data == ord("\n"), byte_offsets),
        segment_ratios(words.ends - words.starts <= _SHORT_WORD, words.offsets),
        segment_ratios(words.ends - words.starts >= _LONG_WORD, words.offsets),
        segment_ratios(is_repeat, words.offsets),
        (n_words - n_distinct) / n_words.clip(1),
    ]
    indicators = [ratio[:, None] > _RATIO_THRESHOLDS for ratio in ratios]
    return np.hstack([*indicators, n_words[:, None] < _LENGTH_THRESHOLDS])


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig
) -> pa.Table:
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double"))
        .filter("abs(grade) < double('inf')")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that each partition does not send a full sample to the final top-N task.
    step = max(valid_ratings.count() // (2 * config.sample_rows + 100), 1)
    row_hash = xxhash64("doc_id", "grade")
    sampled_ratings = (
        valid_ratings.filter(row_hash % step == 0)
        .orderBy(row_hash)
        .limit(config.sample_rows)
    )

    def featurise(texts: pa.Array) -> pa.Array:
        features, offsets = extract_text_features(texts)
        return list_array(offsets, features)

    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .select(
            "doc_id",
            "grade",
            make_text_udf(featurise, "array<int>")("text").alias("features"),
        )
        .distinct()
        .selectExpr(
            "*", "xxhash64(doc_id, grade, features) AS draw", "size(features) AS size"
        )
    )
    sizes = (
        examples.select("draw", "size")
        .orderBy("draw")
        .limit(config.sample_rows)
        .toArrow()
    )
    hashes_in_budget = sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) <= config.sample_features
    )
    sample = examples.filter(col("draw") <= pc.max(hashes_in_budget).as_py())
    return sample.select("draw", "grade", "features").toArrow()


def _sort_by_sample_hash(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return grades, features and offsets in sample hash order, copying the features only once."""
    order = np.argsort(sample["draw"].to_numpy())
    rows = [row.values.to_numpy() for row in sample["features"]]
    rows = [rows[i] for i in order]
    hashes = np.concatenate([np.zeros(0, np.int32), *rows])
    return (
        sample["grade"].to_numpy()[order],
        hashes,
        lengths_to_offsets(list(map(len, rows))),
    )


def _index_features_in_place(
    hashes: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace hashes in place with their indices in `features`, dropping unknown hashes."""
    write_pos = 0
    lengths = np.zeros(len(offsets) - 1, np.int64)
    for rows, block_hashes, block_offsets in iter_segment_blocks(hashes, offsets):
        indices = _lookup_feature_indices(block_hashes, features)
        is_known = indices < len(features)
        lengths[rows] = segment_sums(is_known, block_offsets, np.int64)
        start = write_pos
        write_pos = write_pos + is_known.sum()
        hashes[start:write_pos] = indices[is_known]
    return hashes[:write_pos], lengths_to_offsets(lengths)


def _lookup_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `features`, or `len(features)` if it is missing."""
    return (
        pc.index_in(pa.array(hashes), pa.array(features))
        .fill_null(len(features))
        .to_numpy()
    )


def _predict_grades(texts: pa.Array, model: QualityModel, min_grade: float) -> pa.Array:
    if not len(model.grades):
        nulls = pa.nulls(len(texts), pa.float64())
        return struct_array(expected_grade=nulls, tail_probability=nulls)
    hashes, offsets = extract_text_features(texts)
    scores = segment_sums(
        np.append(model.weights, 0)[_lookup_feature_indices(hashes, model.features)],
        offsets,
    )
    tail_probs = sigmoid(
        scores[:, None] - np.concatenate(([-np.inf], model.thresholds, [np.inf]))
    )
    return struct_array(
        expected_grade=(-np.diff(tail_probs, axis=1) * model.grades).sum(axis=1),
        tail_probability=tail_probs[:, np.searchsorted(model.grades, min_grade)],
    )
