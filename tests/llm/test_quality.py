"""Test that ordinal regression recovers known parameters and grades held-out documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
)
from tests.support import make_df
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.ordinal import fit_cumulative_link
from tillhouse.llm.quality import TrainingConfig, grade_documents, train_quality_model
from tillhouse.llm.queries import grade_from_labels, read_table


def make_ratings_df(spark, rows):
    return make_df(spark, rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, -1, 0.5, 0, 0])
    thresholds = np.array([-1, 0.5, 2])
    features = rng.random((30_000, 5)) < 0.4
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        np.nonzero(features)[1], lengths_to_offsets(features.sum(1)), levels, 1, 100
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_fit_peak_memory_is_below_input_size():
    rng = np.random.default_rng(3)
    feature_indices = rng.integers(1000, size=4_000_000, dtype=np.int32)
    offsets = lengths_to_offsets(np.full(4000, 1000))
    levels = rng.integers(3, size=4000)
    tracemalloc.start()
    try:
        fit_cumulative_link(feature_indices, offsets, levels, 1, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < feature_indices.nbytes / 2


def test_predictive_stems_determine_grade_at_any_position(spark):
    rng = random.Random(2)
    filler = random_words(rng, 50)
    # Synthetic stems that predict the lowest and highest grades.
    stems = {1: "grump", 3: "", 5: "splend"}
    grades = [rng.choice([1, 3, 5]) for _ in range(300)]
    texts = [stems[grade] + " ".join(rng.choices(filler, k=30)) for grade in grades]
    ratings_df = make_ratings_df(
        spark, [*enumerate(grades), (0, grades[0]), (1, None), (None, 1), (999, 1)]
    )
    model = train_quality_model(
        make_documents_df(spark, texts, "grade", "features"), ratings_df
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    neutral = " ".join(filler)
    unseen = [
        f"{neutral} Grumpiest",
        neutral,
        f"{neutral} splendid",
        f"{neutral} " * 4000 + "grumps",
    ]
    graded_df = grade_documents(
        make_documents_df(spark, [*unseen, *EDGE_CASE_TEXTS], "keep"),
        model,
        min_grade=3,
    )
    predicted_grades, tail_probs, keep_flags = zip(
        *collect_by_doc_id(graded_df, "expected_grade", "tail_probability", "keep")
    )
    assert predicted_grades[:4] == pytest.approx([1, 3, 5, 1], abs=0.3)
    assert keep_flags[:4] == (False, True, True, False)
    assert tail_probs[4] == tail_probs[5] and all(0 <= prob <= 1 for prob in tail_probs)


def test_handles_single_grade_no_labels_and_empty_input(spark):
    docs = make_documents_df(spark, ["some text", None])
    columns = ("expected_grade", "tail_probability", "keep")
    single_grade_model = train_quality_model(
        docs, make_ratings_df(spark, [(0, 1), (1, 1)])
    )
    assert (
        collect_by_doc_id(
            grade_documents(docs, single_grade_model, min_grade=2), *columns
        )
        == [(1, 0, False)] * 2
    )
    untrained = train_quality_model(docs, make_ratings_df(spark, []))
    assert (
        collect_by_doc_id(grade_documents(docs, untrained, min_grade=2), *columns)
        == [(None, None, True)] * 2
    )
    assert grade_documents(
        make_documents_df(spark, []), single_grade_model, min_grade=2
    ).isEmpty()


@pytest.mark.parametrize(
    "training", [TrainingConfig(sample_rows=3), TrainingConfig(sample_features=100)]
)
def test_training_sample_respects_size_limits(spark, training):
    docs = make_documents_df(spark, ["word"] * 20)
    model = train_quality_model(
        docs, make_ratings_df(spark, [(n, n) for n in range(20)]), training
    )
    assert 3 <= len(model.grades) <= 7


def test_held_out_accuracy(spark, data_folder):
    docs, labels_df = (
        read_table(spark, f"{data_folder}/sf0.1", n) for n in ("documents", "labels")
    )
    graded_df = grade_from_labels(docs, labels_df.filter("doc_id % 5 > 0"))
    held_out_df = graded_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id")
    grouped = held_out_df.selectExpr("quality", "toxic", "int(keep)").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in grouped.avg("keep").collect()
    }
    assert keep_rates[1, 0] > 0.97 and keep_rates[0, 0] < 0.1 and keep_rates[1, 1] < 0.1
