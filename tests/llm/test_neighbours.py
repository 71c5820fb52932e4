"""Test nearest neighbour search against an exact brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import make_df
from tillhouse.llm import neighbours
from tillhouse.llm.kd_tree import PointIndex
from tillhouse.llm.neighbours import SearchConfig, nearest_neighbours
from tillhouse.llm.queries import embedding_neighbours, read_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors: np.ndarray) -> float:
    """Validate scores and ranks, and return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(result_df.collect()), 0
    query_ids = range(0, len(unit_vectors), 50)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        similarities = unit_vectors @ unit_vectors[row.query_id]
        assert row.vec_id != row.query_id and row.score == pytest.approx(
            similarities[row.vec_id], 1e-12
        )
        hits += row.score >= np.sort(np.delete(similarities, row.query_id))[-5] - 1e-12
    return hits / len(rows)


def test_index_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).integers(0, 6, (700, 4)).astype(float)
    batches = list(PointIndex(points, leaf_points=8).nearest_first(points[0] + 0.3))
    indices, sq_distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(700)) and len(batches[1][0]) < 100
    assert sq_distances == pytest.approx(
        np.sort(((points - points[0] - 0.3) ** 2).sum(axis=1))
    )


@pytest.mark.parametrize("reach", [0, 0.5, 4])
def test_index_yields_only_points_within_radius(reach):
    points = np.random.default_rng(3).normal(size=(700, 4))
    batches = PointIndex(points, leaf_points=8).nearest_first(np.zeros(4), reach)
    indices = np.concatenate([batch_indices for batch_indices, _ in batches])
    assert sorted(indices) == np.flatnonzero((points**2).sum(axis=1) <= reach).tolist()


def test_task_size_shrinks_for_high_dimensional_vectors():
    config = SearchConfig(shard_rows=100, block_queries=10, task_values=1000)
    assert config.for_length(4) == config
    assert config.for_length(200) == SearchConfig(
        shard_rows=5, block_queries=5, task_values=1000
    )


def test_stopping_criterion_uses_chi_square_quantile():
    assert SearchConfig(dimensions=6, confidence=0.95).stretch() == pytest.approx(
        12.592, abs=1e-3
    )


def test_recall_on_sample_data(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    rows = read_table(spark, folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(embedding_neighbours(spark, folder), vectors)
        >= 0.95
    )


def test_recall_with_score_threshold_propagated_across_shards(spark):
    vectors = np.random.default_rng(4).normal(size=(5000, 24))
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), SearchConfig(shard_rows=200)
    )
    assert validate_and_compute_recall(result_df, vectors) >= 0.95


def test_handles_clustered_and_skewed_vectors_across_many_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=3000)]
    vectors += 0.05 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)

    request_counts = []
    search_shards = neighbours._search_shards

    def spy(requests_df, *args):
        request_counts.append(requests_df.filter("vec_id % 3 > 0").count())
        return search_shards(requests_df, *args)

    monkeypatch.setattr(neighbours, "_search_shards", spy)
    config = SearchConfig(shard_rows=100, block_queries=8, sample_rows=1000)
    result_df = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), config).cache()
    assert validate_and_compute_recall(result_df, vectors) >= 0.95
    ties = result_df.filter("query_id = 150").orderBy("rank").collect()
    assert [row.vec_id for row in ties] == [0, 3, 6, 9, 12]
    # The 40 queries outside the skewed group probe only a few of the 30+ shards.
    assert sum(request_counts) < 40 * 10


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (20, [1e200, 0]),
        (21, [-1e-200, 0]),
        *[(22, [3, 4])] * 2,
        (None, [1, 0]),
    ]
    df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA
    ).selectExpr("*", "1 AS cell")
    actual = sorted(nearest_neighbours(df, df.filter("vec_id <= 20")).collect())
    assert actual == [(20, 1, 22, pytest.approx(0.6)), (20, 2, 21, -1)]


def test_handles_empty_input(spark):
    df = make_df(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(df, df).isEmpty()
