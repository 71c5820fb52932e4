"""Approximate nearest neighbour search by cosine similarity, using stable projections and kd-trees.

Unit vectors are projected to a low-dimensional space with a Gaussian matrix. The projected squared
distance is the true squared distance times a chi-square variable. A query therefore scores
candidates in order of projected distance, and stops once a chi-square test shows that a better
match is unlikely. Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in
High Dimensional Euclidean Space with a Tiny Index" (2014).

The top levels of the kd-tree are fitted on a bounded sample and partition all rows into cells.
Oversized cells are hash-partitioned into shards, and each task builds the rest of the tree for its
shard. A query first searches one shard of its own cell, then only the cells within its search
radius. Its k-th best score is passed on as a lower bound, so later shards can stop earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import unpack_lists
from tillhouse.llm.frames import (
    broadcast_if_small,
    broadcast_model,
    estimate_num_partitions,
)
from tillhouse.llm.kd_tree import KdTree, PointIndex
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Tolerance for floating-point rounding error in squared distances.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    Each of the `k` true neighbours is found with probability at least `confidence`. `dimensions`
    is the projection size and must be even. The partition tree is fitted on at most `sample_rows`
    projections. A task holds about `shard_rows` vectors and `block_queries` queries, or fewer if
    either would exceed `task_values` elements. Each shard is replicated per query block and each
    query per shard it searches, so larger tasks shuffle less data.
    """

    k: int = 5
    confidence: float = 0.98
    dimensions: int = 16
    sample_rows: int = 1 << 18
    shard_rows: int = 1 << 15
    block_queries: int = 1 << 14
    task_values: int = 1 << 23
    seed: int = 0

    def __post_init__(self):
        if (
            self.k < 1
            or self.dimensions < 2
            or self.dimensions % 2
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "A search needs k > 0, even dimensions and a confidence below 1"
            )

    def for_length(self, length: int) -> SearchConfig:
        """Return a copy with task sizes capped to fit `task_values` at the given vector length."""
        max_rows = max(self.task_values // max(length, 1), 1)
        return replace(
            self,
            shard_rows=min(self.shard_rows, max_rows),
            block_queries=min(self.block_queries, max_rows),
        )

    def stretch(self) -> float:
        """Return the chi-square quantile bounding the projected-to-true squared distance ratio."""
        low, high = 0.0, 100.0 * self.dimensions
        for _ in range(64):
            half_mid = (low + high) / 4
            tail = sum(
                math.exp(term * math.log(half_mid) - half_mid - math.lgamma(term + 1))
                for term in range(self.dimensions // 2)
            )
            low, high = (
                (2 * half_mid, high)
                if 1 - tail < self.confidence
                else (low, 2 * half_mid)
            )
        return high

    def project(self, normed: np.ndarray) -> np.ndarray:
        """Apply the Gaussian random projection to unit vectors."""
        axes = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, normed.shape[1])
        )
        # Unlike a BLAS product, einsum gives a vector the same projection in every batch.
        return np.einsum("ij,kj->ik", normed, axes)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate neighbours: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the cosine
    similarity in double precision, with ties broken by the smaller id. A query never matches its
    own id. If it has fewer than `k` candidates, all of them are returned.

    A row is dropped if its id is null, or if its embedding is null, is all zeros, contains a null
    or non-finite value, or differs from the most common length in `vectors`. A duplicate id is
    returned at most once per query; a duplicate query id uses its maximum embedding.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    length, n_rows = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors, queries = (
        df.filter(size("embedding") == length) for df in (vectors, queries)
    )
    search = search.for_length(length)

    tree = broadcast_model(
        vectors.sparkSession, _fit_partition_tree(vectors, n_rows, search)
    )
    index = materialize(vectors.withColumn("cell", _assign_cell(tree, search)))
    # Safe to broadcast: one row per cell, and there are fewer cells than sampled rows.
    shard_counts = broadcast(
        index.groupBy("cell").agg(
            ceil(F.count("*") / search.shard_rows).alias("shards")
        )
    )
    hash_shard = pmod(xxhash64("vec_id"), "shards")
    index = index.join(shard_counts, "cell").withColumn("shard", hash_shard)

    n_partitions = estimate_num_partitions(
        queries.sparkSession, queries.count() * length
    )
    queries = (
        queries.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .coalesce(n_partitions)
    )
    queries = materialize(queries.withColumn("home", _assign_cell(tree, search)))
    home_requests = queries.withColumnRenamed("home", "cell").join(shard_counts, "cell")
    home_requests = home_requests.withColumns(
        {"shard": hash_shard, "to_beat": lit(-math.inf)}
    )
    initial_matches = materialize(_search_shards(home_requests, index, search))

    bounds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == search.k, F.min("score") - _EPSILON).alias("to_beat")
    )
    bounded = (
        queries.join(bounds, "vec_id", "left")
        .fillna(-math.inf, "to_beat")
        .coalesce(n_partitions)
    )
    remaining_requests = (
        _find_candidate_cells(bounded, tree, search)
        .join(shard_counts, "cell")
        .withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        .filter((col("cell") != col("home")) | (col("shard") != hash_shard))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.unionByName(_search_shards(remaining_requests, index, search))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= search.k)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _units(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        unpack_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale by the largest magnitude first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _squared_search_radius(
    score: float | np.ndarray, stretch: float
) -> float | np.ndarray:
    """Return the squared projected distance beyond which this cosine similarity is unlikely."""
    return stretch * (2 - 2 * score) + _EPSILON


def _fit_partition_tree(vectors: DataFrame, rows: int, search: SearchConfig) -> KdTree:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = search.project(_units(batch["embedding"]))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "point": pa.array(list(points))}
            )

    sampled = vectors.filter(
        pmod(xxhash64("vec_id"), lit(rows // search.sample_rows + 1)) == 0
    )
    projected = sampled.mapInArrow(project, "vec_id long, point array<double>").limit(
        search.sample_rows
    )
    points = unpack_lists(projected.toArrow().sort_by("vec_id")["point"])[0]
    return KdTree.fit(points.reshape(-1, search.dimensions), rows / search.shard_rows)


def _assign_cell(tree: Broadcast, search: SearchConfig) -> Column:
    def find_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaves_of(search.project(_units(embeddings))))

    return arrow_udf(find_cells, "long")("embedding")


def _find_candidate_cells(
    queries: DataFrame, tree: Broadcast, search: SearchConfig
) -> DataFrame:
    """Return one row per query and `cell` that may contain a match scoring at least `to_beat`."""
    stretch = search.stretch()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_radii = _squared_search_radius(batch["to_beat"].to_numpy(), stretch)
            for row, point in enumerate(search.project(_units(batch["embedding"]))):
                leaves = tree.value.nearest_leaves(point)
                _, cells = zip(
                    *takewhile(lambda leaf: leaf[0] <= sq_radii[row], leaves)
                )
                yield batch.slice(row, 1).append_column("cells", pa.array([cells]))

    routed = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cells array<long>"
    )
    return routed.withColumn("cell", explode("cells")).drop("cells")


def _search_shards(
    requests: DataFrame, index: DataFrame, search: SearchConfig
) -> DataFrame:
    """Cogroup each query block with its target shard and search that shard."""
    requests = materialize(
        requests.select("cell", "shard", "vec_id", "embedding", "to_beat")
    )
    block_counts = broadcast_if_small(
        requests.groupBy("cell", "shard")
        .agg(ceil(F.count("*") / search.block_queries).alias("blocks"))
        .coalesce(estimate_num_partitions(requests.sparkSession, requests.count()))
    )
    group_keys = ["cell", "shard", "block"]
    query_blocks = lookup_join(requests, block_counts, ["cell", "shard"]).selectExpr(
        "cell",
        "shard",
        "pmod(hash(vec_id), blocks) AS block",
        "vec_id",
        "embedding",
        "to_beat",
    )
    replicated_shards = lookup_join(index, block_counts, ["cell", "shard"]).selectExpr(
        "cell",
        "shard",
        "explode(sequence(0, blocks - 1)) AS block",
        "vec_id",
        "embedding",
    )
    return (
        query_blocks.groupBy(*group_keys)
        .cogroup(replicated_shards.groupBy(*group_keys))
        .applyInArrow(
            lambda queries, shard: _search_shard(queries, shard, search),
            "query_id long, vec_id long, score double",
        )
    )


def _search_shard(queries: pa.Table, shard: pa.Table, search: SearchConfig) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    if len(queries) and len(shard):
        searcher = _ShardSearcher(shard, search)
        ids = queries["vec_id"].to_pylist()
        normed = _units(queries["embedding"])
        requests = zip(
            ids, normed, search.project(normed), queries["to_beat"].to_pylist()
        )
        for query_id, unit_vector, point, to_beat in requests:
            neighbour_ids, similarities = searcher.nearest(
                query_id, unit_vector, point, to_beat
            )
            query_ids += [query_id] * len(neighbour_ids)
            vec_ids += neighbour_ids.tolist()
            scores += similarities.tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)


class _ShardSearcher:
    def __init__(self, shard: pa.Table, search: SearchConfig):
        self._ids = shard["vec_id"].to_numpy()
        self._units = _units(shard["embedding"])
        self._index = PointIndex(search.project(self._units))
        self._k = search.k
        self._stretch = search.stretch()

    def nearest(
        self, query_id: int, unit_vector: np.ndarray, point: np.ndarray, to_beat: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score projected neighbours in growing batches until the search radius is exceeded."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        sq_radius = _squared_search_radius(to_beat, self._stretch)
        step = 4 * self._k
        for rows, sq_dists in self._index.nearest_first(point, sq_radius):
            while len(rows):
                if sq_dists[0] > sq_radius:
                    return ids, scores
                count = np.searchsorted(
                    sq_dists, min(sq_radius, sq_dists[:step][-1]), "right"
                )
                batch = rows[:count]
                rows = rows[count:]
                sq_dists = sq_dists[count:]
                step = step + count
                similarities = np.einsum(
                    "ij,j->i", self._units.take(batch, axis=0), unit_vector
                )
                is_candidate = (similarities >= to_beat) & (
                    self._ids[batch] != query_id
                )
                if is_candidate.any():
                    ids = np.append(ids, self._ids[batch[is_candidate]])
                    ids, scores = self._best(
                        ids, np.append(scores, similarities[is_candidate])
                    )
                    if len(ids) == self._k:
                        to_beat = scores[-1]
                        sq_radius = _squared_search_radius(scores[-1], self._stretch)
        return ids, scores

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))
        top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]]
        return ids[top_k], scores[top_k]
