"""K-means clustering that converges to exactly k non-empty clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit

Point = Sequence[float]

# Clustering has converged when a centroid update reassigns at most this fraction of points.
CONVERGENCE_THRESHOLD = 0.01


def nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the index of the centroid nearest to the `point` array column (lowest on ties)."""
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def fit_centroids(points: DataFrame, k: int, seed: int = 1) -> list[Point]:
    """Fit centroids for use with `nearest_centroid`. `points` must be non-empty and materialized.

    With fewer than `k` distinct points, each gets its own centroid. MLlib does the initial fit but
    may stop early or leave a cluster empty, so its result is checked and refined if needed.
    """
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.01).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    prev_centroids = None
    while True:
        clusters = _describe_clusters(points, centroids, prev_centroids)
        if sum(c.moved for c in clusters) <= CONVERGENCE_THRESHOLD * sum(
            c.size for c in clusters
        ):
            return prev_centroids
        means = [c.mean for c in clusters]
        outlier = _find_outlier(clusters) if len(clusters) < k else None
        if outlier is None:
            prev_centroids, centroids = [centroids[c.cluster] for c in clusters], means
        else:
            prev_centroids, centroids = None, [*means, outlier]


def _describe_clusters(
    points: DataFrame,
    centroids: Sequence[Point],
    prev_centroids: Sequence[Point] | None,
) -> list[Row]:
    """Collect the size, mean, min and max points, and `moved` count of each non-empty cluster.

    `moved` counts the points reassigned since `prev_centroids`, or all points if that is None.
    """
    cluster = nearest_centroid(centroids)
    is_reassigned = (
        cluster != nearest_centroid(prev_centroids) if prev_centroids else lit(True)
    )
    means = (avg(col("point")[axis]) for axis in range(len(centroids[0])))
    return sorted(
        points.groupBy(cluster.alias("cluster"))
        .agg(
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            array(*means).alias("mean"),
            array(F.min("point"), F.max("point")).alias("ends"),
        )
        .collect()
    )


def _find_outlier(clusters: Sequence[Row]) -> Point | None:
    """Return an extreme point to seed a new cluster, or None if no cluster can be split."""
    splittable = [c for c in clusters if c.ends[0] != c.ends[1]]
    distances = [
        (math.dist(point, c.mean), point) for c in splittable for point in c.ends
    ]
    return max(distances)[1] if distances else None
