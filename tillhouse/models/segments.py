"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, stddev_pop

from tillhouse.operators.clustering import fit_centroids, nearest_centroid
from tillhouse.reports.customers import customer_lifetime_value
from tillhouse.session import materialize

# Log transforms prevent a few very large buyers from each forming their own segment.
CLUSTERING_FEATURES = (
    "recency_days",
    "log1p(order_count)",
    "log1p(greatest(revenue, 0))",
)


def segment_persons(customers: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster customers on standardized features, numbering segments by ascending mean revenue."""
    output_cols = ("customer_unique_id", "recency_days", "order_count", "revenue")
    means, stddevs = customers.agg(
        array(*(avg(expr(sql)) for sql in CLUSTERING_FEATURES)),
        array(*(stddev_pop(expr(sql)) for sql in CLUSTERING_FEATURES)),
    ).first()
    if None in means:
        return customers.select(*output_cols, lit(1).alias("segment"))

    scaled_features = (
        (expr(sql) - mean) / stddev if stddev else lit(0.0)
        for sql, mean, stddev in zip(CLUSTERING_FEATURES, means, stddevs, strict=True)
    )
    points = materialize(
        customers.select(*output_cols, array(*scaled_features).alias("point"))
    )
    clustered = points.withColumn(
        "cluster", nearest_centroid(fit_centroids(points, n_segments))
    )
    avg_revenue = dict(
        clustered.groupBy("cluster").agg(avg(col("revenue").cast("double"))).collect()
    )
    segment = array_position(
        lit(sorted(avg_revenue, key=avg_revenue.get)), col("cluster")
    )
    return clustered.select(*output_cols, segment.cast("int").alias("segment"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unique customer to one of five segments, numbered by ascending mean revenue."""
    return segment_persons(customer_lifetime_value(spark, folder))
