"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join. The distinct sets are blocked into
neighbourhoods (`neighbourhoods`), then partitioned by pivot and joined (`metric_join`). Shingles
are compared by their 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, expr

from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import (
    broadcast_if_small,
    estimate_num_partitions,
    exclude_doc_ids,
)
from tillhouse.llm.metric_join import Partitioning, metric_similarity_join
from tillhouse.llm.neighbourhoods import (
    assign_neighbourhoods,
    count_shingles,
    prune_isolated_sets,
)
from tillhouse.llm.shingles import set_fingerprint, shingle_set
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, materialize_counted

_FINGERPRINT_COLUMNS = ["n_shingles", "high", "low"]


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id` and `n_links`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of `width` words, or by a single shingle if it is shorter. Two documents are
    linked when their Jaccard similarity is at least `percent` per cent. `n_links` counts a
    document's links, and `component_id` is the minimum id in its connected component.

    Null, empty or blank text has an empty set and no links. Rows that share a `doc_id` are treated
    as one document, using the largest set. Rows with a null id and extra columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word at least, and the percentage lies from 1 to 100"
        )
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    num_partitions = estimate_num_partitions(docs.sparkSession, docs.count())
    fingerprints = materialize(
        docs.select("doc_id", set_fingerprint("text", width).alias("identity"))
        .groupBy("doc_id")
        .agg(F.max("identity").alias("identity"))
        .select("doc_id", "identity.*")
        .coalesce(num_partitions)
    )
    distinct_sets = materialize(
        fingerprints.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .coalesce(num_partitions)
    )
    candidates = broadcast_if_small(
        prune_isolated_sets(docs, distinct_sets, width, percent).coalesce(
            num_partitions
        )
    )

    num_partitions = estimate_num_partitions(
        docs.sparkSession, count_shingles(candidates)
    )
    candidates = materialize(
        _with_shingles(docs, candidates, width).coalesce(num_partitions)
    )
    assigned_sets = candidates.join(
        broadcast_if_small(assign_neighbourhoods(candidates, percent, num_partitions)),
        "set_id",
    )
    edges, num_edges = materialize_counted(
        metric_similarity_join(assigned_sets, percent, partitioning, num_partitions)
    )

    roots = connected_components(edges.select("set_id", "partner"), num_edges).toDF(
        "set_id", "root"
    )
    degrees = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = distinct_sets.join(roots, "set_id", "left").join(
        degrees, "set_id", "left"
    )
    return lookup_join(
        fingerprints, linked_sets, _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the input rows whose `doc_id` is the minimum of its near-duplicate group, or null."""
    groups = near_duplicate_groups(docs, width, percent)
    return exclude_doc_ids(docs, groups.filter("doc_id <> component_id"))


def _with_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Add the `shingles` of each set, recomputed from its representative document."""
    return (
        lookup_join(docs.withColumnRenamed("doc_id", "set_id"), sets, "set_id")
        .withColumn("read", shingle_set("text", width))
        # If several rows share this id, use only those that match the set's digest.
        .withColumn("shingles", expr("IF(read.high = high, read.shingles, NULL)"))
        .groupBy("set_id", "copies", "n_shingles")
        .agg(any_value("shingles", True).alias("shingles"))
    )
