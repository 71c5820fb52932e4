"""Partition a corpus into neighbourhoods so that sets with a Jaccard match stay together.

Unrelated texts are all at distance 1 from each other, and a pivot can be close to only a few, so
the triangle inequality alone cannot separate them. Prefix filtering can: two matching sets share
a shingle that is among the rarest of each. The connected components of that relation are the
initial regions for the pivot join. This blocking step neither confirms nor loses any match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, zeroifnull

from tillhouse.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    unpack_lists,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.shingles import set_digests, shingle_sets
from tillhouse.llm.text import iter_text_chunks, to_valid_utf8
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize_counted

_PROBES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 32
# Sentinel owner for a shingle that occurs in more than one distinct set.
_MULTIPLE_OWNERS = 0


def count_shingles(sets: DataFrame) -> int:
    """Return the sum of `n_shingles`."""
    return sets.agg(zeroifnull(F.sum("n_shingles"))).first()[0]


def prune_isolated_sets(
    docs: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Drop sets with too many exclusive shingles (found in no other set) to have a match.

    A set cannot match if more than 100 - `percent` per cent of its shingles are exclusive. Sampling
    part of the hash range is enough to prove this for most sets. Shingles that are not sampled, or
    whose truncated hashes collide, count as shared, so a set with a match is never dropped.
    """
    sample_fraction = min(1.0, 1.75 * (100 - percent) / 100 + 0.02)
    num_buckets = max(
        _MIN_BUCKETS, int(sample_fraction * count_shingles(sets) / _PROBES_PER_BUCKET)
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_chunks(batches):
            yield _build_probes(texts, width, sample_fraction, num_buckets)

    exclusive_counts = (
        docs.select(to_valid_utf8())
        .mapInArrow(
            generate_probes, "bucket long, probes array<int>, owners array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(_count_exclusive_shingles, "high long, owned long")
        .groupBy("high")
        .agg(F.sum("owned").alias("owned"))
    )
    # Owners are keyed by half of their digest, so conservatively keep sets that collide on it.
    sets_per_digest = count("*").over(Window.partitionBy("high"))
    is_isolated = expr(f"100 * coalesce(owned, 0) > {100 - percent} * n_shingles") & (
        sets_per_digest == 1
    )
    flagged_sets = sets.join(exclusive_counts, "high", "left").withColumn(
        "is_loner", is_isolated
    )
    return flagged_sets.filter("NOT is_loner").select(*sets.columns)


def assign_neighbourhoods(
    sets: DataFrame, percent: int, num_partitions: int
) -> DataFrame:
    """Assign a `neighbourhood` to each `set_id` that may have a match, based on its `shingles`.

    Shingles are ordered by the number of sets containing them, then by `anchor`, the minimum id of
    those sets. The first shingle shared by two matching sets has at least `percent` per cent of
    each set at or after it, so both get an edge to its anchor. A set has few anchors however
    frequent its shingles are, and no candidate pairs are generated.
    """
    set_shingles = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    shared_shingles = (
        set_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("set_id").alias("anchor"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("anchor")
    )
    edges, num_edges = materialize_counted(
        lookup_join(set_shingles, shared_shingles, "shingle")
        .groupBy("set_id", "holders", "anchor")
        .count()
        .join(sets.select("set_id", "n_shingles"), "set_id")
        .withColumn("at_or_after", F.sum("count").over(frequency_window))
        .filter(f"100 * at_or_after >= {percent} * n_shingles")
        .select("set_id", "anchor")
        .distinct()
        .coalesce(num_partitions)
    )
    roots = connected_components(edges, num_edges).withColumnRenamed("node", "set_id")
    return (
        edges.select("set_id")
        .distinct()
        .join(roots, "set_id", "left")
        .selectExpr("set_id", "coalesce(root, set_id) AS neighbourhood")
        .coalesce(num_partitions)
    )


def _build_probes(
    texts: pa.Array, width: int, sample_fraction: float, num_buckets: int
) -> pa.RecordBatch:
    """Sample and deduplicate a chunk's shingles, and pack them into one row per bucket."""
    shingles, offsets = shingle_sets(texts, width)
    sample_indices = np.flatnonzero(
        shingles >> np.uint64(32) < int(sample_fraction * 2**32)
    )
    digests = np.append(set_digests(shingles, offsets), _MULTIPLE_OWNERS)
    shingles = shingles[sample_indices]
    set_indices = offsets_to_segment_ids(offsets)[sample_indices]
    unique_indices, has_single_owner = _find_single_owner_keys(
        shingles, digests[set_indices]
    )
    shingles = shingles[unique_indices]
    set_indices = np.where(has_single_owner, set_indices[unique_indices], len(texts))

    bucket = (shingles >> np.uint64(32)).view(np.int64) % num_buckets
    # A secondary sort by set index makes the `owners` column highly compressible.
    order = np.argsort(bucket * len(digests) + set_indices)
    runs = run_offsets(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[runs[:-1]]],
            "probes": list_array(runs, shingles[order].astype(np.int32)),
            "owners": list_array(runs, digests[set_indices[order]]),
        }
    )


def _count_exclusive_shingles(bucket: pa.Table) -> pa.Table:
    probes, owners = (unpack_lists(bucket[name])[0] for name in ("probes", "owners"))
    unique_indices, has_single_owner = _find_single_owner_keys(probes, owners)
    digests, counts = np.unique(
        owners[unique_indices[has_single_owner]], return_counts=True
    )
    return pa.table({"high": digests, "owned": counts}).filter(
        digests != _MULTIPLE_OWNERS
    )


def _find_single_owner_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and whether all its occurrences have the same owner."""
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    owners = owners[order]
    return order[starts], np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
