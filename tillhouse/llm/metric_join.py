"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Pivots are sampled from each region's members. A member's home cell is that of its nearest pivot,
or the outer cell if no pivot is within `MAX_PIVOT_DISTANCE`. It is also replicated to every cell
where the triangle inequality cannot rule out a match. Each set therefore has one home cell, which
contains all its matches. Oversized cells are split recursively while splitting still shrinks them.

The final regions are compared in tiles of bounded size. Sets within half the distance threshold of
their pivot form its core: they all match each other, so their pairwise comparisons are skipped.
The remaining sets form the rim. Within a cell, each set is stored as its `delta`, the symmetric
difference from the pivot, which preserves all distances and is small for near duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
    unpack_lists,
)
from tillhouse.llm.components import min_component_ids
from tillhouse.llm.frames import broadcast_if_small
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize

MAX_PIVOT_DISTANCE = 0.6

# Tolerance that widens replication windows and narrows cores by more than any rounding error.
_EPSILON = 1e-9
# A cell that retains more than this fraction of its parent's members is not split again.
_SHRINK_FACTOR = 0.8
# Fixed cost per set, in shingles, which bounds the number of sets in a block.
_SET_OVERHEAD = 1024
_COLUMN_BATCH_SIZE = 2048
# Bit flags for a member's `kind`. A tile requires each flag to be set on at least one side.
_HOME, _RIM = 1, 2


@dataclass(frozen=True)
class Partitioning:
    """Partitioning settings for the join. They affect performance, not results.

    A region is split using at most `pivots` pivots while it has more than `region_sets` home
    members. Each side of a tile holds about `block_shingles` shingles.
    """

    pivots: int = 8
    region_sets: int = 256
    block_shingles: int = 1 << 20


def metric_similarity_join(
    sets: DataFrame, percent: int, partitioning: Partitioning, num_partitions: int
) -> DataFrame:
    """Self-join the sets in each neighbourhood on a Jaccard similarity of at least `percent`.

    `sets` must have `neighbourhood`, `set_id`, `copies`, `n_shingles` and `shingles`. The returned
    edges from `set_id` to `partner` preserve the similarity graph's connected components without
    listing all pairs. A set's `links` sum to the total `copies` of the other sets it matches. Each
    recursion level is coalesced to `num_partitions` partitions and materialized.
    """
    members = sets.selectExpr(
        "string(neighbourhood) AS region",
        "true AS home",
        "set_id",
        "copies",
        "n_shingles",
        "shingles AS delta",
    )
    regions_to_split = members.groupBy("region").count().toDF("region", "homes")
    regions_to_split = regions_to_split.withColumn("members", col("homes"))
    members_by_level, leaf_stats_by_level = [], []
    while not (members_by_level and regions_to_split.isEmpty()):
        members = lookup_join(
            members,
            broadcast_if_small(regions_to_split.coalesce(num_partitions)),
            "region",
        )
        pivots = _sample_pivots(members, partitioning.pivots, num_partitions)
        members = materialize(_split(members, pivots, percent).coalesce(num_partitions))
        region_stats = materialize(
            _compute_region_stats(members, partitioning).coalesce(num_partitions)
        )
        members_by_level.append(members)
        leaf_stats_by_level.append(region_stats.filter("NOT crowded"))
        regions_to_split = region_stats.filter("crowded").select(
            "region", "homes", "members"
        )

    leaf_regions = broadcast_if_small(
        union_all(leaf_stats_by_level).select(
            "region", "blocks", "core_copies", "core_id"
        )
    )
    members = lookup_join(union_all(members_by_level), leaf_regions, "region")
    core_edges = members.filter("NOT rim").selectExpr(
        "set_id", "core_id AS partner", "IF(home, core_copies - copies, 0) AS links"
    )
    # Tile count is quadratic in a region's block count, so input size understates the work.
    block_count_expr = (
        "aggregate(blocks, 0L, (total, count) -> total + greatest(count - 1, 0))"
    )
    num_tile_partitions = leaf_regions.selectExpr(
        f"zeroifnull(int(sum(pow({block_count_expr}, 2))))"
    ).first()[0]
    return core_edges.unionByName(
        _tiles(members)
        .groupBy("region", "tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, percent),
            "set_id long, partner long, links long",
        )
        .coalesce(max(num_partitions, num_tile_partitions))
    )


def _sample_pivots(members: DataFrame, most: int, num_partitions: int) -> DataFrame:
    """Sample up to `most` pivots from each region's home members, deterministically by hash."""
    num_buckets = least(lit(most), ceil(sqrt("homes") / 2))
    sample_hash = xxhash64("region", "set_id")
    sampled = (
        members.filter("home")
        .groupBy("region", pmod(sample_hash, num_buckets))
        .agg(F.min(struct(sample_hash, "set_id"))["set_id"].alias("set_id"))
    )
    pivot = struct("set_id", "n_shingles", "delta")
    return (
        members.filter("home")
        .join(
            broadcast_if_small(sampled.select("set_id").coalesce(num_partitions)),
            "set_id",
            "left_semi",
        )
        .groupBy("region")
        .agg(sort_array(collect_list(pivot)).alias("pivots"))
    )


def _jaccard_distance(pivot: Column) -> Column:
    intersection_size = size(array_intersect("delta", pivot["delta"]))
    sym_diff_size = size("delta") + size(pivot["delta"]) - 2 * intersection_size
    return 2 * sym_diff_size / (col("n_shingles") + pivot["n_shingles"] + sym_diff_size)


def _split(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Assign each member to its own cell and replicate it to cells that may contain a match.

    Any match lies within `radius`. If the match's home is a pivot cell, the member's distance to
    that pivot is at most `nearest + 2 * radius` and at most `MAX_PIVOT_DISTANCE + radius`. If it is
    the outer cell, no pivot is closer to the member than `MAX_PIVOT_DISTANCE - radius`.
    """
    radius = (100 - percent) / 100
    outer_cell = size("pivots")
    own_cell = when(
        col("nearest") <= MAX_PIVOT_DISTANCE,
        array_position("distances", col("nearest")) - 1,
    ).otherwise(outer_cell)
    max_distance = (
        least(col("nearest") + 2 * radius, lit(MAX_PIVOT_DISTANCE + radius)) + _EPSILON
    )

    def is_candidate_cell(cell: Column) -> Column:
        return when(
            cell == outer_cell, col("nearest") > MAX_PIVOT_DISTANCE - radius - _EPSILON
        ).otherwise(get("distances", cell) <= max_distance)

    pivot = get("pivots", "cell")["delta"]
    rebased_delta = concat(array_except("delta", pivot), array_except(pivot, "delta"))
    return (
        lookup_join(members, pivots, "region")
        .withColumn("distances", transform("pivots", _jaccard_distance))
        .withColumn("nearest", array_min("distances"))
        .withColumn(
            "cell", explode(F.filter(sequence(lit(0), outer_cell), is_candidate_cell))
        )
        .select(
            concat_ws(".", "region", "cell").alias("region"),
            col("members").alias("parent_members"),
            (col("home") & (col("cell") == own_cell)).alias("home"),
            coalesce(get("distances", "cell") > radius / 2 - _EPSILON, lit(True)).alias(
                "rim"
            ),
            "set_id",
            "copies",
            "n_shingles",
            coalesce(rebased_delta, "delta").alias("delta"),
        )
        .withColumns(
            {
                "kind": expr(f"IF(home, {_HOME}, 0) + IF(rim, {_RIM}, 0)"),
                "load": size("delta") + _SET_OVERHEAD,
            }
        )
    )


def _compute_region_stats(members: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Compute sizes, core statistics and block counts by kind for regions with home members."""
    loads = [expr(f"sum(IF(kind = {kind}, load, 0))") for kind in range(4)]
    block_counts = [
        ceil(load / partitioning.block_shingles).cast("int") for load in loads
    ]
    return (
        members.groupBy("region", "parent_members")
        .agg(
            count_if("home").alias("homes"),
            count("*").alias("members"),
            count_if("rim").alias("rims"),
            expr("sum(IF(rim, 0, copies)) AS core_copies"),
            expr("min(IF(rim, NULL, set_id)) AS core_id"),
            array(*block_counts).alias("blocks"),
        )
        .filter("homes > 0")
        .selectExpr(
            "*",
            f"least(homes, rims) > {partitioning.region_sets}"
            f" AND members <= {_SHRINK_FACTOR} * parent_members AS crowded",
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (pair of blocks) in which its block must be compared."""
    required_flags = _HOME | _RIM
    return (
        members.selectExpr(
            "*",
            "4 * pmod(xxhash64(set_id), blocks[kind]) + kind AS block",
            "posexplode(blocks) AS (other_kind, others)",
        )
        .filter(f"others > 0 AND kind | other_kind = {required_flags}")
        .selectExpr("*", "explode(sequence(other_kind, 4 * others - 1, 4)) AS other")
        .selectExpr(
            "region",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "block <= other AS on_left",
            "block >= other AS on_right",
            "home",
            "set_id",
            "copies",
            "n_shingles",
            "delta",
        )
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    ids, copies, set_sizes, is_home = (
        tile[name].to_numpy() for name in ("set_id", "copies", "n_shingles", "home")
    )
    left, right = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("on_left", "on_right")
    )
    shingles, offsets = unpack_lists(tile["delta"])
    delta_sizes = np.diff(offsets)
    sym_diff_sizes = (
        delta_sizes[left, None]
        + delta_sizes[right]
        - 2 * _intersection_sizes(shingles, offsets, left, right)
    )
    union_sizes = (set_sizes[left, None] + set_sizes[right] + sym_diff_sizes) // 2
    is_match = (100 * (union_sizes - sym_diff_sizes) >= percent * union_sizes) & (
        left[:, None] != right
    )

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_match @ copies[right],
        copies[left] @ is_match,
    )
    rows, columns = np.nonzero(is_match)
    component_ids = min_component_ids(ids, left[rows], right[columns])
    return pa.table(
        {"set_id": ids, "partner": component_ids, "links": link_counts * is_home}
    ).filter(link_counts > 0)


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets. Not valid for self-pairs.

    This is a product of incidence matrices, where shingles that occur in exactly the same sets are
    merged into one weighted column.
    """
    order = np.argsort(shingles)
    set_indices = offsets_to_segment_ids(offsets)[order]
    runs = run_offsets(shingles[order])
    shared_runs = np.flatnonzero(np.diff(runs) > 1)
    membership_hashes = segment_sums(mix64((set_indices + 1).view(np.uint64)), runs)[
        shared_runs
    ]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(first_indices), _COLUMN_BATCH_SIZE):
        batch = slice(start, start + _COLUMN_BATCH_SIZE)
        columns = shared_runs[first_indices[batch]]
        counts = runs[columns + 1] - runs[columns]
        incidence = np.zeros((len(offsets) - 1, len(columns)))
        rows = set_indices[concat_ranges(runs[columns], counts)]
        incidence[rows, np.arange(len(columns)).repeat(counts)] = 1
        overlaps += (incidence[left] * weights[batch]) @ incidence[right].T
    return overlaps.astype(np.int64)
