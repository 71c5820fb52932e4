"""Tests for generic operators on small edge-case inputs, using plain Python as the reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc, zeroifnull

from tests.support import assert_rows, make_df, settings
from tillhouse.operators.clustering import fit_centroids, nearest_centroid
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.dedup import keep_first, keep_last
from tillhouse.operators.joins import join_null_safe, lookup_join
from tillhouse.operators.merge import (
    MAX_TASKS,
    compare_contents,
    merge_rows,
    assign_surrogate_keys,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.regression import fit_least_squares
from tillhouse.operators.running import (
    with_preceding_values,
    rank_within,
    with_preceding_sums,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even on small inputs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_keep_last_ranks_nulls_lowest_and_strings_by_code_point(spark):
    rows = [("a", None, 9), ("a", "x", 1), ("a", "x", 2), ("a", "x", 2)]
    rows += [(None, "\uff5e", 1), (None, "\U0001f4e6", None)]
    df = make_df(spark, rows, "key string, rank string, rest int")
    assert_rows(
        keep_last(df, ["key"], ["rank"], count_as="n"),
        [("a", "x", 2, 4), (None, "\U0001f4e6", None, 2)],
    )
    assert_rows(
        keep_first(df, ["key"], ["rank"]), [("a", None, 9), (None, "\uff5e", 1)]
    )


def test_null_keys_match_in_null_safe_join_but_not_lookup_join(spark):
    df = make_df(spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int")
    lookup_df = make_df(spark, [("a", "A"), (None, "none")], "key string, label string")
    assert_rows(lookup_join(df, lookup_df, "key"), [("a", 1, "A")] * 2)
    assert_rows(lookup_join(df, lookup_df, "key", "left_anti"), [("b", 2), (None, 3)])
    assert_rows(
        join_null_safe(df, lookup_df, ["key"], "left"),
        [("a", 1, "A"), ("a", 1, "A"), ("b", 2, None), (None, 3, "none")],
    )


def test_merge_changes_only_updatable_columns(spark):
    target_df = make_df(
        spark,
        [(1, "a", "old", None), (2, "b", None, "x"), (3, "gone", "old", "x")],
        "sk long, key string, city string, person string",
    )
    source_df = make_df(
        spark,
        [("a", None, "y"), ("b", None, "y"), ("c", "new", "y")],
        "key string, city string, person string",
    )
    assert_rows(
        merge_rows(target_df, source_df, ["key"], ["city"]),
        [
            (1, "a", None, None, "updated"),
            (2, "b", None, "x", "unchanged"),
            (None, "c", "new", "y", "inserted"),
        ],
    )


def test_new_rows_get_unique_surrogate_keys_above_last_used(spark):
    df = spark.range(1, 1001, numPartitions=7).selectExpr(
        "id", "IF(id <= 40, id, NULL) AS sk"
    )
    keys = dict(assign_surrogate_keys(df, "sk", last_used=50).collect())
    assert len(set(keys.values())) == 1000
    assert all(
        key == row_id if row_id <= 40 else key > 50 for row_id, key in keys.items()
    )


def test_surrogate_key_range_is_bounded_for_small_batches_with_many_partitions(spark):
    df = spark.range(200, numPartitions=100).selectExpr("bigint(NULL) AS sk")
    assert (
        max(assign_surrogate_keys(df, "sk", last_used=0).collect()).sk <= 2 * MAX_TASKS
    )


def test_contents_are_compared_as_multisets(spark):
    left_df = make_df(spark, [("a",), ("a",), ("a",), (None,), ("b",)], "text string")
    right_df = make_df(spark, [("a",), (None,), ("c",)], "text string")
    assert_rows(compare_contents(left_df, right_df), [(5, 3, 4)])


@pytest.fixture
def series():
    """Return `(group, position, value)` rows with a hot key, a null key and long runs of nulls."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        (rng.choice(groups), n, rng.choice([None] * 30 + [-2, 1, 5]))
        for n in range(400)
    ]


def test_running_sums_carry_across_partitions(spark, many_partitions, series):
    df = make_df(spark, series, "g string, position int, value int")
    running_sums, expected = Counter(), []
    for group, position, value in reversed(series):
        expected.append((group, position, running_sums[group]))
        running_sums[group] += value or 0
    result = with_preceding_sums(df, ["g"], [desc("position")], ["value"])
    assert_rows(
        result.select("g", "position", "value_before", zeroifnull("value_overall")),
        [(*row, running_sums[row[0]]) for row in expected],
    )


def test_last_non_null_value_carries_across_partitions(spark, many_partitions, series):
    df = make_df(spark, series, "g string, position int, value int")
    last_values, expected = {}, []
    for group, position, value in series:
        expected.append((position, last_values.get(group)))
        if value is not None:
            last_values[group] = value
    result = with_preceding_values(df, ["g"], ["position"], ["value"])
    assert_rows(result.select("position", "value_before"), expected)


def test_tied_rows_get_the_same_rank(spark, many_partitions, series):
    scored = [(group, position, position % 37) for group, position, _ in series]
    df = make_df(spark, scored, "g string, position int, score int")
    expected = [
        (position, 1 + sum(g == group and s > score for g, _, s in scored))
        for group, position, score in scored
    ]
    assert_rows(
        rank_within(df, ["g"], "score", "rank").select("position", "rank"), expected
    )


@pytest.mark.parametrize("block_items", [3, 256])
def test_frequent_pairs_match_brute_force_counts(spark, block_items):
    rng = random.Random(5)
    baskets = [rng.sample(range(60), rng.choice([1, 2, 2, 3, 6])) for _ in range(80)]
    baskets += [range(55), range(30, 70), range(30, 70), range(100, 140)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        find_frequent_pairs(make_df(spark, rows, "basket int, item int"), block_items),
        [(*pair, count) for pair, count in counts.items() if count >= 2],
    )


def test_frequent_pairs_avoid_full_self_join_of_large_basket(spark):
    # Enumerating every pair in this basket would produce 45 billion rows.
    large_basket = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_basket = make_df(spark, [(1, 5), (1, 9), (1, -1)], "basket long, item long")
    assert_rows(find_frequent_pairs(large_basket.union(small_basket)), [(5, 9, 2)])


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(9)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1999, spoke) for spoke in range(1000, 1200)]
    edges += [
        (rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(120)
    ]
    edges += [(5000, 5000), (6000, 6001), (6001, 6000)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    assert_rows(
        find_connected_components(make_df(spark, edges, "a int, b int")),
        [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ],
    )


def test_least_squares_with_constant_collinear_and_badly_scaled_features(spark):
    rng = np.random.default_rng(2)
    a, b, noise = rng.normal(size=(3, 200))
    data = np.column_stack(
        [a, 3 * a + 1, np.full(200, 0.1), 1e12 * b, 2 * a - b + noise]
    )
    df = make_df(
        spark, data.tolist(), "a double, twin double, flat double, big double, y double"
    )
    fitted = df.select(
        fit_least_squares(df, ["a", "twin", "flat", "big"], "y")
    ).collect()
    design_matrix = np.column_stack([np.ones(200), a, b])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, data[:, -1])[0]
    assert [row[0] for row in fitted] == pytest.approx(expected)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_clusters_are_never_empty_even_when_one_point_dominates(spark, distinct):
    rows = [([0.1, 0.7],)] * 3000 + [([0.1 * n, 0.7],) for n in range(2, distinct + 1)]
    points = make_df(spark, rows, "point array<double>")
    assigned = (
        points.select("point", nearest_centroid(fit_centroids(points, 5)))
        .distinct()
        .collect()
    )
    assert len(assigned) == distinct
    assert {row[1] for row in assigned} == set(range(min(distinct, 5)))
