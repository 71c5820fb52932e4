"""Test the Jaccard join's links and connected components against an all-pairs comparison."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    random_words,
    substitute_words,
    words_of,
)
from tests.support import assert_rows, assert_results_equal, make_df
from tillhouse.llm import components, frames, metric_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.metric_join import Partitioning
from tillhouse.llm.queries import NEAR_DUPLICATES_SQL, document_near_duplicates


def brute_force_groups(
    texts: list, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots, prev_roots = list(range(len(shingle_sets))), None
    while roots != prev_roots:
        prev_roots, roots = roots, [
            min(roots[j] for j in (i, *neighbours))
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


def record_calls(monkeypatch, name: str) -> list:
    results, original = [], getattr(metric_join, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(metric_join, name, spy)
    return results


def test_groups_match_brute_force_on_duplicates_chains_overlaps_and_edge_cases(spark):
    rng = random.Random(5)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    chain_words = random_words(rng, 200)
    docs = [substitute_words(rng, base, rng.randint(0, 4)) for _ in range(40)]
    docs += [passage + random_words(rng, rng.randint(0, 20)) for _ in range(30)]
    docs += [chain_words[start : start + 64] for start in range(0, 130, 5)]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    docs += [list("abcdefgh"), list("abcdefghi"), list("mnopqrs"), list("mnopqrst")]
    long_text = make_long_text()
    texts = [
        *map(" ".join, docs),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "é",
        long_text,
        f"{long_text} more",
    ]
    rng.shuffle(texts)
    df = make_documents_df(spark, texts, "component_id", "set_id", "high")
    assert_rows(near_duplicate_groups(df.union(df)), brute_force_groups(texts))


def test_recursion_tiling_and_shuffle_joins_preserve_results(spark, monkeypatch):
    rng = random.Random(6)
    words = random_words(rng, 400)
    spans = [(rng.randrange(360), rng.randint(20, 40)) for _ in range(300)]
    texts = [" ".join(words[start : start + length]) for start, length in spans]
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(components, "_EDGES_HELD", 400)
    split_results = record_calls(monkeypatch, "_split")
    partitioning = Partitioning(pivots=5, region_sets=40, block_shingles=20_000)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), 2, 85, partitioning
    )
    assert_rows(groups_df, brute_force_groups(texts, 2, 85))
    assert len(split_results) > 1


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    base_text = " ".join(random_words(random.Random(7), 100))
    tile_results = record_calls(monkeypatch, "_tiles")
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [f"{base_text} {n}" for n in range(3000)])
    )
    assert_rows(groups_df.groupBy("component_id", "n_links").count(), [(0, 2999, 3000)])
    assert tile_results[0].isEmpty()


def test_keeps_one_document_per_group_using_largest_shingle_set_per_id(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "other"),
        (2, "A b c d e f"),
        (3, "other"),
        (None, "other"),
    ]
    docs = make_df(spark, rows, "doc_id long, text string").select("text", "doc_id")
    assert collect_by_doc_id(drop_near_duplicates(docs).fillna(0), "doc_id") == [
        0,
        1,
        3,
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        near_duplicate_groups(make_documents_df(spark, []), percent=0)


def test_sample_corpus_matches_sql_reference(spark, data_folder):
    folder = data_folder / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_results_equal(document_near_duplicates(spark, str(folder)), expected)
