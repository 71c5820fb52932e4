"""Test hierarchical token budgets and per-leaf prefix sampling over seeded epoch shuffles."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, length, lit, xxhash64

from tests.llm.corpus import make_long_text
from tests.support import assert_rows, row_multiset, make_df, force_multiple_files
from tillhouse.llm.mixing import ANY, MixtureRecipe, allocate_leaf_budgets, mix_sources

DOCUMENT_SCHEMA = "doc_id long, domain string, lang string, source string, text string"


def test_shortfall_is_reallocated_to_siblings_before_ancestors():
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "a"),
        ("books", "en", "c"),
    ]
    recipe = MixtureRecipe(
        {("web",): 3, (ANY, "en"): 2}, total_tokens=1200, max_epochs=2
    )

    def allocate(*token_counts: int) -> list[int]:
        return list(
            allocate_leaf_budgets(dict(zip(leaves, token_counts)), recipe).values()
        )

    assert allocate(999, 999, 999, 999) == [300, 300, 300, 300]
    assert allocate(50, 999, 999, 999) == [100, 500, 300, 300]
    assert allocate(50, 100, 999, 999) == [100, 200, 600, 300]
    assert allocate(50, 100, 100, 999) == [100, 200, 200, 700]
    assert allocate(50, 100, 100, 100) == [100, 200, 200, 200]


def test_budgets_sum_to_total_and_zero_weight_gets_zero_budget():
    available_tokens = {(name,): 100 for name in ("a", "b", None, "off")}
    budgets = allocate_leaf_budgets(
        available_tokens, MixtureRecipe({("off",): 0}, total_tokens=100)
    )
    assert sorted(budgets.values()) == [0, 33, 33, 34] and budgets["off",] == 0
    with pytest.raises(ValueError):
        MixtureRecipe({("a",): -1})


def test_each_leaf_selects_longest_epoch_prefix_within_budget(spark):
    rng = random.Random(2)
    leaves = [("web", "en", "hot")] * 6 + [("web", None, "x"), ("books", "en", None)]
    rows = [(n, *rng.choice(leaves), "w " * rng.randint(0, 30)) for n in range(400)]
    recipe = MixtureRecipe({("web",): 2}, total_tokens=5000, max_epochs=3, seed=11)
    docs = make_df(spark, [*rows, (400, "web", "en", "hot", None)], DOCUMENT_SCHEMA)

    sort_keys = array(
        *(xxhash64(lit(11), lit(n).cast("long"), "doc_id") for n in range(3))
    )
    sort_keys = dict(docs.select("doc_id", sort_keys).collect())
    available_tokens, expected = Counter(), []
    for row in rows:
        available_tokens[row[1:4]] += len(row[4].split())
    for leaf, budget in allocate_leaf_budgets(available_tokens, recipe).items():
        leaf_rows = [row for row in rows if row[1:4] == leaf and row[4]]
        candidates = sorted(
            (n, sort_keys[row[0]][n], row) for row in leaf_rows for n in range(3)
        )
        for epoch, _, row in candidates:
            budget -= len(row[4].split())
            if budget >= 0:
                expected.append((row[0], epoch, len(row[4].split())))

    with force_multiple_files(spark):
        name_collision_df = docs.selectExpr(
            "*", "1 AS epoch", "2 AS leaf", "3 AS path"
        ).repartition(5)
        mixed_df = mix_sources(name_collision_df, recipe)
        assert_rows(mixed_df.select("doc_id", "epoch", "n_tokens"), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert mixed_df.columns == [*docs.columns, "leaf", "path", "n_tokens", "epoch"]
    assert row_multiset(
        mix_sources(docs, replace(recipe, seed=12)), "doc_id"
    ) != row_multiset(mixed_df, "doc_id")


def test_duplicate_rows_are_sampled_together_and_long_text_is_fully_counted(spark):
    rows = [(1, "d", "l", "s", "a b c")] * 2 + [(2, "e", "l", "s", make_long_text())]
    recipe = MixtureRecipe({("d",): 10, ("e",): 160_000}, total_tokens=160_010)
    mixed_df = mix_sources(make_df(spark, rows, DOCUMENT_SCHEMA), recipe)
    assert_rows(
        mixed_df.select("doc_id", "epoch", "n_tokens"),
        [(1, 0, 3)] * 2 + [(2, 0, 160_000)],
    )


def test_handles_empty_input(spark):
    assert mix_sources(
        make_df(spark, [], DOCUMENT_SCHEMA), MixtureRecipe(), tokens=length("text")
    ).isEmpty()
