"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    random_words,
    substitute_words,
)
from tests.support import assert_rows, make_df
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)

SEEDS = SpacedSeeds()


def make_benchmark_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "item_id long, text string")


def brute_force_overlap(
    doc: str | None, item: str | None
) -> tuple[int, int, int] | None:
    doc_words, item_words = (
        re.findall("[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for t in (doc, item)
    )
    min_matches, windows = SEEDS.words_needed(len(item_words)), []
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            i
            for i, word in enumerate(item_words, shift)
            if doc_words[i : i + 1] == [word]
        ]
        matches = [i for i in matches if i >= 0]
        windows += [
            [i for i in matches if 0 <= i - start < SEEDS.window] for start in matches
        ]
    windows = [window for window in windows if len(window) >= min_matches]
    if not windows:
        return None
    return max(map(len, windows)), min(map(min, windows)), max(map(max, windows))


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    items = [random_words(rng, length) for length in (5, 7, 9, 13, 14, 30)] + [
        ["la"] * 15
    ]
    docs = []
    for _ in range(120):
        item = rng.choice(items)
        passage = substitute_words(rng, item, rng.randint(0, len(item) // 2))[
            rng.randint(0, 2) :
        ]
        docs.append(
            " ".join(
                random_words(rng, rng.randint(0, 9)) + passage + random_words(rng, 3)
            )
        )
    docs += [*EDGE_CASE_TEXTS, ", ".join(items[3]).upper()]
    items = [*map(" ".join, items), None, ""]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_overlap(doc, item))
    ]
    assert 20 < len(expected) < 100
    df = make_documents_df(spark, docs, "seed", "item_id")
    assert_rows(
        find_benchmark_overlaps(df.union(df), make_benchmark_df(spark, items)), expected
    )


def test_flags_and_drops_long_text_ending_in_benchmark_passage(spark):
    passage = " ".join(random_words(random.Random(1), 20, "mnop"))
    docs = make_documents_df(
        spark,
        [f"{make_long_text()} {passage}", make_long_text(), None],
        "contaminated",
        "a.b",
    )
    benchmark_df = make_benchmark_df(spark, [passage, passage])
    flags = collect_by_doc_id(
        flag_contaminated(docs, benchmark_df),
        "contaminated",
        "n_items",
        "item_id",
        "`a.b`",
    )
    assert flags == [(True, 2, 0, "clash"), *[(False, 0, None, "clash")] * 2]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_by_doc_id(
        clean_df, "doc_id"
    ) == [1, 2]


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, ["a b c d e f g"])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a b c d e f g"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("11111111",))
