"""Compare vectorized text operations with plain Python implementations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    words_of,
)
from tillhouse.llm import arrays
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.text import find_words, word_count

TEXTS = st.lists(st.text("aAbé📦\x00\x1f \n\t", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_match_reference_and_hash_without_collisions(texts):
    words = find_words(pc.ascii_lower(pa.array(["skipped", *texts])[1:]))
    strings = words.strings().to_pylist()
    assert [strings[start:end] for start, end in pairwise(words.offsets)] == [
        *map(words_of, texts)
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashing_preserves_shingle_overlap(texts):
    shingles, offsets = shingle_sets(pa.array(texts), 3)
    hashed = [set(shingles[start:end].tolist()) for start, end in pairwise(offsets)]
    unhashed = [
        {tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))}
        - {()}
        for words in map(words_of, texts)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_early_flush_preserves_counts(monkeypatch):
    monkeypatch.setattr(arrays, "_COUNTS_HELD", 10)
    partial_counts = (
        (np.arange(size), np.ones(size, np.int64)) for size in (4, 4, 4, 30, 2)
    )
    counts = pa.Table.from_batches(arrays.combine_counts(partial_counts))
    assert np.bincount(counts["key"], counts["n"]).tolist() == [5, 5, 4, 4] + [1] * 26


def test_word_count_handles_long_texts_nulls_and_invalid_utf8(spark):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    # The invalid UTF-8 bytes are synthetic test data.
    docs = make_documents_df(spark, texts).union(
        spark.sql("SELECT 99, string(X'61FF20C3')")
    )
    counts = collect_by_doc_id(docs.withColumn("words", word_count("text")), "words")
    assert counts == [*(len(words_of(text)) for text in texts), 2]
