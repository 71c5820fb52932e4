"""Compare token counts with a brute-force search over all segmentations."""

from __future__ import annotations

import math
import os
import random

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    words_of,
)
from tillhouse.llm.queries import VOCABULARY_FILE, document_token_counts, read_table
from tillhouse.llm.token_counts import WORD_START, PrefixTrie, Vocabulary, count_tokens


def segmentations(text: str, vocabulary: Vocabulary) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of the text."""
    if not text:
        return [(0.0, 0)]
    pieces = vocabulary.pieces.items()
    candidates = [
        (len(piece), score, 1) for piece, score in pieces if text.startswith(piece)
    ]
    if text[0] not in vocabulary.pieces:
        candidates.append((1, vocabulary.unknown_score, len(text[0].encode())))
    return [
        (score + suffix_score, count + suffix_count)
        for length, score, count in candidates
        for suffix_score, suffix_count in segmentations(text[length:], vocabulary)
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    pieces = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(25)]
    pieces += [WORD_START + piece for piece in pieces[:8]]
    vocabulary = Vocabulary({piece: -rng.uniform(1, 9) for piece in pieces})
    texts = [" ".join(random_words(rng, 12, "aabbé📦")) for _ in range(30)]
    expected = [
        (
            12,
            sum(
                max(segmentations(WORD_START + word, vocabulary))[1]
                for word in words_of(text)
            ),
        )
        for text in texts
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts * 2, "n_tokens"), vocabulary
    )
    assert collect_by_doc_id(counts_df, "n_pre_tokens", "n_tokens") == expected * 2


def test_shared_prefix_is_scored_once_and_ties_prefer_shorter_last_piece():
    trie = PrefixTrie(Vocabulary({"a": -1.0, "b": -1.0, "ab": -2.0, "bb": -1.5}))
    terminals = [trie.insert(word) for word in ("abb", "ab", "aba", "abb")]
    assert [trie.counts[node] for node in terminals] == [2, 2, 3, 2]
    assert len(trie.scores) == 5


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    vocabulary = Vocabulary(
        {WORD_START: -1.0, "xx": -1.0, "x": -1.5}, byte_fallback=False
    )
    texts = [*EDGE_CASE_TEXTS, "xxx " * 3_000_000, "x" * 200_001]
    counts = collect_by_doc_id(
        count_tokens(make_documents_df(spark, texts), vocabulary), "n_tokens"
    )
    assert counts == [0, 0, 0, 8, 4, 7, 2501, 9_000_000, 100_002]
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_ranked_vocabulary_counts_approximate_sentencepiece(spark, sample_folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    scores = Vocabulary.from_sentencepiece(path).pieces.values()
    assert sum(map(math.exp, scores)) == pytest.approx(1)
    texts = collect_by_doc_id(read_table(spark, sample_folder, "documents"), "text")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    expected_total = sum(
        len(tokenizer.encode(" ".join(text.split()))) for text in texts
    )
    counts = collect_by_doc_id(document_token_counts(spark, sample_folder), "n_tokens")
    assert sum(counts) == pytest.approx(expected_total, rel=0.05)
