"""Count tokens under a unigram vocabulary using Viterbi segmentation memoized in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a chunk of texts into a trie and computes each node's forward score
once, regardless of how many pre-tokens share it. A text's token count is the sum of the counts at
the terminal nodes of its pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import segment_sums, iter_bounded_slices
from tillhouse.llm.frames import broadcast_model, with_struct_fields
from tillhouse.llm.text import find_words, struct_array, make_text_udf

WORD_START = "▁"

_CHUNK_BYTES = 8 << 20
# Start a new trie after this many bytes. Pre-tokens are sorted, so little prefix sharing is lost.
_TRIE_BYTES = 1 << 17
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Subword pieces and their log probabilities.

    An out-of-vocabulary character scores lower than any piece. It counts as one token per UTF-8
    byte with `byte_fallback`, and as a single token otherwise.
    """

    def __init__(self, pieces: Mapping[str, float], byte_fallback: bool = True):
        self.pieces = dict(pieces)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index every suffix of each piece so the backward search can stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in pieces
            for start in range(1, len(piece))
        }
        self.endings = suffixes | self.pieces

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model. Only the calling process needs access to the file.

        Unigram model scores are log probabilities. BPE model scores are integers that rank the
        pieces, and are converted to log probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the length of the most likely segmentation of `text`.

    Pre-tokens are words split on ASCII whitespace and prefixed with `WORD_START`. Ties between
    segmentations are broken in favor of the shorter final piece. Null, empty and blank texts have
    a count of 0. All rows are preserved, and existing columns with these names are replaced.
    """
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    count_udf = make_text_udf(
        lambda texts: _count_chunk_tokens(texts, broadcast_vocabulary.value),
        "struct<n_pre_tokens: long, n_tokens: long>",
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, count_udf("text"), ["n_pre_tokens", "n_tokens"])


class PrefixTrie:
    """A trie that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._children: dict[tuple[int, str], int] = {}
        self.scores = array("d", [0.0])
        self.counts = array("q", [0])

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring any new nodes, and return its terminal node."""
        path = [0]
        for character in pre_token:
            node = self._children.setdefault((path[-1], character), len(self.scores))
            if node == len(self.scores):
                self._score_next(pre_token, path)
            path.append(node)
        return path[-1]

    def _score_next(self, pre_token: str, path: list[int]) -> None:
        """Score the node extending `path`, trying each ancestor where a final piece can start."""
        vocabulary = self._vocabulary
        scores = self.scores
        end = len(path)
        best_score = scores[path[-1]] + vocabulary.unknown_score
        predecessor = None
        for start in range(end - 1, -1, -1):
            score = vocabulary.endings.get(pre_token[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score > best_score:
                best_score, predecessor = score, path[start]
        scores.append(best_score)
        if predecessor is None:
            fallback_tokens = (
                len(pre_token[end - 1].encode()) if vocabulary.byte_fallback else 1
            )
            self.counts.append(self.counts[path[-1]] + fallback_tokens)
        else:
            self.counts.append(self.counts[predecessor] + 1)


def _count_chunk_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    words = find_words(texts)
    encoded = words.strings().dictionary_encode()
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    distinct_words = encoded.dictionary.take(sort_order)
    counts = np.zeros(len(distinct_words), np.int64)
    for chunk in iter_bounded_slices(
        pc.binary_length(distinct_words).to_numpy(), _TRIE_BYTES
    ):
        trie = PrefixTrie(vocabulary)
        terminals = [
            trie.insert(WORD_START + word) for word in distinct_words[chunk].to_pylist()
        ]
        counts[sort_order[chunk]] = np.array(trie.counts)[terminals]
    return struct_array(
        n_pre_tokens=np.diff(words.offsets),
        n_tokens=segment_sums(counts[encoded.indices.to_numpy()], words.offsets),
    )
