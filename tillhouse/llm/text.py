"""Whole texts as numpy arrays inside tasks: their bytes, words and word hashes.

Texts are handled a bounded number of bytes at a time and are never cut short, so a task's memory
follows the longest single text, not the size of its partition. A null text reads as empty, and
bytes that are not UTF-8 read as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    iter_bounded_slices,
)

CHUNK_BYTES = 1 << 20
# This byte never occurs in UTF-8, so it can stand between texts.
SEPARATOR = 0xFF

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts: text `i` has those from `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, made from its bytes eight at a time."""
        eights = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        pieces = eights[self.starts[word] + skipped]
        pieces &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        pieces += skipped.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long] += segment_sums(mix64(pieces), lengths_to_offsets(further))
        return mix64(hashes + lengths.view(np.uint64))

    def strings(self) -> pa.Array:
        """The words as an Arrow array."""
        borders = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [
            None,
            pa.py_buffer(borders.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        with_gaps = pa.Array.from_buffers(pa.string(), len(borders) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def to_valid_utf8(text: Column | str = "text") -> Column:
    """The column `text` as tasks expect it, in well-formed UTF-8."""
    return make_valid_utf8(text).alias("text")


def iter_text_slices(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Consecutive rows that hold about `limit` bytes, each time with their texts."""
    texts = texts.fill_null("") if texts.null_count else texts
    for rows in iter_bounded_slices(pc.binary_length(texts).to_numpy() + 1, limit):
        yield rows, texts[rows]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Like `text_slices`, over batches that have a column `text`."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], limit):
            yield batch[rows], texts


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that applies `compute` to a chunk of texts at a time."""

    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for _, chunk in iter_text_slices(texts, limit)]
        )

    function = arrow_udf(in_chunks, result_type)
    return lambda text: function(to_valid_utf8(text))


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct per row, from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, back to back, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def separated_bytes(
    texts: pa.Array, separators: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Like `text_bytes`, with separator bytes added to the end of every text."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, np.repeat(offsets[1:], separators), SEPARATOR)
    return data, offsets + separators * np.arange(len(offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_code_point_positions(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Turn byte positions into code point positions."""
    return positions - np.searchsorted(np.flatnonzero(data >> 6 == 2), positions)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are not ASCII white space."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters or digits, or part of a character beyond ASCII."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def find_words(
    texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = not_blank
) -> Words:
    """The longest runs of word bytes in each text."""
    data, offsets = text_bytes(texts)
    inside = in_word(data)
    continued = np.zeros(len(data) + 1, bool)
    continued[1:-1] = inside[1:] & inside[:-1]
    continued[offsets] = False
    starts = np.flatnonzero(inside & ~continued[:-1])
    ends = np.flatnonzero(inside & ~continued[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(np.diff(find_words(texts).offsets)), "long"
    )(text)
