"""Word shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_value_counts,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from tillhouse.llm.text import find_words, struct_array, make_text_udf


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words produces a single shingle
    containing all of them, and a text with no words produces none.
    """
    words = find_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text to fill short shingles and keep them from crossing into the next text.
    padded = np.zeros(words.offsets[-1] + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(words.offsets[-1]) + width * offsets_to_segment_ids(words.offsets)
    ] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= GOLDEN_RATIO_64

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = rolling_hashes[
        concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), sizes)
    ]
    shingles, _, offsets = segment_value_counts(shingles, lengths_to_offsets(sizes))
    return shingles, offsets


def set_digests(shingles: np.ndarray, offsets: np.ndarray, salt: int = 0) -> np.ndarray:
    """Compute a 64-bit digest of each set. Different salts give independent digests."""
    return segment_sums(mix64(shingles + np.uint64(salt)), offsets).view(np.int64)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct column with the text's `shingles` and the `high` 64 bits of their digest."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return struct_array(
            shingles=list_array(offsets, shingles.view(np.int64)),
            high=set_digests(shingles, offsets),
        )

    return make_text_udf(compute_shingles, "struct<shingles: array<long>, high: long>")(
        text
    )


def set_fingerprint(text: Column | str, width: int) -> Column:
    """Return a struct column with the shingle set's size and 128-bit digest (`high`, `low`)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return struct_array(
            n_shingles=np.diff(offsets),
            high=set_digests(shingles, offsets),
            low=set_digests(shingles, offsets, salt=1),
        )

    return make_text_udf(
        compute_fingerprints, "struct<n_shingles: long, high: long, low: long>"
    )(text)
