"""Benchmark decontamination using spaced seeds.

A seed is the hash of a few neighbouring words, some of which are ignored by a fixed mask. The masks
are chosen so that at least one seed still matches when a few words of a passage are substituted.
Benchmark seeds are joined with corpus seeds, and the words around each hit are compared.

A Bloom filter of bounded size removes nearly all unmatched seeds before the join, so the corpus is
scanned once and no text is shuffled. The benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, struct

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_segment_ids,
    top_bits,
)
from tillhouse.llm.frames import columns_except, exclude_doc_ids
from tillhouse.llm.text import (
    alphanumeric,
    find_words,
    text_bytes,
    iter_text_chunks,
    to_valid_utf8,
)
from tillhouse.session import materialize

_SEED_SCHEMA = "id long, seed long, start long, needed int, around binary"
_OVERLAP_SCHEMA = (
    "doc_id long, item_id long, equal_words long, first_word long, last_word long"
)
# The Bloom filter has between 2 ** 16 and 2 ** 22 blocks of 64 bits, so it takes at most 32 MB.
_FILTER_BITS = (16, 22)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding overlaps of `window` aligned words with up to `substitutions` changed.

    In a mask, 1 marks a hashed word and 0 an ignored word. Masks that could miss an overlap raise
    a ValueError.
    """

    masks: tuple[str, ...] = (
        "1101111",
        "11110101",
        "111010011",
        "1100010111",
        "11001100011",
    )
    window: int = 13
    substitutions: int = 3

    def __post_init__(self):
        if not self._always_hit(self.window, self.substitutions):
            raise ValueError("These masks can miss an overlap")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in the same window."""
        return self.window - min(map(len, self.masks))

    def words_needed(self, length: int) -> int:
        """Return the number of matching words required for an item of this length.

        If no mask fits the item, return the unreachable threshold `window + 1`.
        """
        length = min(length, self.window)
        for num_substitutions in range(
            self.substitutions * length // self.window, -1, -1
        ):
            if self._always_hit(length, num_substitutions):
                return length - num_substitutions
        return self.window + 1

    def _always_hit(self, length: int, num_substitutions: int) -> bool:
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in combinations(range(length), num_substitutions)
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per `doc_id` and `item_id` whose texts overlap, with no false negatives.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. `equal_words` is
    the number of matching words in the best window. `first_word` and `last_word` are the zero-based
    word positions in the document that bound all of its overlaps with the item.

    An item shorter than the window is compared in full, allowing proportionally fewer substitutions
    and no more than the masks guarantee. Null and empty texts, and those shorter than every mask,
    never match. Duplicate rows do not affect the result, items with a null id are treated as a
    single item, and other columns are ignored.
    """
    item_seeds = _extract_seeds(benchmark, "item_id", seeds).selectExpr(
        "seed", "id AS item_id", "needed", "around AS item_words"
    )
    item_seeds = materialize(item_seeds.distinct())
    hits = (
        _extract_seeds(docs, "doc_id", seeds, _build_bloom_filter(item_seeds))
        .drop("needed")
        .join(item_seeds, "seed")
    )
    verified = hits.mapInArrow(
        lambda batches: (_verify_hits(batch, seeds) for batch in batches),
        _OVERLAP_SCHEMA,
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.max("equal_words").alias("equal_words"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop `text` and add `contaminated`, `n_items` and the minimum matching `item_id` to each row.

    Rows that share a `doc_id` are flagged together; rows with a null `doc_id` are never flagged.
    """
    matches = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min("item_id").alias("item_id"))
    )
    passthrough_columns = columns_except(
        docs, "text", "contaminated", "n_items", "item_id"
    )
    return (
        docs.select("doc_id", struct(*passthrough_columns).alias("row"))
        .join(matches, "doc_id", "left")
        .selectExpr(
            "row.*",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    return exclude_doc_ids(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    seeds: SpacedSeeds,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract each text's seeds with their surrounding words, pruned by `bloom_filter` if given."""
    min_matches = np.array(
        [seeds.words_needed(length) for length in range(seeds.window + 1)], np.int32
    )
    gap = max(seeds.window, *map(len, seeds.masks))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            words = find_words(pc.utf8_lower(texts), alphanumeric)
            word_counts = np.diff(words.offsets)
            text_starts = words.offsets[:-1] + gap * np.arange(1, len(texts) + 1)
            # Word hashes are made odd to distinguish them from the zero padding between texts.
            word_hashes = np.zeros(
                words.offsets[-1] + gap * (len(texts) + 1), np.uint64
            )
            word_indices = np.arange(words.offsets[-1]) + gap * (
                offsets_to_segment_ids(words.offsets) + 1
            )
            word_hashes[word_indices] = words.hashes() | np.uint64(1)
            windows = sliding_window_view(
                word_hashes.astype(np.uint32), seeds.lead + seeds.window
            )
            for mask in seeds.masks:
                positions, hashes = _masked_hashes(word_hashes, mask)
                if bloom_filter is not None:
                    candidates = _probe_bloom_filter(hashes, bloom_filter.value)
                    positions = positions[candidates]
                    hashes = hashes[candidates]
                text_indices = np.searchsorted(text_starts, positions, "right") - 1
                contexts = windows[positions - seeds.lead]
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(text_indices),
                        "seed": hashes.view(np.int64),
                        "start": positions - seeds.lead - text_starts[text_indices],
                        "needed": min_matches[
                            np.minimum(word_counts[text_indices], seeds.window)
                        ],
                        "around": pa.array(
                            [row.tobytes() for row in contexts], pa.binary()
                        ),
                    }
                )

    texts = df.select(col(id_column).cast("long").alias("id"), to_valid_utf8())
    return texts.mapInArrow(extract, _SEED_SCHEMA)


def _masked_hashes(word_hashes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the mask fits within one text, and the seed hash at each."""
    count = len(word_hashes) - len(mask) + 1
    hashes = np.full(count, int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes += word_hashes[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
    positions = np.flatnonzero((word_hashes[:count] != 0) & (word_hashes[-count:] != 0))
    return positions, hashes[positions]


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each seed sets in its Bloom filter block."""
    mixed = mix64(hashes)
    bit_masks = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        bit_masks |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return bit_masks


def _probe_bloom_filter(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    block_bits = blocks[top_bits(hashes, len(blocks).bit_length() - 1)]
    candidates = np.flatnonzero(block_bits != 0)
    bit_masks = _bloom_bit_masks(hashes[candidates])
    return candidates[block_bits[candidates] & bit_masks == bit_masks]


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    index_bits = int(np.clip(item_seeds.count().bit_length() + 1, *_FILTER_BITS))

    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            bit_masks = _bloom_bit_masks(hashes).view(np.int64)
            yield pa.record_batch(
                {"block": top_bits(hashes, index_bits), "marks": bit_masks}
            )

    block_masks = item_seeds.select("seed").mapInArrow(
        compute_block_masks, "block long, marks long"
    )
    merged_masks = (
        block_masks.groupBy("block").agg(bit_or("marks").alias("marks")).toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.uint64)
    blocks[merged_masks["block"].to_numpy()] = (
        merged_masks["marks"].to_numpy().view(np.uint64)
    )
    return item_seeds.sparkSession.sparkContext.broadcast(blocks)


def _verify_hits(hits: pa.RecordBatch, seeds: SpacedSeeds) -> pa.RecordBatch:
    """Return an overlap for each hit that falls in a window with enough matching words."""
    width = seeds.lead + seeds.window
    doc_words, item_words = (
        text_bytes(hits[name])[0].view(np.uint32).reshape(-1, width)
        for name in ("around", "item_words")
    )
    is_match = (doc_words == item_words) & (item_words != 0)
    match_counts = sliding_window_view(is_match, seeds.window, axis=1).sum(axis=2)
    meets_threshold = match_counts >= hits["needed"].to_numpy()[:, None]
    covered = np.zeros_like(is_match)
    for start in range(seeds.lead + 1):
        covered[:, start : start + seeds.window] |= meets_threshold[:, [start]]
    covered &= is_match
    starts = hits["start"].to_numpy()
    overlaps = {
        "doc_id": hits["id"],
        "item_id": hits["item_id"],
        "equal_words": match_counts.max(axis=1),
        "first_word": starts + covered.argmax(axis=1),
        "last_word": starts + width - 1 - covered[:, ::-1].argmax(axis=1),
    }
    return pa.record_batch(overlaps).filter(meets_threshold.any(axis=1))
