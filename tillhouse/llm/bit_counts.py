"""Exact next-bit counts per context, for in-memory lookup within a task.

A gram packs a context and its next byte into one integer, with that byte in the lowest eight bits.
After sorting, grams with the same context and bit prefix are contiguous, so any next-bit count is
the difference of two prefix sums. Counts never collide across contexts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets

_BIT_VALUES = 1 << np.arange(7, -1, -1)


@dataclass(frozen=True)
class BitCounts:
    """All `grams` of a set of contexts, sorted, with prefix sums of their counts in `totals`.

    If `complete` is false, lookups also require `fetched`: the sorted grams needed from the
    remaining contexts, and their bit counts.
    """

    grams: np.ndarray
    totals: np.ndarray
    complete: bool
    fetched: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def of(
        cls, grams: np.ndarray, occurrences: np.ndarray, complete: bool = True
    ) -> BitCounts:
        """Build the counts from distinct grams, given in any order."""
        order = np.argsort(grams)
        return cls(grams[order], lengths_to_offsets(occurrences[order]), complete)

    def lacks(self, grams: np.ndarray) -> np.ndarray:
        """Return a mask of the grams whose context is missing from `self.grams`."""
        return self.grams.searchsorted(grams & ~255) == self.grams.searchsorted(
            (grams | 255) + 1
        )

    def with_fetched(self, grams: np.ndarray, counts: np.ndarray) -> BitCounts:
        """Return a copy with the fetched bit counts of grams whose contexts are not local."""
        order = np.argsort(grams)
        return replace(self, fetched=(grams[order], counts[order]))

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return the counts of 0 and 1 per gram and bit, given the context and preceding bits."""
        if not self.complete and self.fetched is None:
            raise ValueError(
                "Some contexts are held in a Spark table and have not been fetched"
            )
        runs = run_offsets(grams)
        grams = grams[runs[:-1]]
        split_keys = grams[:, None] & -_BIT_VALUES | _BIT_VALUES
        bounds = np.column_stack((grams & ~255, (grams | 255) + 1, split_keys))
        low, high, *splits = self.totals[self.grams.searchsorted(bounds)].T
        counts = np.empty((len(grams), 8, 2), np.float32)
        for bit_index, split in enumerate(splits):
            counts[:, bit_index, 0], counts[:, bit_index, 1] = split - low, high - split
            is_set = grams & _BIT_VALUES[bit_index] > 0
            low = np.where(is_set, split, low)
            high = np.where(is_set, high, split)
        if self.fetched is not None:
            fetched_grams, fetched_counts = self.fetched
            indices = fetched_grams.searchsorted(grams)
            found = fetched_grams.searchsorted(grams, "right") > indices
            counts[found] = fetched_counts[indices[found]]
        return counts.repeat(np.diff(runs), axis=0)
