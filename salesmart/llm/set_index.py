"""Exact Jaccard search among the sets of one tile, using set relations (Wang, Qin, Lin, Zhang and Chang, 2017).

Sets are sorted token arrays. If the first token shared by two sets is at position p in one of them, their overlap is
at most `size - p`, which bounds the size of the other set. `JaccardThreshold.reach` computes that upper bound.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from salesmart.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Up to this many candidates are cheaper to intersect one by one.
_SMALL_CANDIDATE_THRESHOLD = 3
_MAX_CACHED_RESULTS = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold of `shared / whole`, evaluated in integer arithmetic so that rounding never drops a pair."""

    shared: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Convert a floating-point similarity to a rational threshold."""
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return self.whole * overlap >= self.shared * (size + other_size - overlap)

    def smallest_partner(self, size):
        """Return the minimum size of a set that can be similar to one of the given size."""
        return -(-self.shared * size // self.whole)

    def prefix_length(self, size):
        """Return the prefix length guaranteed to include the first token shared with any similar set."""
        return size - self.smallest_partner(size) + 1

    def reach(self, size, position):
        """Return the maximum size of a similar set, given that the first shared token is at `position` in this one."""
        return (self.shared + self.whole) * (size - position) // self.shared - size

    def last_position(self, size, other_size):
        """Return the last position in a set at which `reach` is at least `other_size`."""
        return size + -self.shared * (size + other_size) // (self.shared + self.whole)


class SkipIndex:
    """An inverted index of the tokens at selected positions, with posting lists split into blocks by set size.

    Blocks are sorted by position. A search skips blocks whose size is out of range, and stops within a block at the
    first entry that fails the positional filter. Skipped entries are never scanned.
    """

    def __init__(
        self,
        sets: list[np.ndarray],
        indexed_positions: list[np.ndarray],
        threshold: JaccardThreshold,
    ):
        self._threshold = threshold
        self._n_sets = len(sets)
        set_ids = offsets_to_segment_ids(
            lengths_to_offsets(list(map(len, indexed_positions)))
        )
        sizes = np.array(list(map(len, sets)))[set_ids]
        positions = np.concatenate(indexed_positions)
        self._tokens, list_ids = np.unique(
            np.concatenate(list(map(np.take, sets, indexed_positions))),
            return_inverse=True,
        )

        order = np.lexsort((positions, sizes, list_ids))
        self._members = set_ids[order]
        list_ids = list_ids[order]
        sizes = sizes[order]
        is_block_start = changes(list_ids, sizes)
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[self._block_starts]
        self._block_keys = pack_sort_keys(list_ids, sizes)[self._block_starts]
        self._entry_keys = pack_sort_keys(
            np.cumsum(is_block_start) - 1, positions[order]
        )

    def candidates(
        self, tokens: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the tokens at the sorted positions `probes`; return candidate set ids and each one's first probe."""
        size, threshold = len(tokens), self._threshold
        hits = np.flatnonzero(_isin_sorted(tokens[probes], self._tokens))
        list_ids = np.searchsorted(self._tokens, tokens[probes[hits]])
        max_sizes = threshold.reach(size, probes[hits])
        first_blocks = np.searchsorted(
            self._block_keys, pack_sort_keys(list_ids, threshold.smallest_partner(size))
        )
        n_blocks = np.maximum(
            np.searchsorted(
                self._block_keys, pack_sort_keys(list_ids, max_sizes), "right"
            )
            - first_blocks,
            0,
        )

        blocks = concat_ranges(first_blocks, n_blocks)
        starts = self._block_starts[blocks]
        max_positions = threshold.last_position(self._block_sizes[blocks], size)
        n_entries = (
            np.searchsorted(
                self._entry_keys, pack_sort_keys(blocks, max_positions), "right"
            )
            - starts
        )
        first_probe = np.full(self._n_sets, len(probes))
        np.minimum.at(
            first_probe,
            self._members[concat_ranges(starts, n_entries)],
            hits.repeat(n_blocks).repeat(n_entries),
        )
        set_ids = np.flatnonzero(first_probe < len(probes))
        return set_ids, first_probe[set_ids]


class OverlapCounter:
    """Counts the tokens that query sets share with a fixed list of sets.

    If a query is close to a cached one, its overlaps are computed incrementally, reading only the posting lists of
    the added and removed tokens. In a group of near duplicates, that is a small fraction of each set.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._sets = sets
        self._answered: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_MAX_CACHED_RESULTS
        )
        self.n_derived = 0

    def of(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens that the query set shares with each candidate."""
        for cached_tokens, cached_overlaps in self._answered:
            added = tokens[~_isin_sorted(tokens, cached_tokens)]
            removed = cached_tokens[~_isin_sorted(cached_tokens, tokens)]
            if 2 * (len(added) + len(removed)) < len(tokens):
                self.n_derived += 1
                return (cached_overlaps + self._count(added) - self._count(removed))[
                    candidates
                ]
        if len(candidates) <= _SMALL_CANDIDATE_THRESHOLD:
            return np.array(
                [
                    _isin_sorted(tokens, self._sets[candidate]).sum()
                    for candidate in candidates
                ]
            )
        self._answered.appendleft((tokens, self._count(tokens)))
        return self._answered[0][1][candidates]

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        sorted_tokens, set_ids = self._lists
        starts, ends = (
            np.searchsorted(sorted_tokens, tokens, side) for side in ("left", "right")
        )
        return np.bincount(
            set_ids[concat_ranges(starts, ends - starts)], minlength=len(self._sets)
        )

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(self._sets)
        order = np.argsort(tokens)
        return (
            tokens[order],
            offsets_to_segment_ids(lengths_to_offsets(list(map(len, self._sets))))[
                order
            ],
        )


def pack_sort_keys(major, minor):
    """Pack (major, minor) into one integer with the same sort order. Sizes and positions are far below 2 ** 31."""
    return (major << 32) + minor


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
