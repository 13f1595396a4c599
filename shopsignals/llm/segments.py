"""Partition the shingle universe for a pigeonhole filter (Deng, Li, Wen and Feng, VLDB 2015).

Two sets that meet the similarity threshold differ in at most ``H`` shingles, a bound derived from
their sizes. If the universe is hash-partitioned into segments and one set selects ``H + 1`` of
them, the sets match on at least one. A segment counts twice if it is also matched with one shingle
deleted on either side.

Set sizes are bucketed into bands, each with its own segment count. A pair is found in the band of
its smaller set, so each set is assigned to both its own band and the next lower one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopsignals.llm.shingles import ShingleSets
from shopsignals.llm.words import positions_within_groups, mix64

# Extra segments beyond the required minimum, so that every set can skip its most frequent ones.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.1, 2


class Placement(NamedTuple):
    """Band assignment per set: whether it is assigned, its band, and the band's segment count.

    ``reach`` is the maximum Hamming distance to a matching set of equal or smaller size in the
    band. ``exposure`` is the maximum distance to any matching set it could be paired with there.
    """

    placed: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    reach: np.ndarray
    exposure: np.ndarray


class Signatures(NamedTuple):
    """Subset hashes, each with the index of its source set (``owner``) and segment."""

    owner: np.ndarray
    segment: np.ndarray
    signature: np.ndarray


class SizeBands:
    """Set size bands for a Jaccard similarity of at least ``threshold_pct`` percent."""

    def __init__(self, threshold_pct: int) -> None:
        if not 0 < threshold_pct <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")
        self._percent = threshold_pct
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 32:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(threshold_pct, 80))
        self._uppers = np.array(upper_bounds)
        min_segments = (
            self._distance(self._uppers, self._uppers * 100 // threshold_pct) + 1
        )
        self._segments = (min_segments * (1 + _SPARE_SHARE)).astype(
            np.int64
        ) + _SPARE_SEGMENTS

    def place(self, sizes: np.ndarray, use_lower_band: bool) -> Placement:
        """Assign sets by size to their own band, or to the next lower one if ``use_lower_band``."""
        band = (np.searchsorted(self._uppers, sizes) - use_lower_band).clip(min=0)
        match_size = np.minimum(sizes, self._uppers[band])
        is_assigned = (match_size > 0) & (100 * match_size >= self._percent * sizes)
        max_dist_smaller = self._distance(sizes, match_size)
        max_dist_any = (
            max_dist_smaller
            if use_lower_band
            else self._distance(sizes, sizes * 100 // self._percent)
        )
        return Placement(
            is_assigned, band, self._segments[band], max_dist_smaller, max_dist_any
        )

    def _distance(self, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        return (
            (left_sizes + right_sizes) * (100 - self._percent) // (100 + self._percent)
        )


def signatures(sets: ShingleSets, placement: Placement, deleted: bool) -> Signatures:
    """Hash each segment of each assigned set or, if ``deleted``, its single-deletion variants."""
    counts = placement.segments * placement.placed
    set_ids = np.repeat(np.arange(len(counts)), counts)
    segment_ids = positions_within_groups(counts)
    hash_sums = mix64(((placement.band[set_ids] << 32) + segment_ids).view(np.uint64))

    is_assigned = placement.placed[sets.owners]
    hashes = sets.hashes[is_assigned]
    shingle_set_ids = sets.owners[is_assigned]
    high_bits = (hashes >> np.uint64(33)).view(np.int64)
    slots = (np.cumsum(counts) - counts)[shingle_set_ids] + (
        high_bits * counts[shingle_set_ids] >> 31
    )
    np.add.at(hash_sums, slots, hashes)
    if deleted:
        return Signatures(
            shingle_set_ids,
            segment_ids[slots],
            (hash_sums[slots] - hashes).view(np.int64),
        )
    return Signatures(set_ids, segment_ids, hash_sums.view(np.int64))
