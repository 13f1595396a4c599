"""Convert texts to sets of hashed word shingles and compute exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignals.llm.words import (
    positions_within_groups,
    concat_ranges,
    mark_run_starts,
    mix64,
    split_words,
)

_MATRIX_CELLS = 1 << 22


class ShingleSets:
    """The distinct shingles of each text in one flat array; ``owners`` holds their text indices.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_size: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        counts = np.where(
            words.counts < shingle_size,
            words.counts > 0,
            words.counts - shingle_size + 1,
        )
        text_ids = np.repeat(np.arange(len(texts)), counts)
        is_short = words.counts[text_ids] < shingle_size

        hashes = np.zeros(len(text_ids), np.uint64)
        hashes[~is_short] = words.ngrams(shingle_size)[1]
        lengths = words.counts[text_ids[is_short]]
        word_hashes = words.hashes[
            concat_ranges(words.bounds[text_ids[is_short]], lengths)
        ]
        word_hashes = mix64(
            word_hashes + positions_within_groups(lengths).astype(np.uint64)
        )
        np.add.at(hashes, np.repeat(np.flatnonzero(is_short), lengths), word_hashes)

        for text_shingles in np.split(hashes, np.cumsum(counts)):
            text_shingles.sort()
        distinct_mask = mark_run_starts(hashes) | mark_run_starts(text_ids)
        self.hashes = hashes[distinct_mask]
        self.owners = text_ids[distinct_mask]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, as two rows of 64-bit integers."""
        hash_sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(hash_sums[0], self.owners, self.hashes)
        np.add.at(hash_sums[1], self.owners, mix64(self.hashes))
        return hash_sums.view(np.int64)

    def overlaps(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between sets ``left_ids`` and ``right_ids``."""
        order = np.argsort(self.hashes)
        is_run_start = mark_run_starts(self.hashes[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        set_ids = self.owners[order[is_shared]]
        shingle_ids = np.cumsum(is_run_start[is_shared]) - 1

        overlaps = np.zeros((len(left_ids), len(right_ids)), np.int64)
        num_shared = is_run_start[is_shared].sum()
        block_size = max(_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, num_shared, block_size):
            block = slice(*np.searchsorted(shingle_ids, [start, start + block_size]))
            incidence = np.zeros(
                (len(self.sizes), min(block_size, num_shared - start)), np.float32
            )
            incidence[set_ids[block], shingle_ids[block] - start] = 1
            overlaps += (incidence[left_ids] @ incidence[right_ids].T).astype(np.int64)
        return overlaps
