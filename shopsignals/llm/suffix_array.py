"""Build suffix arrays over token streams and use them to find repeated n-grams."""

from __future__ import annotations

import numpy as np

from shopsignals.llm.words import mark_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix, in lexicographic order of the suffixes.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n_tokens = len(tokens)
    suffixes = np.argsort(tokens)
    unresolved = np.arange(n_tokens)
    is_group_start = mark_run_starts(tokens[suffixes])
    ranks = np.zeros(n_tokens + 1, np.int64)
    prefix_len = 1
    while len(unresolved):
        ranks[suffixes[unresolved]] = (
            np.maximum.accumulate(unresolved * is_group_start) + 1
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffixes[unresolved]
        keys = (
            ranks[tied] * (n_tokens + 1)
            + ranks[np.minimum(tied + prefix_len, n_tokens)]
        )
        key_order = np.argsort(keys)
        suffixes[unresolved], is_group_start = tied[key_order], mark_run_starts(
            keys[key_order]
        )
        prefix_len *= 2
    return suffixes


def find_shared_runs(
    tokens: np.ndarray, stream_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return one start offset per distinct n-gram and the number of streams that contain it.

    ``tokens`` holds concatenated streams, and ``stream_ids`` gives each token's stream. Suffixes
    that start with the same n-gram are adjacent in the suffix array. A longer repeat is the union
    of its n-grams, so the result covers all repeats of at least ``ngram_size`` tokens.
    """
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes <= len(tokens) - ngram_size]
    suffixes = suffixes[stream_ids[suffixes] == stream_ids[suffixes + ngram_size - 1]]

    matches = np.arange(1, len(suffixes))
    for offset in range(ngram_size):
        matches = matches[
            tokens[suffixes[matches] + offset] == tokens[suffixes[matches - 1] + offset]
        ]
    is_new_ngram = np.ones(len(suffixes), bool)
    is_new_ngram[matches] = False
    ngram_ids = np.cumsum(is_new_ngram) - 1
    return suffixes[is_new_ngram], count_distinct_streams(
        ngram_ids, stream_ids[suffixes], is_new_ngram.sum()
    )


def count_distinct_streams(
    ngram_ids: np.ndarray, stream_ids: np.ndarray, num_ngrams: int
) -> np.ndarray:
    """Count the distinct streams per n-gram, given one (n-gram, stream) pair per occurrence."""
    pairs = np.sort((ngram_ids << 32) + stream_ids)
    return np.bincount(pairs[mark_run_starts(pairs)] >> 32, minlength=num_ngrams)
