"""Text statistics used by the quality rules. Words are split on ASCII whitespace."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignals.llm.words import KeyIndex, Spans, mix64, split_words

SYMBOLS = "#*$%&|<>"

# Each feature is a ratio of two counts, so it is independent of text length.
RATIO_FEATURES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "odd_beginnings": ("n_odd_beginnings", "n_words"),
    "odd_endings": ("n_odd_endings", "n_words"),
    "line_shortness": ("n_lines", "n_words"),
    "word_shortness": ("n_words", "word_chars"),
}

# Byte values included in each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": set(range(256))
    - set(string.whitespace.encode())
    - set(range(0x80, 0xC0)),
    "n_symbols": set(SYMBOLS.encode()),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(string.punctuation.encode()),
}
_IS_ASCII_NON_LETTER = np.array(
    [byte < 0x80 and not chr(byte).isalpha() for byte in range(256)]
)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts over each full text, keyed by statistic name.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram. ``n_odd_beginnings`` and
    ``n_odd_endings`` count words that start or end with a non-letter ASCII character.
    """
    words = split_words(texts)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    histograms = np.array(
        [np.bincount(t, minlength=256) for t in np.split(words.data, text_ends)[:-1]]
    )
    n_lines, n_dup_lines = _count_lines(words)
    return {
        **{
            name: histograms[:, list(byte_set)].sum(axis=1)
            for name, byte_set in _BYTE_CLASSES.items()
        },
        "n_words": words.counts,
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_odd_beginnings": words.count_per_text(
            _IS_ASCII_NON_LETTER[words.data[words.starts]]
        ),
        "n_odd_endings": words.count_per_text(
            _IS_ASCII_NON_LETTER[words.data[words.ends - 1]]
        ),
    }


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix of ``RATIO_FEATURES`` with one row per text, clipped to [0, 1]."""
    ratios = [
        counts[numer] / counts[denom].clip(min=1)
        for numer, denom in RATIO_FEATURES.values()
    ]
    return np.column_stack(ratios).clip(max=1).astype(np.float32)


def _count_lines(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_word_idx = np.searchsorted(words.starts, starts)
    has_words = np.diff(first_word_idx, append=len(words.starts)) > 0
    offsets = np.searchsorted(first_word_idx[has_words], words.bounds)
    lines = Spans(words.data, starts[has_words], ends[has_words], offsets)
    _, distinct_idx = np.unique(
        _make_per_text_keys(lines.hashes, lines.owners), return_index=True
    )
    return lines.counts, lines.counts - lines.count_per_text(distinct_idx)


def _count_repeated_words(words: Spans, ngram_size: int = 3) -> np.ndarray:
    starts, hashes = words.ngrams(ngram_size)
    keys = _make_per_text_keys(hashes, words.owners[starts])
    sorted_keys = np.sort(keys)
    repeated, _ = KeyIndex(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]).find(
        keys
    )
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        is_covered[starts[repeated] + offset] = True
    return words.count_per_text(is_covered)


def _make_per_text_keys(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so that keys match only within the same text."""
    return hashes + mix64(text_ids.astype(np.uint64))
