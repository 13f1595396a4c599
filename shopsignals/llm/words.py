"""Vectorised tokenisation using NumPy arrays over Arrow buffers.

Tokens are stored as byte spans and compared by 64-bit hash, without creating Python strings.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Spans:
    """Byte ranges in ``data``. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each span, packed into a uint64."""
        return _load_uint64(self.data, self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents."""
        hashes = self.heads + self.lengths.astype(np.uint64) * _GOLDEN
        long_spans = np.flatnonzero(self.lengths > 8)
        if len(long_spans):
            n_blocks = (self.lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, n_blocks)
            offsets = 8 * (positions_within_groups(n_blocks) + 1)
            tail_blocks = _load_uint64(
                self.data,
                self.starts[span_ids] + offsets,
                self.lengths[span_ids] - offsets,
            )
            tail_blocks = mix64(tail_blocks + offsets.astype(np.uint64) * _GOLDEN)
            hashes[long_spans] += np.add.reduceat(
                tail_blocks, np.cumsum(n_blocks) - n_blocks
            )
        return mix64(hashes)

    def stems(self, size: int) -> np.ndarray:
        """Return each span's first ``size`` bytes (at most 8) as a uint64, or 0 if it is shorter."""
        return (self.heads & _LOW_BYTE_MASKS[size]) * (self.lengths >= size)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of spans within a single text."""
        count = max(len(self.starts) - n + 1, 0)
        hashes = self.hashes[:count].copy()
        for shift in range(1, n):
            hashes *= _GOLDEN
            hashes += self.hashes[shift : shift + count]
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[n - 1 : n - 1 + count]
        )
        return start_indices, mix64(hashes[start_indices])

    def count_per_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` spans, given as a boolean mask or indices, in each text."""
        return np.bincount(self.owners[selected], minlength=len(self.counts))

    def to_arrow(self) -> pa.BinaryArray:
        """Return the contents of the spans as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_at_offsets(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace."""
    data, offsets = pack_texts(texts)
    return _runs(data, offsets, (data != 0x20) & (data - 0x09 > 0x0D - 0x09))


def split_terms(texts: pa.Array, digits: bool = True) -> Spans:
    """Split texts into lower-cased runs of Unicode letters, marks and, optionally, digits."""
    data, offsets = pack_texts(pc.utf8_lower(texts))
    token_mask = (data - ord("a") < 26) | (data >= 0x80)
    if digits:
        token_mask |= data - ord("0") < 10
    lead_offsets = np.flatnonzero(data >= 0xC0)
    byte_lengths = (
        2 + (data[lead_offsets] >= 0xE0).astype(int) + (data[lead_offsets] >= 0xF0)
    )
    characters = _load_uint64(data, lead_offsets, byte_lengths)
    categories = "LMN" if digits else "LM"
    separators = [
        code
        for code in np.unique(characters).tolist()
        if _unicode_major_category(code) not in categories
    ]
    is_separator = np.isin(characters, np.array(separators, np.uint64))
    token_mask[
        concat_ranges(lead_offsets[is_separator], byte_lengths[is_separator])
    ] = False
    return _runs(data, offsets, token_mask)


def hash_terms(text: str) -> np.ndarray:
    """Return the hash of each term in a single text."""
    return split_terms(pa.array([text])).hashes


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, appending a newline to each, and return the bytes and text offsets."""
    data, offsets = buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    # Pad with spaces so that an eight-byte read from any text position stays in bounds.
    return np.append(data, np.full(8, 0x20, np.uint8)), offsets


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


class KeyIndex:
    """An index of 64-bit keys, optimised for bulk lookups where most probes miss."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        bits = min(len(self.keys).bit_length() + 7, 24)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self._slots(self.keys)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(self._occupied[self._slots(probes)])
        key_indices = np.searchsorted(self.keys, probes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == probes[candidates]
        return candidates[is_match], key_indices[is_match]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values * _GOLDEN >> self._shift).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values ^ values >> np.uint64(30)
    values *= _FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIX
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    return concat_ranges(np.zeros_like(counts), counts)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _runs(data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray) -> Spans:
    edges = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = edges[0::2].copy()
    return Spans(data, starts, edges[1::2], np.searchsorted(starts, offsets))


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _unicode_major_category(packed_utf8: int) -> str:
    return unicodedata.category(
        packed_utf8.to_bytes(4, "little").rstrip(b"\0").decode()
    )[0]
