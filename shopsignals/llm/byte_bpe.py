"""A byte-level BPE tokenizer that finds where text can be split without changing its tokens.

The tokenizer first splits a text into pre-tokens with a regex, from left to right, and then
encodes each pre-token independently. The regex has no lookbehind, and its lookahead is at most two
characters or one special token. This gives two invariants:

* A space or newline after a visible character, and a period or comma after a letter, always
  start a pre-token.
* If two overlapping chunks of a text share a pre-token boundary, they tokenize identically from
  that boundary until ``guard`` characters before the earlier chunk ends.
"""

from __future__ import annotations

import codecs
import json
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopsignals.llm.tasks import to_list_array
from shopsignals.llm.words import (
    buffers,
    split_at_offsets,
    concat_ranges,
    mark_run_starts,
)

# A Latin or Cyrillic word, which is a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# The byte-level alphabet maps non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class ByteBpe:
    """Byte-level BPE loaded from a ``tokenizers`` file. Other configs raise ``ValueError``."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        special_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in special_tokens
            )
            or not all(
                re.fullmatch(r"<[^\s.,]*>", token["content"])
                for token in special_tokens
            )
        ):
            raise ValueError(
                f"{path} is no plain byte-level tokenizer; no cut is known to be safe"
            )
        self.guard = 2 + max(
            (len(token["content"]) for token in special_tokens), default=1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_boundaries(
        self, text: str
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the token ids, and the character offset and token offset of each pre-token."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_offsets = np.flatnonzero(mark_run_starts(np.array(encoding.word_ids)))
        char_offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
        return encoding.ids, char_offsets[2 * token_offsets], token_offsets

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        data, offsets = buffers(texts)
        prev_bytes, curr_bytes = data[1:-1], data[2:]
        # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
        after_visible = (prev_bytes - 0x21 < 0x5E) | (data[:-2] - 0xC3 < 0x1D)
        after_letter = (prev_bytes | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = after_visible & (
            (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
        )
        is_boundary[2:-1] |= after_letter & (
            (curr_bytes == ord(".")) | (curr_bytes == ord(","))
        )
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, split_offsets).dictionary_encode()

        token_ids, bounds = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(bounds)[word_indices]
        token_offsets = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(split_offsets, offsets)
        ]
        return to_list_array(
            token_ids[concat_ranges(bounds[word_indices], token_counts)], token_offsets
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and the offsets delimiting each word.

        Plain words go directly to the BPE model, skipping the library's more expensive steps.
        """
        bpe_tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        plain_mask = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        token_ids, bounds = [], [0]
        for word, is_plain in zip(np.asarray(words), np.asarray(plain_mask).tolist()):
            if is_plain:
                byte_level_word, _ = codecs.charmap_decode(word, "strict", _ALPHABET)
                token_ids += [token.id for token in bpe_tokenize(byte_level_word)]
            else:
                token_ids += encode(word.decode(), add_special_tokens=False).ids
            bounds.append(len(token_ids))
        return np.array(token_ids, np.int32), np.array(bounds)
