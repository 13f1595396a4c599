"""Tests for word splitting, hashing and rule statistics against pure Python references."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignals.llm.tasks import pieces
from shopsignals.llm.text_stats import measure
from shopsignals.llm.words import KeyIndex, split_terms, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "#",
    "😀",
    "\x00",
    "\x1c",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\r",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=5,
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


def split_words_reference(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_counts(text: str) -> dict[str, int]:
    words = split_words_reference(text)
    lines = [line for line in text.split("\n") if split_words_reference(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def assert_counts(texts: list[str]) -> None:
    counts = measure(pa.array(texts))
    for i, expected in enumerate(map(plain_counts, texts)):
        assert {name: counts[name][i] for name in expected} == expected


@fast_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [word.encode() for text in texts for word in split_words_reference(text)]

    words = split_words(pa.array(["sliced off", *texts])[1:])

    assert words.to_arrow().to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@fast_settings
@given(TEXTS)
def test_rule_statistics_match_reference(texts):
    assert_counts(texts)


def test_rule_statistics_for_edge_case_and_long_texts():
    assert_counts([text or "" for text in EDGE_CASE_TEXTS])


def test_terms_ignore_case_and_unicode_punctuation():
    terms = split_terms(pa.array(["“Été”—STRAßE,\u00a0x2。漢字"]))

    assert terms.to_arrow().cast(pa.string()).to_pylist() == [
        "été",
        "straße",
        "x2",
        "漢字",
    ]


def test_ngrams_do_not_cross_text_boundaries():
    starts, hashes = split_words(pa.array(["a b c", "", "d", "b c"])).ngrams(2)

    assert starts.tolist() == [0, 1, 4]
    assert hashes[0] != hashes[1] == hashes[2]


def test_key_index_finds_only_indexed_keys():
    probes = np.arange(1000, dtype=np.uint64)

    assert KeyIndex(probes[::7]).find(probes)[0].tolist() == list(range(0, 1000, 7))
    assert KeyIndex(probes[:0]).find(probes)[0].tolist() == []


def test_batching_does_not_split_texts():
    texts = pa.array(["abc", "abc", "x" * 50, "", "abc"])

    assert [(batch.start, batch.stop) for batch in pieces(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
