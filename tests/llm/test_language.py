"""Test language identification: lattice correctness and accuracy on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopsignals.llm import language
from shopsignals.llm.language import fit_languages, identify_languages
from shopsignals.llm.lattice import Lattice, PieceTrie
from tests.helpers import create_df
from tests.llm.corpus import collect_column, documents, with_conflicting_columns

TRIE = PieceTrie([b"ab", b"ba", b"aba", b" a", b"bab", "é".encode()])
SYLLABLES = {
    "aa": ["ab", "aba", "k", "é"],
    "bb": ["ba", "bab", "k", "o"],
    "cc": ["жи", "ла"],
}


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def generate_language_text(lang: str, seed: int, num_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def fit_language_model(spark, rows):
    return fit_languages(create_df(spark, "text string, lang string", rows), TRIE)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return fit_language_model(spark, [*rows, (None, "dd"), ("abab", None)])


def test_lattice_marginalizes_over_all_segmentations():
    words = [b" abababa", b"b", "éab".encode()]
    p = np.random.default_rng(1).random(len(TRIE.pieces))
    likelihoods, expected_counts = [], Counter()
    for paths in map(segmentations, words):
        likelihoods.append(sum(math.prod(p[path]) for path in paths))
        for path in paths:
            for piece_id in path:
                expected_counts[piece_id] += math.prod(p[path]) / likelihoods[-1]

    lattice = Lattice(TRIE, pa.array(words))
    log_p = np.log(p)[lattice.pieces]

    assert np.exp(lattice.log_likelihoods(log_p)) == pytest.approx(likelihoods)
    actual_counts = np.bincount(lattice.pieces, lattice.edge_posteriors(log_p))
    assert actual_counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(actual_counts))]
    )


def test_identifies_language_of_held_out_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(10)]
    docs = documents(
        spark,
        (
            generate_language_text(lang, 100 + n).upper()
            for n, lang in enumerate(expected)
        ),
    )

    result = identify_languages(with_conflicting_columns(docs), model)

    assert model.languages == ["aa", "bb", "cc"]
    assert collect_column(result, "lang_pred") == expected
    assert all(0.9 < score <= 1 for score in collect_column(result, "score"))


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark,
        [
            f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('bb', 2, 90_000)}"
        ],
    )

    assert collect_column(identify_languages(docs, model), "lang_pred") == ["bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(documents(spark, [None, "", "12 😀 —"]), model)

    assert result.select("lang_pred", "score").distinct().collect() == [("und", 0.0)]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(spark, [("abab", "zz"), ("abab", "yy")])

    assert identify_languages(documents(spark, ["ab"]), tied_model).first()[2:] == (
        "yy",
        0.5,
    )


def test_predicts_undetermined_with_empty_training_set(spark):
    assert (
        identify_languages(
            documents(spark, ["ab"]), fit_language_model(spark, [])
        ).first()[2]
        == "und"
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)

    with pytest.raises(ValueError, match="languages"):
        fit_language_model(spark, [("a", "aa"), ("b", "bb")])
