"""Tests for weakly supervised toxicity scoring, using synthetic texts and invented insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shopsignals.llm.label_model import fit_label_model
from shopsignals.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_column,
    documents,
    replace_words,
    labels,
    generate_text,
    with_conflicting_columns,
)

BLOCKLIST_WORDS = ["idiot", "Moron,", "STUPID", "scum!"]
SYNTHETIC_INSULTS = [f"grzyk{suffix}" for suffix in "a e i o u y an en in on".split()]


def generate_toxic_text(seed: object, insults: list[str]) -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def predict_toxic(model, texts: list[str]) -> list[bool]:
    return (model.score(pa.array(texts))["score"] >= 0.7).tolist()


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_toxic_text(n, [BLOCKLIST_WORDS, SYNTHETIC_INSULTS][n % 10])
            if n % 10 < 2
            else generate_text(n)
        )
        for n in range(900)
    ]
    duplicated_text = (
        f"{generate_toxic_text('copied', BLOCKLIST_WORDS)} harmless bystander"
    )
    texts += [replace_words(duplicated_text, n, 2) for n in range(60)]
    label_rows = [(n, int(n % 10 < 2 or n >= 900)) for n in range(600, 960)]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), labels(spark, label_rows)
    )


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.75, 0.5], [0.02, 0.05, 0.03, 0.04, 0.4]
    )
    votes = (rng.random(rates.shape) < rates).astype(np.int8)[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    missing_labels = np.full(len(counts), np.nan)

    model = fit_label_model(
        patterns, counts, missing_labels, patterns[:, :4].sum(axis=1) / 4, 200
    )

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.1


def test_flags_unseen_toxic_texts_including_words_outside_blocklist(model):
    toxic = [
        generate_toxic_text(f"new {n}", [BLOCKLIST_WORDS, SYNTHETIC_INSULTS][n % 2])
        for n in range(60)
    ]

    assert all(
        predict_toxic(
            model, [*toxic, generate_toxic_text("inflected", ["grzykovich", "grzykul"])]
        )
    )
    assert not any(
        predict_toxic(model, [generate_text(f"clean {n}") for n in range(300)])
    )
    assert len(model.voters) == 20


def test_benign_words_in_near_duplicates_are_not_learned_as_toxic(model):
    assert predict_toxic(
        model, [f"{generate_text(1, 20)} harmless bystander harmless"]
    ) == [False]


def test_flags_toxicity_at_end_of_long_text(model):
    text = generate_text("long", 250_000)

    assert predict_toxic(model, [text, f"{text} stupid idiot, scum, moron"]) == [
        False,
        True,
    ]


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    texts = [
        (
            generate_toxic_text(n, BLOCKLIST_WORDS) + " grzyka"
            if n % 8 == 0
            else generate_text(n)
        )
        for n in range(400)
    ]

    model = fit_toxicity(documents(spark, texts), labels(spark, []))

    assert predict_toxic(model, texts) == [n % 8 == 0 for n in range(400)]
    baseline_score, cooccurring_word_score = model.score(
        pa.array([generate_text(1), generate_text(1) + " grzyka"])
    )["score"]
    assert cooccurring_word_score > 20 * baseline_score


def test_null_empty_and_duplicate_texts_get_same_score(spark, model):
    docs = with_conflicting_columns(documents(spark, [None, "", "ba de", "ba de"]))

    (score,) = set(collect_column(score_toxicity(docs, model), "score"))

    assert 0 < score < 0.1
