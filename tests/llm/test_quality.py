"""Tests for the quality model and rules. Low-quality examples are corrupted synthetic text."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from shopsignals.llm.factorisation import SparseRows, compute_margins
from shopsignals.llm.isolation_forest import IsolationForest
from shopsignals.llm.quality_model import fit_quality_model, score_quality
from shopsignals.llm.quality_rules import (
    DEFAULT_THRESHOLD,
    apply_quality_rules,
    fit_quality_rules,
)
from shopsignals.llm.training import find_best_threshold, bounded_sample
from tests.helpers import create_df
from tests.llm.corpus import (
    collect_column,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)


def text_of(number: int) -> str:
    text = generate_text(number, 60 + number % 200)
    noise = [" | ", "$$$ ", "!!! ### "]
    return text.replace(" ", noise[number % 3]) if number % 5 == 0 else text


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, map(text_of, range(900))))


@pytest.fixture(scope="module")
def marks(spark):
    return labels(
        spark, [(n, int(n % 5 > 0)) for n in range(600)] + [(700, None), (None, 1)]
    )


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(5, 30))
    values = rng.normal(size=12)
    features = rng.permutation(30)[:12]
    pairs = itertools.combinations(range(1, 12), 2)
    vectors = parameters[1:, features] * values
    linear = parameters[0, features] * values

    actual = compute_margins(
        parameters, SparseRows(features, values, np.array([0, 1, 12]))
    )

    expected = [
        linear[0],
        linear[1:].sum() + sum(vectors[:, i] @ vectors[:, j] for i, j in pairs),
    ]
    assert actual == pytest.approx(expected)


def test_model_classifies_held_out_documents(docs, marks):
    scores = collect_column(
        score_quality(docs, fit_quality_model(docs, marks, max_examples=400)), "score"
    )

    assert [score >= 0.5 for score in scores[600:]] == [
        n % 5 > 0 for n in range(600, 900)
    ]


def test_model_learns_feature_interactions(spark):
    texts = [
        generate_text(n, 40).replace(" ", " 17 " if n % 2 else " ") for n in range(800)
    ]
    docs = documents(spark, texts).withColumn("is_table", col("doc_id") % 4 >= 2)
    targets = [int((n % 2 == 1) == (n % 4 >= 2)) for n in range(800)]

    model = fit_quality_model(
        docs, labels(spark, enumerate(targets[:600])), metadata=["is_table"]
    )

    assert [
        int(s >= 0.5) for s in collect_column(score_quality(docs, model), "score")[600:]
    ] == targets[600:]


def test_model_returns_neutral_score_without_labels(spark):
    docs = documents(spark, [None, "", generate_text(1)])

    model = fit_quality_model(docs, labels(spark, []))

    assert collect_column(score_quality(docs, model), "score") == [0.5] * 3


def test_isolation_forest_detects_outliers_even_in_constant_features():
    inliers = np.random.default_rng(0).normal(0.3, 0.02, (500, 3)) * [1, 1, 0]
    outliers = np.array([[0.9, 0.3, 0], [0.3, 0.3, 0.6]])

    forest = IsolationForest(inliers, trees=50, tree_sample=128, tolerance=0.1)

    assert forest.scores(outliers).min() > 0.6 > forest.scores(inliers).max()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, False), (2.0, False), (7.0, True)], 5.0),
        ([(1.0, False), (2.0, True), (3.0, False), (3.5, False), (6.0, True)], 5.0),
        ([(1.0, False), (2.0, False)], -1.0),
        ([], -1.0),
    ],
)
def test_threshold_minimizes_classification_errors(spark, rows, expected):
    assert (
        find_best_threshold(
            create_df(spark, "score double, bad boolean", rows), 1.0, -1.0
        )
        == expected
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(5000).toDF("doc_id")

    first, second = (bounded_sample(ids.repartition(n), 40).collect() for n in (2, 7))

    assert first == second and len(first) == 40


def test_rules_reject_only_low_quality_documents(docs, marks):
    rules = fit_quality_rules(docs, marks)

    assert rules.threshold != DEFAULT_THRESHOLD
    assert collect_column(apply_quality_rules(docs, rules), "kept") == [
        n % 5 > 0 for n in range(900)
    ]


def test_base_rules_at_boundary_values(spark):
    def generate_unique_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        None,
        "",
        generate_unique_words(49),
        generate_unique_words(50),
        "a " * 30 + generate_unique_words(30),
        "a " * 31 + generate_unique_words(30),
    ]
    rules = fit_quality_rules(documents(spark, []), labels(spark, []))

    result = apply_quality_rules(documents(spark, texts), rules)

    assert collect_column(result, "base_failed") == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert collect_column(result, "kept") == [False, False, False, True, True, False]
