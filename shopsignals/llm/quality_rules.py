"""Quality filtering with two fixed thresholds, plus an isolation forest for outliers they miss.

A text fails the base rules if it is too short or mostly repetitive. The remaining texts are
filtered by how anomalous their statistics are compared with those of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shopsignals.llm.isolation_forest import IsolationForest
from shopsignals.llm.steps import settle
from shopsignals.llm.tasks import (
    Columns,
    from_list_array,
    map_texts,
    to_list_array,
    with_text_columns,
)
from shopsignals.llm.text_stats import RATIO_FEATURES, measure, shares
from shopsignals.llm.training import find_best_threshold, bounded_sample, clean_labels

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Anomaly score above which a text is rejected when labels are insufficient for calibration.
DEFAULT_THRESHOLD = 0.65

# Differences in a ratio feature well below this value don't make a text anomalous.
_TOLERANCE = 0.1
_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, anomaly double"
)


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the maximum anomaly score at which a text is kept."""

    forest: IsolationForest
    threshold: float

    def judge(self, texts: pa.Array) -> Columns:
        """Return the counts, anomaly score and filter flags for each text."""
        counts = measure(texts)
        base_failed = _fails_base_rules(counts)
        scores = self.forest.scores(shares(counts))
        is_kept = ~base_failed & (scores <= self.threshold)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": is_kept,
            "anomaly": scores,
        }


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, num_trees: int = 64, samples_per_tree: int = 256
) -> QualityRules:
    """Fit the forest and calibrate its threshold on ``labels`` (``doc_id``, ``label``).

    Label 1 is good and 0 is bad. Only texts that pass the base rules are used. Each tree trains on
    ``samples_per_tree`` good documents, or unlabelled ones if none is labelled good. The threshold
    minimises errors on all labelled rows, and is ``DEFAULT_THRESHOLD`` unless both classes occur.
    With fewer than two training documents, only the base rules reject texts.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    features_df = map_texts(
        texts, _compute_passing_ratios, "doc_id bigint, shares array<float>"
    )
    examples_df = settle(features_df.join(clean_labels(labels), "doc_id", "left"))

    train_df = examples_df.filter(col("label") == 1)
    if train_df.isEmpty():
        train_df = examples_df.filter(col("label").isNull())
    sample = bounded_sample(train_df, num_trees * samples_per_tree).toArrow()
    forest = IsolationForest(
        _to_feature_matrix(sample["shares"]), num_trees, samples_per_tree, _TOLERANCE
    )
    forest_bc = docs.sparkSession.sparkContext.broadcast(forest)

    @arrow_udf("double")
    def score_anomalies(features: pa.Array) -> pa.Array:
        return pa.array(forest_bc.value.scores(_to_feature_matrix(features)))

    scored_df = examples_df.filter(col("label").isNotNull()).select(
        score_anomalies("shares").alias("score"), (col("label") == 0).alias("bad")
    )
    return QualityRules(
        forest, find_best_threshold(scored_df, 0.001, DEFAULT_THRESHOLD)
    )


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add statistics over the full ``text``, plus ``base_failed``, ``anomaly`` and ``kept``.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. Null or empty text has no words, so it fails the base rules. A score equal
    to the threshold passes. All rows are preserved, including duplicates, and existing columns
    with the same names are overwritten.
    """
    rules_bc = docs.sparkSession.sparkContext.broadcast(rules)
    return with_text_columns(
        docs,
        lambda texts: rules_bc.value.judge(texts),
        _RESULT_SCHEMA,
        piece_bytes=4 << 20,
    )


def _fails_base_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _compute_passing_ratios(batch: pa.RecordBatch) -> Columns:
    counts = measure(batch["text"])
    passes_rules = ~_fails_base_rules(counts)
    ratios = shares(counts)[passes_rules].ravel()
    return {
        "doc_id": batch["doc_id"].filter(passes_rules),
        "shares": to_list_array(
            ratios, np.arange(0, len(ratios) + 1, len(RATIO_FEATURES))
        ),
    }


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(features)[0].reshape(-1, len(RATIO_FEATURES))
