"""Toxicity scoring trained with weak supervision (Ratner et al., NeurIPS 2016).

1. Twenty labelling functions vote on every document: built-in lexicons, patterns, and lexicons
   mined from the labels.
2. A generative label model estimates their accuracies and correlations from all the votes, and
   assigns each document a posterior label.
3. A logistic regression on words and stems is trained on the posterior labels. It generalises to
   terms that co-occur with those the labelling functions match, and is the only model used for
   scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count

from shopsignals.llm.label_model import LabelModel, fit_label_model
from shopsignals.llm.steps import settle
from shopsignals.llm.tasks import (
    Columns,
    from_list_array,
    map_texts,
    to_list_array,
    with_text_columns,
)
from shopsignals.llm.training import (
    bounded_sample,
    clean_labels,
    sample_documents,
    sigmoid,
)
from shopsignals.llm.voters import (
    TONE_PATTERNS,
    Lexicon,
    LabelingFunctions,
    get_builtin_lexicons,
    mine_lexicons,
)
from shopsignals.llm.words import mark_run_starts, mix64, split_terms

# Each lexicon has one binary feature per hit count threshold and per hit ratio threshold.
_HIT_THRESHOLDS = np.array([1, 2, 3])
_RATIO_THRESHOLDS = np.array([0.003, 0.01])
_NUM_THRESHOLDS = len(_HIT_THRESHOLDS) + len(_RATIO_THRESHOLDS)

_L2_PENALTY = 0.3
_NEWTON_STEPS = 15
_NUM_MINHASHES = 8
_SAMPLE_PARTITIONS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted classifier, plus its label model and labelling function names for inspection."""

    lexicons: Sequence[Lexicon]
    weights: np.ndarray
    intercept: float
    voters: list[str]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is toxic."""
        rows, features = _active_features(self.lexicons, texts)
        logits = np.bincount(rows, self.weights[features], len(texts)) + self.intercept
        return {"score": sigmoid(logits)}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 600,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and possibly empty ``labels`` (``doc_id``, ``label``).

    The label model is fitted on the votes for all documents. Lexicon mining and the classifier each
    use at most ``max_examples`` labelled documents and keep at most ``max_entries`` words and stems.
    Null labels are treated as unknown and null text as empty. With no documents, all scores are 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    labels = clean_labels(labels).select(
        "doc_id", col("label").cast("double").alias("target")
    )

    labelled_df = _drop_near_duplicates(sample_documents(docs, labels, max_examples))
    label_fns = LabelingFunctions(
        get_builtin_lexicons(), mine_lexicons(labelled_df, max_entries)
    )
    votes_df = map_texts(
        docs,
        lambda batch: {
            "doc_id": batch["doc_id"],
            "votes": label_fns.vote(batch["text"]),
        },
        "doc_id bigint, votes bigint",
    )
    votes_df = settle(votes_df.join(labels, "doc_id", "left"))
    label_model, posteriors = _fit_vote_posteriors(votes_df, label_fns.names)

    posteriors = spark.createDataFrame(posteriors, "votes bigint, posterior double")
    sample_df = bounded_sample(votes_df, max_examples).join(
        broadcast(posteriors), "votes"
    )
    targets = sample_df.select(
        "doc_id", coalesce("target", "posterior").alias("target")
    )
    train_df = _drop_near_duplicates(docs.join(broadcast(targets), "doc_id"))
    lexicons = [*label_fns.listed, *mine_lexicons(train_df, max_entries)]
    weights = _fit_classifier(train_df, lexicons)
    return ToxicityModel(
        lexicons, weights[:-1], weights[-1], label_fns.names, label_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is toxic.

    Null or empty text scores the same as text with no lexicon matches. All rows are preserved,
    identical texts get identical scores, and an existing ``score`` column is overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: model_bc.value.score(texts), "score double"
    )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash value with a document that has a lower ``doc_id``.

    Otherwise every word in a heavily duplicated toxic text would be learned as a toxic term.
    """
    sample_df = settle(sample_df.repartition(_SAMPLE_PARTITIONS, "doc_id").distinct())
    minhashes_df = map_texts(
        sample_df, _compute_minhashes, "doc_id bigint, min_hash bigint"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("min_hash"))
    duplicate_ids = (
        minhashes_df.withColumn("first", min_doc_id)
        .filter("doc_id > first")
        .select("doc_id")
    )
    return sample_df.join(broadcast(settle(duplicate_ids)), "doc_id", "left_anti")


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    terms = split_terms(batch["text"])
    starts, shingles = terms.ngrams(5)
    text_offsets = np.flatnonzero(mark_run_starts(terms.owners[starts]))
    seeds = np.arange(_NUM_MINHASHES, dtype=np.uint64)
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), text_offsets) for seed in seeds
    ]
    return {
        "doc_id": batch["doc_id"].take(
            np.tile(terms.owners[starts[text_offsets]], _NUM_MINHASHES)
        ),
        "min_hash": np.concatenate(minhashes).view(np.int64),
    }


def _fit_vote_posteriors(
    votes_df: DataFrame, label_fn_names: list[str]
) -> tuple[LabelModel, pa.Table]:
    """Fit the label model and return it with the posterior for each observed vote combination.

    Only counts per combination are collected to the driver, and twenty labelling functions produce
    at most 2**20 combinations.
    """
    vote_counts = votes_df.groupBy("votes", "target").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("target", "ascending")])
    bitmasks = vote_counts["votes"].to_numpy()
    votes = (bitmasks[:, None] >> np.arange(len(label_fn_names)) & 1).astype(np.int8)
    is_strong_signal = np.array([name not in TONE_PATTERNS for name in label_fn_names])
    initial_posteriors = np.where(votes[:, is_strong_signal].any(axis=1), 0.95, 0.001)
    counts = vote_counts["count"].to_numpy()
    labels = vote_counts["target"].to_numpy()
    model = fit_label_model(votes, counts, labels, initial_posteriors)
    distinct_mask = mark_run_starts(bitmasks)
    posteriors = {
        "votes": bitmasks[distinct_mask],
        "posterior": model.posterior(votes[distinct_mask]),
    }
    return model, pa.table(posteriors)


def _active_features(
    lexicons: Sequence[Lexicon], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted nonzero (text, feature) indices; a lexicon's thresholds precede its entries."""
    terms = split_terms(texts)
    packed_indices, offset = [], 0
    for lexicon in lexicons:
        matched, entry_ids = lexicon.hits(terms)
        hits = terms.count_per_text(matched)[:, None]
        meets_threshold = np.hstack(
            [hits >= _HIT_THRESHOLDS, hits > _RATIO_THRESHOLDS * terms.counts[:, None]]
        )
        rows, threshold_ids = np.nonzero(meets_threshold)
        packed_indices.append((rows << 32) + offset + threshold_ids)
        packed_indices.append(
            (terms.owners[matched] << 32) + offset + _NUM_THRESHOLDS + entry_ids
        )
        offset += _NUM_THRESHOLDS + len(lexicon.index.keys)
    return np.divmod(np.unique(np.concatenate(packed_indices)), 1 << 32)


def _fit_classifier(train_df: DataFrame, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Fit a ridge logistic regression on the soft ``target``; return weights, intercept last."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        rows, features = _active_features(lexicons, batch["text"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {"features": to_list_array(features, offsets), "target": batch["target"]}

    features_df = map_texts(
        train_df, extract_features, "features array<bigint>, target double"
    )
    groups = features_df.groupBy("features").agg(count("*"), F.sum("target")).toArrow()
    features, offsets = from_list_array(groups["features"])
    counts = groups[1].to_numpy()
    positives = groups[2].to_numpy()

    num_weights = (
        sum(_NUM_THRESHOLDS + len(lexicon.index.keys) for lexicon in lexicons) + 1
    )
    design = np.zeros((len(groups), num_weights), np.float32)
    design[np.repeat(np.arange(len(groups)), np.diff(offsets)), features] = design[
        :, -1
    ] = 1
    weights = np.zeros(num_weights)
    for _ in range(_NEWTON_STEPS):
        p = sigmoid(design @ weights)
        gradient = (counts * p - positives) @ design + _L2_PENALTY * weights
        hessian = (design.T * (counts * p * (1 - p)).astype(np.float32)) @ design
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(num_weights), gradient
        )
    return weights
