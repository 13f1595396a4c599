"""Score document quality with a factorisation machine over word, structure and metadata features.

Pairwise interactions let a feature's effect depend on other features: a high digit ratio may be
normal in one kind of document and indicate low quality in another. Training uses parameter mixing:
each shard of the sample updates the current parameters in its own task, and the results are
averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from shopsignals.llm.factorisation import SparseRows, run_adagrad, compute_margins
from shopsignals.llm.steps import settle
from shopsignals.llm.tasks import (
    Columns,
    from_list_array,
    map_texts,
    to_list_array,
    with_text_columns,
)
from shopsignals.llm.text_stats import measure, shares
from shopsignals.llm.training import (
    clean_labels,
    sample_documents,
    sigmoid,
    sum_over_shards,
)
from shopsignals.llm.words import split_terms

# Features are indexed in this order: structure, hashed metadata, hashed words.
_STRUCTURE_SLOTS = 1 << 7
_METADATA_SLOTS = 1 << 12
_WORD_SLOTS = 1 << 16
# A statistic activates one indicator feature for each bin edge it meets or exceeds. Every text has
# length >= 0, so that feature acts as the intercept.
_RATIO_BIN_EDGES = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.45, 0.65, 0.9])
_LENGTH_BIN_EDGES = np.array(
    [0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 1024, 4096]
)
_INDICATOR_VALUE = 0.5

_SHARDS, _BATCH_ROWS, _MIN_BATCHES = 8, 64, 16


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine parameters and the columns or expressions used as metadata features."""

    parameters: np.ndarray
    metadata: Sequence[Column | str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    factors: int = 8,
    epochs: int = 4,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train on at most ``max_examples`` documents; ``labels`` has ``doc_id`` and ``label``.

    ``metadata`` columns are categorical, with null as a separate category. Null labels are ignored,
    and null text is treated as empty. With no training examples, the model always scores 0.5.
    """
    inputs = docs.select(col("doc_id").cast("bigint"), "text", _hash_metadata(metadata))
    sample = sample_documents(inputs, clean_labels(labels), max_examples)
    schema = "doc_id bigint, label int, features array<int>, values array<float>"
    examples = settle(map_texts(sample, _build_examples, schema))
    examples = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(_SHARDS)))
    n_examples = examples.count()

    shape = (1 + factors, _STRUCTURE_SLOTS + _METADATA_SLOTS + _WORD_SLOTS)
    parameters = np.zeros(shape, np.float32)
    if n_examples:
        parameters[1:] = np.random.default_rng(0).normal(0, 0.01, parameters[1:].shape)
        for epoch in range(epochs):
            parameters = _sum_shard_parameters(examples, parameters, epoch) / n_examples
    return QualityModel(parameters, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted from the full ``text`` and metadata.

    Null text is treated as empty. All rows are preserved, identical rows get identical scores, and
    an existing ``score`` column is replaced.
    """
    parameters = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
        return {
            "score": sigmoid(
                compute_margins(parameters.value, featurise(texts, metadata))
            )
        }

    return with_text_columns(
        docs, score_batch, "score double", _hash_metadata(model.metadata)
    )


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one sparse feature row per text, with word features normalised to unit L2 norm."""
    stats = measure(texts)
    ratio_flags = (shares(stats)[:, :, None] >= _RATIO_BIN_EDGES).reshape(
        len(texts), -1
    )
    structure_rows, structure_features = np.nonzero(
        np.hstack([stats["n_words"][:, None] >= _LENGTH_BIN_EDGES, ratio_flags])
    )

    categories, offsets = from_list_array(metadata)
    category_rows = np.repeat(np.arange(len(texts)), np.diff(offsets))

    terms = split_terms(texts)
    buckets = terms.hashes.view(np.int64) & _WORD_SLOTS - 1
    flat_indices, term_counts = np.unique(
        terms.owners * _WORD_SLOTS + buckets, return_counts=True
    )
    word_rows, word_buckets = np.divmod(flat_indices, _WORD_SLOTS)

    rows = np.concatenate([structure_rows, category_rows, word_rows])
    features = np.concatenate(
        [
            structure_features,
            _STRUCTURE_SLOTS + categories % _METADATA_SLOTS,
            _STRUCTURE_SLOTS + _METADATA_SLOTS + word_buckets,
        ]
    )
    indicators = np.full(len(structure_features) + len(categories), _INDICATOR_VALUE)
    values = np.concatenate(
        [indicators, np.sqrt(term_counts / terms.counts[word_rows])], dtype=np.float32
    )
    order = np.argsort(rows, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(rows)))
    return SparseRows(features[order].astype(np.int32), values[order], offsets)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<bigint>").alias("metadata")


def _build_examples(batch: pa.RecordBatch) -> Columns:
    rows = featurise(batch["text"], batch["metadata"])
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "features": to_list_array(rows.features, rows.bounds),
        "values": to_list_array(rows.values, rows.bounds),
    }


def _sum_shard_parameters(
    examples: DataFrame, parameters: np.ndarray, epoch: int
) -> np.ndarray:
    """Train each shard for one epoch and sum the resulting parameters, weighted by row count."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)

    def train_shard(shard: pa.Table) -> np.ndarray:
        shard = shard.sort_by("doc_id")
        rows = SparseRows(
            from_list_array(shard["features"])[0], *from_list_array(shard["values"])
        )
        n_batches = max(_MIN_BATCHES, -(-len(shard) // _BATCH_ROWS))
        order = np.random.default_rng(epoch).permutation(len(shard))
        batches = np.resize(order, (n_batches, min(_BATCH_ROWS, len(shard))))
        labels = shard["label"].to_numpy()
        return len(shard) * run_adagrad(
            broadcast_params.value, rows, labels, batches, rate=0.2 / (1 + epoch)
        )

    weighted_sum = sum_over_shards(examples, train_shard, parameters.shape)
    broadcast_params.destroy()
    return weighted_sum
