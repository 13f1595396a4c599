"""Latent semantic search over a set of passages, using a distributed randomised SVD.

The matrix has an L2-normalised TF-IDF row for each indexed passage and each passage in a corpus
sample, with both groups weighted equally. Its top singular vectors are computed by randomised
subspace iteration (Halko, Martinsson and Tropp, 2011): executors multiply their rows by the
current basis, and only the tall-skinny product is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shopsignals.llm.passages import (
    NUM_BUCKETS,
    PADDING,
    PASSAGE_TERMS,
    Passages,
    tfidf_norms,
)
from shopsignals.llm.steps import settle
from shopsignals.llm.tasks import Columns, from_list_array, map_texts, to_list_array
from shopsignals.llm.training import sum_over_shards

# The matrix has a column for each indexed term and for this many of the most frequent corpus terms.
_COMMON_TERMS = 4096
_OVERSAMPLING, _POWER_STEPS, _SHARDS = 16, 2, 8
# Block sizes, in rows, for matrix multiplication.
_GATHER_ROWS, _SEARCH_ROWS = 512, 2048


@dataclass(frozen=True)
class LatentIndex:
    """Each occurrence of term ``b`` adds ``term_vectors[row_of_bucket[b]]`` to a latent vector."""

    idf: np.ndarray
    row_of_bucket: np.ndarray
    term_vectors: np.ndarray
    indexed: np.ndarray

    def search(
        self, passages: Passages, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, indexed passage) with cosine similarity >= ``threshold``.

        A passage nearly orthogonal to the latent space has no meaningful direction in it, so its
        norm is clamped to at least the norm of the indexed passage it is compared with.
        """
        half_vectors = _sum_rows(
            self.term_vectors, self.row_of_bucket.take(passages.halves)
        )
        vectors = (
            half_vectors[passages.first_halves]
            + half_vectors[passages.first_halves + 1]
        )
        vectors /= tfidf_norms(passages.buckets, self.idf)[:, None]
        for target_start in range(0, len(self.indexed), _SEARCH_ROWS):
            targets = self.indexed[target_start : target_start + _SEARCH_ROWS]
            target_norms = np.linalg.norm(targets, axis=1)
            for query_start in range(0, len(vectors), _SEARCH_ROWS):
                queries = vectors[query_start : query_start + _SEARCH_ROWS]
                dot_products = queries @ targets.T
                candidates = np.flatnonzero(dot_products >= threshold * target_norms**2)
                rows, columns = np.divmod(candidates, len(targets))
                cutoffs = (
                    threshold
                    * target_norms[columns]
                    * np.linalg.norm(queries, axis=1)[rows]
                )
                is_match = dot_products[rows, columns] >= cutoffs
                yield query_start + rows[is_match], target_start + columns[is_match]


def build_passage_table(texts: DataFrame) -> DataFrame:
    """Return one row per passage with its ``buckets`` and a uniform ``weight`` that sums to 1."""

    def split_passages(batch: pa.RecordBatch) -> Columns:
        buckets = Passages(batch["text"]).buckets.ravel()
        return {
            "buckets": to_list_array(
                buckets, np.arange(0, len(buckets) + 1, PASSAGE_TERMS)
            )
        }

    passages = settle(
        map_texts(
            texts.select("text").repartition(_SHARDS),
            split_passages,
            "buckets array<int>",
        )
    )
    return passages.withColumn("weight", lit(1 / max(passages.count(), 1)))


def build_index(
    indexed: np.ndarray, passages: DataFrame, idf: np.ndarray, rank: int
) -> LatentIndex:
    """Index the ``indexed`` passages in a latent space fitted to ``build_passage_table`` output."""
    frequent_terms = np.argsort(idf[:NUM_BUCKETS], kind="stable")[:_COMMON_TERMS]
    vocabulary = np.setdiff1d(np.union1d(indexed, frequent_terms), [PADDING])
    bucket_to_row = np.full(NUM_BUCKETS + 1, len(vocabulary), np.int32)
    bucket_to_row[vocabulary] = np.arange(len(vocabulary))
    weights = np.append(idf[vocabulary], np.float32(0))[:, None]

    shards = passages.withColumn("shard", pmod(F.hash("buckets"), lit(_SHARDS)))
    shape = (len(weights), rank + _OVERSAMPLING)
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(product)[0]
        product = weights * _gram_product(shards, weights * basis, bucket_to_row, idf)

    eigvals, eigvecs = np.linalg.eigh(basis.T.astype(float) @ product)
    top_k = np.flatnonzero(eigvals > 1e-5 * eigvals[-1])[-rank:]
    # Divide by the singular values so that the few stop-word components do not dominate. Clip them
    # first, since amplifying components weaker than one indexed passage would mask its signal.
    singular_values = np.sqrt(eigvals[top_k].clip(min=1 / max(len(indexed), 1)))
    term_vectors = weights * (
        basis @ (eigvecs[:, top_k] / singular_values).astype(np.float32)
    )
    vectors = (
        _sum_rows(term_vectors, bucket_to_row[indexed])
        / tfidf_norms(indexed, idf)[:, None]
    )
    return LatentIndex(idf, bucket_to_row, term_vectors, vectors)


def _gram_product(
    shards: DataFrame, factor: np.ndarray, bucket_to_row: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute ``C.T @ D @ C @ factor`` for term counts ``C`` and ``D = diag(weight / norm**2)``."""
    broadcast_arrays = shards.sparkSession.sparkContext.broadcast(
        (factor, bucket_to_row, idf)
    )

    def multiply(shard: pa.Table) -> np.ndarray:
        matrix, row_indices, weights = broadcast_arrays.value
        buckets = from_list_array(shard["buckets"])[0].reshape(-1, PASSAGE_TERMS)
        terms = row_indices[buckets].astype(np.int64)
        scales = shard["weight"].to_numpy() / tfidf_norms(buckets, weights) ** 2
        projections = _sum_rows(matrix, terms).T * scales
        term_weights = (projection.repeat(PASSAGE_TERMS) for projection in projections)
        return np.column_stack(
            [np.bincount(terms.ravel(), w, len(matrix)) for w in term_weights]
        )

    product = sum_over_shards(shards, multiply, factor.shape)
    broadcast_arrays.destroy()
    return product


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _GATHER_ROWS):
        block = slice(start, start + _GATHER_ROWS)
        for column in indices[block].T:
            sums[block] += matrix.take(column, axis=0)
    return sums
