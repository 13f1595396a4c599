"""Split texts into overlapping passages of hashed terms and compute TF-IDF weights."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.tasks import Columns, map_texts, pieces
from shopsignals.llm.words import positions_within_groups, concat_ranges, split_terms

# Passages are sliding windows that span two strides and advance by one.
PASSAGE_STRIDE = 16
PASSAGE_TERMS = 2 * PASSAGE_STRIDE
# Number of term hash buckets. One extra zero-weight bucket pads short passages.
NUM_BUCKETS = PADDING = 1 << 20


class Passages:
    """Overlapping passages for a batch of complete texts.

    ``owners`` holds each passage's text index and ``offsets`` the position of its first term.
    Passage ``i`` consists of rows ``first_halves[i]`` and ``first_halves[i] + 1`` of ``halves``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.terms = split_terms(texts)
        lengths = self.terms.counts
        passage_counts = np.where(
            lengths > 0, np.maximum((lengths - 1) // PASSAGE_STRIDE, 1), 0
        )
        text_starts = np.cumsum(passage_counts + 1) - passage_counts - 1
        stream = np.full((passage_counts + 1).sum() * PASSAGE_STRIDE, PADDING, np.int32)
        stream[concat_ranges(text_starts * PASSAGE_STRIDE, lengths)] = (
            self.terms.hashes & np.uint64(NUM_BUCKETS - 1)
        )
        self.halves = stream.reshape(-1, PASSAGE_STRIDE)
        self.first_halves = concat_ranges(text_starts, passage_counts)
        self.owners = np.repeat(np.arange(len(texts)), passage_counts)
        self.offsets = positions_within_groups(passage_counts) * PASSAGE_STRIDE

    @cached_property
    def buckets(self) -> np.ndarray:
        """The sorted term bucket IDs, with one row per passage."""
        rows = np.hstack(
            [self.halves[self.first_halves], self.halves[self.first_halves + 1]]
        )
        rows.sort(axis=1)
        return rows


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF weight of each bucket over all passages in ``docs``."""

    def count_passages(batch: pa.RecordBatch) -> Columns:
        counts = np.zeros(NUM_BUCKETS + 1, np.int64)
        for chunk in pieces(batch["text"], 1 << 20):
            buckets = Passages(batch["text"][chunk]).buckets
            np.add.at(
                counts, buckets[_is_first_occurrence(buckets) & (buckets != PADDING)], 1
            )
            # Count padding once per passage, so its bucket holds the total and gets zero weight.
            counts[PADDING] += len(buckets)
        return {"bucket": np.flatnonzero(counts), "passages": counts[counts > 0]}

    schema = "bucket bigint, passages bigint"
    partial_counts = map_texts(
        docs.select("text"), count_passages, schema, piece_bytes=1 << 30
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    frequencies = np.ones(NUM_BUCKETS + 1)
    frequencies[totals["bucket"].to_numpy()] += totals["passages"].to_numpy()
    weights = np.log((frequencies[PADDING] + 1) / frequencies).astype(np.float32)
    weights[PADDING] = 0
    return weights


def tfidf_norms(buckets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    # The n-th occurrence of a term (zero-based) increases its squared frequency by 2n + 1.
    columns = np.arange(PASSAGE_TERMS, dtype=np.int8)
    prior_counts = columns - np.maximum.accumulate(
        columns * _is_first_occurrence(buckets), axis=1
    )
    weights = idf.take(buckets)
    return np.sqrt(np.einsum("ij,ij->i", weights, weights * (2 * prior_counts + 1)))


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the exact row-wise TF-IDF cosine similarity between two arrays of passages."""
    matches = (left[:, :, None] == right[:, None, :]).sum(axis=2, dtype=np.int8)
    return (matches * idf[left] ** 2).sum(axis=1) / (
        tfidf_norms(left, idf) * tfidf_norms(right, idf)
    )


def _is_first_occurrence(buckets: np.ndarray) -> np.ndarray:
    mask = np.ones(buckets.shape, bool)
    np.not_equal(buckets[:, 1:], buckets[:, :-1], out=mask[:, 1:])
    return mask
