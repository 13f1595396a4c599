"""Shared training utilities: label cleaning, sampling, array aggregation and threshold tuning."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, floor

from shopsignals.llm.steps import uniform
from shopsignals.llm.tasks import (
    arrow_schema,
    from_list_array,
    ship_package,
    to_list_array,
    to_table,
)

_BLOCK_VALUES = 1 << 14


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values. Conflicts resolve to 1."""
    valid_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``doc_id`` hashes. ``df`` should be narrow."""
    id_hash = uniform("doc_id")
    # Pre-filter so that each task does not emit a full ``size`` rows for the global limit.
    candidates = df.filter(id_hash < (2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(id_hash, *df.columns).limit(size)


def sample_documents(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labelled documents and join them with their ``labels``."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return docs.join(broadcast(bounded_sample(matched_labels, size)), "doc_id")


def sum_over_shards(
    df: DataFrame, shard_fn: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``shard_fn`` to each ``shard`` of a bounded sample and sum the resulting arrays.

    The arrays are summed block by block on the executors, so only the total is collected.
    """
    schema = "block int, values array<float>"
    fields = arrow_schema(schema)

    def compute_blocks(shard: pa.Table) -> pa.Table:
        values = shard_fn(shard).astype(np.float32).ravel()
        offsets = np.append(np.arange(0, len(values), _BLOCK_VALUES), len(values))
        return to_table(
            {
                "block": np.arange(len(offsets) - 1),
                "values": to_list_array(values, offsets),
            },
            fields,
        )

    def sum_block(partials: pa.Table) -> pa.Table:
        values, offsets = from_list_array(partials["values"])
        total = (
            values.reshape(len(partials), -1)
            .sum(axis=0, dtype=np.float64)
            .astype(np.float32)
        )
        return to_table(
            {
                "block": partials["block"][:1].to_pylist(),
                "values": to_list_array(total, offsets[:2]),
            },
            fields,
        )

    ship_package(df.sparkSession)
    blocks = df.groupBy("shard").applyInArrow(compute_blocks, schema)
    totals = (
        blocks.groupBy("block")
        .applyInArrow(sum_block, schema)
        .toArrow()
        .sort_by("block")
    )
    if not len(totals):
        return np.zeros(shape, np.float32)
    return from_list_array(totals["values"])[0].reshape(shape)


def find_best_threshold(
    scored_df: DataFrame, resolution: float, default: float
) -> float:
    """Return the ``score`` threshold that minimises errors when higher scores predict ``bad``.

    All rows are used, but only a histogram with bin width ``resolution`` is collected, so scores
    must lie in a bounded range. Ties are broken by the widest gap between bins, and the threshold
    is the midpoint of that gap. Returns ``default`` unless both classes are present.
    """
    bins = scored_df.select(
        floor(col("score") / resolution).alias("bin"), "bad"
    ).groupBy("bin")
    histogram = sorted(bins.agg(count_if(~col("bad")), count_if("bad")).collect())
    if not any(n_good for _, n_good, _ in histogram) or not any(
        n_bad for _, _, n_bad in histogram
    ):
        return default
    error_delta, candidates = 0, []
    next_bins = [bin_id for bin_id, _, _ in histogram[1:]] + [histogram[-1][0] + 1]
    for (bin_id, n_good, n_bad), next_bin in zip(histogram, next_bins):
        error_delta += n_bad - n_good
        candidates.append((error_delta, bin_id - next_bin, (bin_id + 1 + next_bin) / 2))
    return min(candidates)[2] * resolution


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
