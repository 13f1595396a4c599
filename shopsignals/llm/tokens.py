"""Exact tokenisation of arbitrarily long texts using overlap resynchronisation.

Long texts are split into overlapping chunks, distributed across the cluster and encoded with
offsets. Adjacent chunks are merged at the first pre-token boundary they share in their overlap,
after which they provably match the full text's encoding (see ``byte_bpe``). If any overlap has no
such boundary, the text is retried with wider overlaps, eventually as a single chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    try_element_at,
)

from shopsignals.llm.byte_bpe import ByteBpe
from shopsignals.llm.steps import join_narrow, settle
from shopsignals.llm.tasks import Columns, clean_text, map_texts
from shopsignals.plans.joins import union_by_name
from shopsignals.session import get_shuffle_partitions

_GROWTH_FACTOR = 8
_TEXT_BATCH_BYTES = 8 << 20
_CHUNK_SCHEMA = "row bigint, start bigint, is_last boolean"


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    with_ids: bool = False,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and optionally ``token_ids``.

    Tokens match the ``tokenizers`` library's output for the full ``text``: nothing is added, padded
    or truncated, and special token strings are encoded as those tokens. Null text is treated as
    empty. Each input row yields one output row, including duplicates and rows with null IDs. Other
    columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_file))
    texts = docs.select(col("doc_id").cast("bigint"), clean_text())
    texts = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    fits_one_chunk = length("text") <= chunk_chars + overlap_chars
    results = [_encode_whole(texts.filter(fits_one_chunk), encoder_bc, with_ids)]

    # Materialise long texts so the generated row IDs, which distinguish duplicate doc_ids, are stable.
    pending_df = settle(
        texts.filter(~fits_one_chunk).withColumn("row", monotonically_increasing_id())
    )
    while not pending_df.isEmpty():
        chunks = _split_into_chunks(pending_df, chunk_chars, overlap_chars)
        merged_df = settle(
            _merge_chunks(_encode_chunks(chunks, encoder_bc, overlap_chars), with_ids)
        )
        aligned_df = pending_df.drop("text").join(merged_df.filter("aligned"), "row")
        results.append(aligned_df.select(results[0].columns))
        unaligned_df = merged_df.filter(~col("aligned")).select("row")
        if unaligned_df.isEmpty():
            break
        pending_df = join_narrow(pending_df, unaligned_df, ["row"], "left_semi")
        overlap_chars *= _GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return union_by_name(*results)


def _encode_whole(texts: DataFrame, encoder_bc: Broadcast, with_ids: bool) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder_bc.value.encode_all(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": pc.list_value_length(ids),
            "n_chunks": np.ones(len(ids), np.int64),
            "token_ids": ids,
        }

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, n_chunks bigint"
    if with_ids:
        schema += ", token_ids array<int>"
    return map_texts(texts, encode_batch, schema, piece_bytes=_TEXT_BATCH_BYTES)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    window_chars = chunk_chars + overlap_chars

    def split_batch(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (
                row_id,
                start,
                start + window_chars >= len(text),
                text[start : start + window_chars],
            )
            for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        ]
        return dict(zip(("row", "start", "is_last", "text"), zip(*chunks)))

    chunks = map_texts(
        texts.select("row", "text"), split_batch, f"{_CHUNK_SCHEMA}, text string"
    )
    return chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )


def _encode_chunks(
    chunks: DataFrame, encoder_bc: Broadcast, overlap_chars: int
) -> DataFrame:
    """Encode each chunk to ``ids``, and map the boundaries in its overlaps to token offsets."""

    def encode_chunk(start: int, text: str) -> tuple[list, list, list]:
        ids, char_offsets, token_offsets = encoder_bc.value.encode_with_boundaries(text)
        remaining_chars = len(text) - char_offsets
        head, tail = (
            list(
                zip(
                    (start + char_offsets[in_overlap]).tolist(),
                    token_offsets[in_overlap].tolist(),
                )
            )
            for in_overlap in (
                char_offsets < overlap_chars,
                (encoder_bc.value.guard <= remaining_chars)
                & (remaining_chars <= overlap_chars),
            )
        )
        return ids, head, tail

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        columns = batch.to_pydict()
        ids, heads, tails = zip(*map(encode_chunk, columns["start"], columns["text"]))
        return {
            **columns,
            "size": list(map(len, ids)),
            "ids": ids,
            "head": heads,
            "tail": tails,
        }

    schema = f"{_CHUNK_SCHEMA}, size int, ids array<int>, head map<bigint,int>, tail map<bigint,int>"
    return map_texts(chunks, encode_batch, schema)


def _merge_chunks(encoded_df: DataFrame, with_ids: bool) -> DataFrame:
    """Merge each text's chunks at shared boundaries; ``aligned`` means every overlap has one."""
    window = Window.partitionBy("row").orderBy("start")
    shared_boundaries = array_intersect(
        map_keys("tail"), map_keys(lead("head").over(window))
    )
    boundaries_df = encoded_df.withColumn("seam", array_min(shared_boundaries))
    token_start = coalesce(try_element_at("head", lag("seam").over(window)), lit(0))
    token_end = coalesce(try_element_at("tail", "seam"), "size")
    ranges_df = boundaries_df.withColumn("first", token_start).withColumn(
        "count", token_end - col("first")
    )

    agg_exprs = [
        bool_and(col("is_last") | col("seam").isNotNull()).alias("aligned"),
        F.sum("count").alias("n_tokens"),
        count("*").alias("n_chunks"),
    ]
    if with_ids:
        token_slice = struct(
            "start", F.slice("ids", col("first") + 1, col("count")).alias("ids")
        )
        agg_exprs.append(
            flatten(sort_array(collect_list(token_slice))["ids"]).alias("token_ids")
        )
    return ranges_df.groupBy("row").agg(*agg_exprs)
