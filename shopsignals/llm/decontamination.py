"""Detect benchmark contamination in a corpus, including paraphrased items.

Benchmark passages are indexed in a latent semantic space, and every document passage is searched
against them by cosine similarity. Each candidate is then verified at the word level, using the
longest common subsequence (LCS) of the item and a document window around the hit, and whether that
window contains the item's answer. Matching ignores case and punctuation. The corpus is scanned
three times and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shopsignals.llm.latent_index import LatentIndex, build_index, build_passage_table
from shopsignals.llm.passages import (
    PASSAGE_TERMS,
    Passages,
    cosine_similarities,
    compute_idf,
)
from shopsignals.llm.steps import filter_documents_by_id, settle, text_hash
from shopsignals.llm.tasks import Columns, clean_text, map_texts
from shopsignals.llm.training import bounded_sample
from shopsignals.llm.words import Spans, split_terms
from shopsignals.plans.joins import union_by_name

_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, near_word bigint, cosine double, lcs_share double, "
    "answer_found boolean, text_hash bigint"
)
_COMPARISON_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    A document passage and an item passage must have a cosine similarity of at least
    ``min_cosine``. At least ``copy_share`` of the item's words must then occur in order within a
    window 1.5 times the item's length, or ``paraphrase_share`` if the answer is also present. At
    least ``min_words`` words must match, so shorter items are never flagged. If an item has no
    answer, its last ``answer_words`` words are used instead, as in a completion task.
    """

    min_cosine: float = 0.25
    copy_share: float = 0.6
    paraphrase_share: float = 0.45
    min_words: int = 8
    answer_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    rank: int = 128,
    max_fit_docs: int = 1000,
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return a row for each document and each benchmark item (``item_id``, ``text``) it leaks.

    Each row has both ids and describes the best match: its position ``near_word``, its TF-IDF
    ``cosine``, its ``lcs_share`` of the item's words and ``answer_found``. Ties go to the earliest
    match. ``text_hash`` identifies the text when a document id is null or not unique.

    IDF weights are computed over the whole corpus. The latent space has ``rank`` dimensions and is
    fitted on the items and at most ``max_fit_docs`` documents. A benchmark larger than
    ``index_bytes`` is sharded, and the corpus is searched once per shard.

    Null and empty texts never match. Items are deduplicated, but duplicate documents each produce
    their own rows. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    answer = clean_text(answer_column) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"), clean_text(), answer.alias("answer")
    )
    items = settle(items.distinct())

    idf = compute_idf(docs)
    sampled_ids = broadcast(bounded_sample(docs.select("doc_id"), max_fit_docs))
    background = build_passage_table(
        docs.join(sampled_ids, "doc_id", "left_semi").distinct()
    )

    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")) + 8)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    leaks = []
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        table = shard.toArrow()
        passages = Passages(table["text"].combine_chunks())
        index = build_index(
            passages.buckets,
            union_by_name(build_passage_table(shard), background),
            idf,
            rank,
        )
        leaks.append(
            _detect_leaks(docs, _LeakDetector(table, passages, index, thresholds))
        )
    return union_by_name(*leaks)


def decontaminate(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove ``leaks`` from ``docs``. A clean text is kept even if it shares an id with a leak."""
    return filter_documents_by_id(docs, leaks, keep=False)


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _detect_leaks(docs: DataFrame, detector: _LeakDetector) -> DataFrame:
    broadcast_detector = docs.sparkSession.sparkContext.broadcast(detector)
    hashed_docs = docs.select("*", text_hash())
    return map_texts(
        hashed_docs, lambda batch: broadcast_detector.value.leaks(batch), _LEAK_SCHEMA
    )


class _LeakDetector:
    """Matches documents against one indexed shard of the benchmark."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        index: LatentIndex,
        thresholds: ContaminationThresholds,
    ) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._answers = split_terms(items["answer"].combine_chunks())
        self._passages = passages
        self._index = index
        self._evidence = thresholds

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        passages = Passages(batch["text"])
        best_matches: dict[tuple[int, int], tuple[float, bool, int, float]] = {}
        for (doc_idx, item_idx, start), cosine in sorted(
            self._candidates(passages).items()
        ):
            best_score = best_matches.get((doc_idx, item_idx), (0.0, False))[:2]
            if best_score == (1.0, True):
                continue
            score = max(
                self._matches(
                    _get_word_hashes(passages.terms, doc_idx), item_idx, start
                ),
                default=best_score,
            )
            if score > best_score:
                best_matches[doc_idx, item_idx] = (*score, max(start, 0), cosine)
        match_cols = ("lcs_share", "answer_found", "near_word", "cosine")
        return {
            "doc_id": [batch["doc_id"][doc_idx].as_py() for doc_idx, _ in best_matches],
            "text_hash": [
                batch["text_hash"][doc_idx].as_py() for doc_idx, _ in best_matches
            ],
            "item_id": [self._item_ids[item_idx] for _, item_idx in best_matches],
            **{
                name: [row[i] for row in best_matches.values()]
                for i, name in enumerate(match_cols)
            },
        }

    def _candidates(self, passages: Passages) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (document, item, estimated start word)."""
        item_passages = self._passages
        min_cosine = self._evidence.min_cosine
        candidates: dict[tuple[int, int, int], float] = {}
        for hits in self._index.search(passages, min_cosine):
            for offset in range(0, len(hits[0]), _COMPARISON_BATCH_SIZE):
                doc_hits, item_hits = (
                    indices[offset : offset + _COMPARISON_BATCH_SIZE]
                    for indices in hits
                )
                exact_cosines = cosine_similarities(
                    passages.buckets[doc_hits],
                    item_passages.buckets[item_hits],
                    self._index.idf,
                )
                starts = passages.offsets[doc_hits] - item_passages.offsets[item_hits]
                keys = np.column_stack(
                    [passages.owners[doc_hits], item_passages.owners[item_hits], starts]
                )
                is_similar = exact_cosines >= min_cosine
                for key, cosine in zip(
                    map(tuple, keys[is_similar].tolist()),
                    exact_cosines[is_similar].tolist(),
                ):
                    candidates[key] = max(cosine, candidates.get(key, 0.0))
        return candidates

    def _matches(
        self, doc_words: np.ndarray, item_idx: int, start: int
    ) -> Iterator[tuple[float, bool]]:
        """Yield (LCS share, answer found) for windows near ``start`` that meet the thresholds."""
        thresholds = self._evidence
        item_words = _get_word_hashes(self._passages.terms, item_idx)
        answer = _get_word_hashes(self._answers, item_idx)
        if not len(answer):
            answer = item_words[-thresholds.answer_words :]
        padding = len(item_words) // 2
        min_start = max(start - PASSAGE_TERMS - padding, 0)
        for window_start in range(
            min_start, max(start + PASSAGE_TERMS, 1), padding // 2 + 1
        ):
            window_end = window_start + len(item_words) + padding
            num_matched = lcs_length(
                item_words.tolist(), doc_words[window_start:window_end].tolist()
            )
            answer_found = (
                answer.tobytes()
                in doc_words[
                    window_start : window_end + padding + len(answer)
                ].tobytes()
            )
            min_share = (
                thresholds.paraphrase_share if answer_found else thresholds.copy_share
            )
            if num_matched >= max(thresholds.min_words, min_share * len(item_words)):
                yield num_matched / len(item_words), answer_found


def _get_word_hashes(terms: Spans, text_idx: int) -> np.ndarray:
    return terms.hashes[terms.bounds[text_idx] : terms.bounds[text_idx + 1]]
