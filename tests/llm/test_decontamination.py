"""Test that decontamination detects exact and paraphrased leaks and keeps clean documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopsignals.llm.decontamination import lcs_length, decontaminate, find_leaks
from shopsignals.llm.latent_index import build_index, build_passage_table
from shopsignals.llm.passages import PADDING, Passages, cosine_similarities, compute_idf
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    collect_column,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [generate_text(f"item {n}", 15 + n % 70) for n in range(120)]
CLEAN_TEXTS = [generate_text(f"clean {n}", 300) for n in range(300)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", list(enumerate(items)))


def make_contaminated_text(passage: str, seed: int) -> str:
    return f"{generate_text(f'before {seed}', seed % 97)} {passage} {generate_text(f'after {seed}', seed % 41)}"


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(100):
        left, right = (rng.choices(range(4), k=rng.randrange(90)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_token in left:
            prev_row = row[:]
            for j, right_token in enumerate(right):
                row[j + 1] = (
                    prev_row[j] + 1
                    if left_token == right_token
                    else max(row[j], prev_row[j + 1])
                )

        assert lcs_length(left, right) == row[-1]


def test_idf_counts_every_passage(spark):
    buckets = Passages(pa.array(CLEAN_TEXTS)).buckets
    passage_freqs = Counter(
        bucket for row in buckets.tolist() for bucket in set(row) - {PADDING}
    )

    idf = compute_idf(documents(spark, CLEAN_TEXTS))

    expected = [
        np.log((len(buckets) + 2) / (count + 1)) for count in passage_freqs.values()
    ]
    assert idf[list(passage_freqs)] == pytest.approx(expected, rel=1e-5)


def test_latent_search_has_high_recall_against_brute_force(spark):
    texts = [
        make_contaminated_text(replace_words(item, n, len(item.split()) // 8), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    docs = documents(spark, texts + CLEAN_TEXTS)
    idf = compute_idf(docs)
    item_buckets = Passages(pa.array(BENCHMARK_ITEMS)).buckets
    doc_passages = Passages(pa.array(texts))
    expected = {
        (row, target)
        for row, passage in enumerate(doc_passages.buckets)
        for target in np.flatnonzero(
            cosine_similarities(
                np.tile(passage, (len(item_buckets), 1)), item_buckets, idf
            )
            >= 0.45
        )
    }

    passage_table = build_passage_table(benchmark(spark)).union(
        build_passage_table(docs)
    )
    hits = build_index(item_buckets, passage_table, idf, rank=96).search(
        doc_passages, 0.3
    )

    retrieved = {pair for batch in hits for pair in zip(*batch)}
    assert len(retrieved & expected) >= 0.95 * len(expected) > 300
    assert len(retrieved) < 0.02 * len(item_buckets) * len(doc_passages.buckets)


@pytest.mark.parametrize("index_bytes", [1 << 22, 15_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, index_bytes):
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(".", " —"),
        lambda item: replace_words(item, 0, len(item.split()) // 5),
        lambda item: item.replace(". ", ", that is, "),
    ]
    texts = [
        make_contaminated_text(perturbations[n % 4](item), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    fragments = [
        make_contaminated_text(" ".join(item.split()[:6]), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    docs = with_conflicting_columns(documents(spark, texts + fragments + CLEAN_TEXTS))

    leaks = find_leaks(
        docs, with_conflicting_columns(benchmark(spark)), index_bytes=index_bytes
    )

    assert collect_sorted_rows(
        leaks.select("doc_id", "item_id")
    ) == collect_sorted_rows((n, n) for n in range(len(BENCHMARK_ITEMS)))


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_text("question", 40)
    paraphrase = replace_words(question, 1, 19)
    items = create_df(
        spark, "item_id bigint, text string, gold string", [(7, question, "Forty-two")]
    )
    texts = [
        make_contaminated_text(f"{paraphrase} It is forty two.", 64),
        make_contaminated_text(paraphrase, 64),
        *CLEAN_TEXTS,
    ]

    leaks = find_leaks(documents(spark, texts), items, answer_column="gold")

    assert collect_sorted_rows(leaks.select("doc_id", "item_id", "answer_found")) == [
        (0, 7, True)
    ]


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 300_000)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[1]),
    ]
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [*rows, (4, CLEAN_TEXTS[0]), (4, CLEAN_TEXTS[0])],
    )
    docs = with_conflicting_columns(docs)

    decontaminated = decontaminate(
        docs, find_leaks(docs, benchmark(spark, [*BENCHMARK_ITEMS[:2], None, "", "ba"]))
    )

    assert decontaminated.columns == docs.columns
    assert collect_column(decontaminated, "doc_id") == [1, 2, 4, 4]


def test_keeps_clean_documents_sharing_duplicate_or_null_id_with_leak(spark):
    clean_rows = [(1, CLEAN_TEXTS[0]), (None, CLEAN_TEXTS[1]), (None, None)]
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(1, BENCHMARK_ITEMS[0]), (None, BENCHMARK_ITEMS[1]), *clean_rows],
    )

    decontaminated = decontaminate(
        docs, find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS[:2]))
    )

    assert collect_sorted_rows(decontaminated) == collect_sorted_rows(clean_rows)
