"""Tests that each corpus pipeline stage removes the documents it targets. All texts are synthetic."""

from __future__ import annotations

import corpus_pipeline
from shopsignals.llm.steps import settle
from shopsignals.llm.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_column,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("item", 40)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    bad_docs = {
        "toxicity": {
            200 + n: f"{generate_text(-n)} You stupid idiot." for n in range(1, 30)
        },
        "quality_rules": {
            300 + n: generate_text(-n - 50).replace(" ", " ### ") for n in range(30)
        },
        "jaccard_join": {
            400: generate_text(1),
            401: replace_words(generate_text(2, 120), 0, 1),
        },
        "decontamination": {500: f"{generate_text('host')}\n{BENCHMARK_ITEM}"},
    }
    bad_docs["quality_rules"] |= {350: None, 351: "Too short."}
    texts = {n: generate_text(n) for n in range(200)}
    for cases in bad_docs.values():
        texts |= cases
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", f"s{n % 2}", 0) for n, text in texts.items()],
        labels=[(n, int(n // 100 != 3), int(n // 100 == 2)) for n in texts if n % 3],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    docs = input_docs = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents")
    )

    *filters, (_, mix) = corpus_pipeline.STAGES
    for name, stage in filters:
        ids_before = set(collect_column(docs, "doc_id"))
        docs = settle(stage(spark, docs, corpus_dir))
        assert ids_before - set(collect_column(docs, "doc_id")) == bad_docs[name].keys()
        assert docs.select(
            CONFLICTING_COLUMNS
        ).distinct().collect() == input_docs.select(CONFLICTING_COLUMNS).take(1)

    spans = mix(spark, docs, corpus_dir).collect()
    positions = [(span.slot, span.slot_offset) for span in spans]
    assert positions == sorted(positions) and len({span.doc_id for span in spans}) > 190
    assert all(
        span.text == texts[span.doc_id][span.span_start : span.span_end]
        for span in spans
    )


def test_every_stage_handles_edge_case_rows(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")

    outputs = {
        name: stage(spark, docs, odd_corpus) for name, stage in corpus_pipeline.STAGES
    }

    assert outputs["toxicity"].count() == docs.count()
    assert set(collect_column(outputs["quality_rules"], "doc_id")) <= {None, 1, 8}
    assert collect_column(outputs["jaccard_join"], "doc_id") == [None, *range(1, 10)]
    assert collect_column(outputs["decontamination"], "doc_id") == [None, *range(2, 10)]
    assert not {2, 3} & set(collect_column(outputs["mixing"], "doc_id"))


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
