"""Tests for the built-in corpus queries on sample, edge-case and empty corpora."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from shopsignals.llm import plain_sql, queries
from shopsignals.llm.tables import SCHEMAS, read_table
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_PAGES,
    generate_text,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

ROW_PRESERVING_QUERIES = {
    queries.document_languages: EDGE_CASE_DOCUMENTS,
    queries.token_counts: EDGE_CASE_DOCUMENTS,
    queries.benchmark_contamination: EDGE_CASE_DOCUMENTS,
    queries.page_texts: EDGE_CASE_PAGES,
    queries.toxicity_scores: EDGE_CASE_DOCUMENTS,
    queries.quality_scores: EDGE_CASE_DOCUMENTS,
    queries.quality_verdicts: EDGE_CASE_DOCUMENTS,
    queries.url_verdicts: EDGE_CASE_PAGES,
    queries.near_duplicate_classes: EDGE_CASE_DOCUMENTS,
}
REFERENCE_SQL = {
    queries.quality_verdicts: plain_sql.RULE_STATISTICS_SQL,
    queries.url_verdicts: plain_sql.MATCHING_URL_RULES_SQL,
    queries.near_duplicate_classes: plain_sql.SHINGLE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def outcomes(spark, odd_corpus, empty_corpus):
    """Run each query on the edge-case and empty corpora, concurrently to save time."""

    def run_query(query, corpus_dir: str) -> pa.Table:
        return query(spark, corpus_dir).toArrow()

    cases = itertools.product(
        [*ROW_PRESERVING_QUERIES, queries.source_mix], (odd_corpus, empty_corpus)
    )
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_preserves_edge_case_rows_without_unexpected_nulls(outcomes, odd_corpus, query):
    result = outcomes[query, odd_corpus].result()

    assert_rows(result.select([0]), [row[:1] for row in ROW_PRESERVING_QUERIES[query]])
    nullable_columns = {"doc_id", "page_id", "url", "rule", "component_id"}
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns


@pytest.mark.parametrize("query", [*ROW_PRESERVING_QUERIES, queries.source_mix])
def test_empty_corpus_returns_no_rows(outcomes, empty_corpus, query):
    assert len(outcomes[query, empty_corpus].result()) == 0


def test_session_config_is_unchanged(spark, outcomes):
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_shop, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{medium_shop}/{name}.parquet'")
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))

    assert_rows(query(spark, medium_shop).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.95),
    ],
)
def test_held_out_accuracy(spark, medium_shop, query, table, is_right, least):
    held_out = query(spark, medium_shop).filter("held_out")

    joined = held_out.join(read_table(spark, medium_shop, table), "doc_id")

    assert joined.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_scores],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, tmp_path_factory, query
):
    def compute_scores(flipped_ids: set[int]) -> list[tuple]:
        label_rows = [(n, (n % 4 == 0) ^ (n in flipped_ids)) for n in range(60)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[
                (n, generate_text(n, 9), f"l{label}", f"s{len(flipped_ids)}", 0)
                for n, label in label_rows
            ],
            labels=[(n, int(label), int(label)) for n, label in label_rows],
        )
        return collect_sorted_rows(
            query(spark, corpus_dir).select("doc_id", "held_out", F.round("score", 5))
        )

    baseline = compute_scores(set())

    assert (
        compute_scores({doc_id for doc_id, held_out, _ in baseline if held_out})
        == baseline
    )
