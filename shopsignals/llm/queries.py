"""Queries that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sort_array,
)

from shopsignals.llm.decontamination import find_leaks
from shopsignals.llm.jaccard_join import jaccard_classes
from shopsignals.llm.language import fit_languages, identify_languages
from shopsignals.llm.lattice import PieceTrie
from shopsignals.llm.main_text import extract_main_text
from shopsignals.llm.mixing import mix_sources, temperature_weights
from shopsignals.llm.quality_model import fit_quality_model, score_quality
from shopsignals.llm.quality_rules import apply_quality_rules, fit_quality_rules
from shopsignals.llm.tables import read_labels, read_table
from shopsignals.llm.tokens import tokenize
from shopsignals.llm.toxicity import fit_toxicity, score_toxicity
from shopsignals.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
BLOCK_CHARACTERS = 8192
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    trie = PieceTrie.from_rank_file(_tokenizer_path(tokenizer_dir, PIECE_FILE))
    model = fit_languages(docs.filter(~_is_held_out()), trie)
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = tokenize(docs, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum LCS ratio."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    joined_df = docs.select("doc_id").join(
        leaks_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return joined_df.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_blocks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "toxic")
    model = fit_toxicity(docs.filter(~_is_held_out()), labels.filter(~_is_held_out()))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split.

    The only metadata feature is the text size bucket, so no language or source is directly favoured.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "quality").filter(~_is_held_out())
    size_bucket = floor(log2(coalesce(octet_length("text"), lit(0)) + 1))
    model = fit_quality_model(docs, labels, metadata=[size_bucket])
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    return apply_quality_rules(docs, rules).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule, if any."""
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash", "leads"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position each document's characters in a corpus-sized mix that upweights small sources."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id", "source", length("text").cast("bigint").alias("n_chars")
    )
    size_col = col("n_chars")
    return mix_sources(
        sizes_df, temperature_weights(sizes_df, size_col), size_col, BLOCK_CHARACTERS
    )


def _is_held_out() -> Column:
    """Flag the holdout split: a deterministic third of the documents, excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_held_out(), "score", predicted)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
