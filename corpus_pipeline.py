"""Build a training mix from raw documents: filter, deduplicate, decontaminate and interleave.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the ``labels`` and
``benchmark`` tables, and is fitted on and applied to the full output of the previous stage. The
first four return a subset of their input rows, with all columns unchanged. Run the pipeline with

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shopsignals.llm.decontamination import decontaminate, find_leaks
from shopsignals.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from shopsignals.llm.mixing import mix_sources, temperature_weights
from shopsignals.llm.quality_rules import apply_quality_rules, fit_quality_rules
from shopsignals.llm.queries import BLOCK_CHARACTERS, TOXICITY_THRESHOLD
from shopsignals.llm.steps import materialise_and_clean_up
from shopsignals.llm.tables import read_labels, read_table
from shopsignals.llm.toxicity import fit_toxicity, score_toxicity
from shopsignals.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null or empty texts and duplicate rows are kept."""
    model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null or empty texts and rows that fail the quality rules. Duplicates are kept."""
    rules = fit_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    return apply_quality_rules(_wrap_rows(docs), rules).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts with no words are kept.
    """
    return deduplicate_by_class(
        docs, materialise_and_clean_up(spark, partial(jaccard_classes, docs))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out rows that leak a benchmark item. Null or empty texts and duplicates are kept."""
    return decontaminate(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream: ordered ``text`` spans packed into one block per ``slot``.

    The total length matches ``docs``; small sources are upsampled and large ones downsampled. Null
    and empty texts are excluded, and a null source is treated as a separate source.
    """
    text_length = length("text")
    weights = temperature_weights(docs, text_length)
    spans = mix_sources(docs, weights, text_length, BLOCK_CHARACTERS, cut_column="text")
    span_length = col("span_end") - col("span_start")
    packed_spans = spans.filter(col("slot").isNotNull()).withColumn(
        "n_chars", span_length
    )
    return packed_spans.orderBy("slot", "slot_offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so operators can't overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def main() -> None:
    """Write the training mix of a data folder to a new folder."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder to create for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
