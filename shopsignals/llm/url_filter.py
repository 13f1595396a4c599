"""Rule-based URL filtering, with character-level language models as a fallback.

URLs matched by a rule are used to train two variable-order Markov models, one on allowed URLs and
one on blocked URLs. Witten-Bell smoothing interpolates between context lengths, giving a longer
context more weight the more often it was observed. A URL's score is its per-character
log-likelihood ratio of the block model to the allow model. Counting, smoothing and scoring are all
implemented as joins and aggregations.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from shopsignals.llm.steps import join_narrow, settle, uniform
from shopsignals.llm.training import find_best_threshold
from shopsignals.plans.joins import lookup

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    The host follows the first ``://`` and is lower-cased (ASCII only); the path ends before ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, and block rules win ties. If no rule matches, rule and verdict are null.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = array(lit(rule.host + rule.path), lit(rule.verdict))
        return when(host_matches & col("path").startswith(rule.path), outcome)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    max_context: int = 4,
    calibration_fraction: float = 0.2,
) -> DataFrame:
    """Return the output of ``apply_rules`` with a ``score`` and a ``verdict`` for every row.

    A ``calibration_fraction`` of the distinct rule-matched URLs is held out to tune the threshold
    above which a URL is blocked; a score equal to the threshold is allowed. If the held-out set is
    missing either class, the threshold is 0. If the training set is missing either class, the
    models cannot be compared and all unmatched URLs are allowed.

    A null URL is scored as an empty string. Duplicate rows are preserved in the output but
    deduplicated for training. Other columns of ``pages`` are ignored.
    """
    text = lower(coalesce("url", lit("")))
    rule_results = apply_rules(pages, rules).withColumn("key", unhex(md5(text)))
    distinct_urls = rule_results.groupBy("key", text.alias("text")).agg(
        F.max(col("verdict") == BLOCK).alias("bad")
    )
    urls = settle(
        distinct_urls.withColumn("teaches", uniform("key") >= calibration_fraction)
    )

    ngrams = urls.select(
        "key",
        "bad",
        "teaches",
        _explode_char_ngrams(col("text"), max_context).alias("gram"),
    )
    log_ratios = settle(compute_log_ratios(ngrams, max_context))
    scored_ngrams = join_narrow(ngrams, log_ratios, ["gram"], "inner")
    scores = settle(
        scored_ngrams.groupBy("key", "bad", "teaches").agg(
            avg("log_ratio").alias("score")
        )
    )

    labelled_df = scores.filter(col("bad").isNotNull())
    threshold = math.inf
    if labelled_df.filter("teaches").select("bad").distinct().count() == 2:
        threshold = find_best_threshold(
            labelled_df.filter(~col("teaches")), resolution=0.01, default=0.0
        )
    predicted_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    scored_pages = lookup(rule_results, scores.select("key", "score"), ["key"])
    return scored_pages.withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    ).drop("key")


def compute_log_ratios(ngrams: DataFrame, max_context: int) -> DataFrame:
    """Compute the block-to-allow ``log_ratio`` for each distinct ``gram``.

    The ratio compares the two models' probabilities of the last character given its context. Only
    training rows (``teaches``) are counted, and ``bad`` selects the model they count towards.
    """
    counts = settle(
        ngrams.groupBy("gram").agg(
            count_if(col("teaches") & ~col("bad")).alias(ALLOW),
            count_if(col("teaches") & col("bad")).alias(BLOCK),
        )
    )
    lengths = explode(sequence(lit(1), lit(max_context + 1)))
    suffixes = counts.withColumn("length", lengths).withColumn(
        "ending", right("gram", "length")
    )
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    )
    suffix_counts = suffix_counts.withColumn(
        "context", left("ending", length("ending") - 1)
    )
    context_stats = suffix_counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in (ALLOW, BLOCK)),
    )
    suffix_stats = lookup(suffix_counts, context_stats, ["context"]).drop("context")

    levels = lookup(
        suffixes.select("gram", "length", "ending"), suffix_stats, ["ending"]
    )
    level = struct("length", *suffix_stats.drop("ending").columns)
    ngram_levels = levels.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )
    return ngram_levels.select(
        "gram",
        log(_smoothed_probability(BLOCK) / _smoothed_probability(ALLOW)).alias(
            "log_ratio"
        ),
    )


def _smoothed_probability(label: str) -> Column:
    """Return the Witten-Bell smoothed probability under the model for ``label``.

    The more distinct characters follow a context, the more weight the lower-order estimate gets.
    """

    def interpolate(lower_order: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        n_distinct = level[f"{label}_kinds"]
        return coalesce(
            try_divide(level[label] + n_distinct * lower_order, total + n_distinct),
            lower_order,
        )

    return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _explode_char_ngrams(text: Column, max_context: int) -> Column:
    """Emit one n-gram per character, plus one for the end marker, in a single pass over the text."""
    padded = concat(lit(_START * max_context), text, lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_context + 1}}}))."))
    )
