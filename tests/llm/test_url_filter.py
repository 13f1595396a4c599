"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shopsignals.llm.queries import URL_RULES
from shopsignals.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    compute_log_ratios,
)
from tests.helpers import assert_rows, get_executed_plan, create_df
from tests.llm.corpus import collect_column, with_conflicting_columns, words

URL_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", ALLOW),
    "http://planet/": ("planet", "/", None, None),
    "example.net/": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    )


def witten_bell_probability(training_ngrams: list[str], ngram: str) -> float:
    p = 1 / 256
    for length in range(1, len(ngram) + 1):
        context = ngram[-length:-1]
        next_chars = Counter(
            seen[-1] for seen in training_ngrams if seen[-length:-1] == context
        )
        if next_chars:
            p = (next_chars[ngram[-1]] + len(next_chars) * p) / (
                next_chars.total() + len(next_chars)
            )
    return p


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_rules(pages(spark, URL_RULE_CASES), URL_RULES).drop("page_id")

    assert_rows(result, [(url, *expected) for url, expected in URL_RULE_CASES.items()])


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(ALLOW, "a.example", "/"), Rule(BLOCK, "a.example", "/")]

    assert collect_column(
        apply_rules(pages(spark, ["http://a.example/"]), rules), "verdict"
    ) == [BLOCK]


def test_log_ratios_match_reference_witten_bell_smoothing(spark):
    allowed = ["abc", "abd", "abc", "xbc"]
    blocked = ["abd", "zzd", "a😀c"]
    rows = [(ngram, False, True) for ngram in allowed] + [
        (ngram, True, True) for ngram in blocked
    ]
    rows += [(ngram, None, True) for ngram in ("qbd", "qqq")] + [("abc", True, False)]

    result = compute_log_ratios(
        create_df(spark, "gram string, bad boolean, teaches boolean", rows), 2
    )

    ngrams = {ngram for ngram, *_ in rows}
    expected = [
        (
            g,
            math.log(
                witten_bell_probability(blocked, g)
                / witten_bell_probability(allowed, g)
            ),
        )
        for g in ngrams
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_unmatched_urls_are_classified_by_character_model(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("shopsignals.llm.steps.BROADCAST_ROWS", broadcast_rows)
    names = words("hosts", 100)
    urls = [
        f"http://{name}-casino.{n}.spam.test/win/{n}" for n, name in enumerate(names)
    ]
    urls += [
        f"https://{name}.library.test/articles/{n}" for n, name in enumerate(names)
    ]
    urls += [
        "http://zu-casino.77.example/win/1",
        "https://zu.library.example/articles/1",
    ] * 2
    rules = [Rule(BLOCK, "spam.test", "/"), Rule(ALLOW, "library.test", "/")]

    result = filter_urls(pages(spark, urls), rules)

    assert (
        collect_column(result, "verdict")
        == [BLOCK] * 100 + [ALLOW] * 100 + [BLOCK, ALLOW] * 2
    )
    assert not re.search("EvalPython|InPandas|InArrow", get_executed_plan(result))


def test_only_rules_block_without_examples_of_both_classes(spark):
    urls = [f"http://{n}.net/" for n in range(20)] + ["http://1.org/", None]

    result = filter_urls(pages(spark, urls), URL_RULES)

    assert collect_column(result, "verdict")[19:] == [BLOCK, ALLOW, ALLOW]
