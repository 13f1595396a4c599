"""Tests for main text extraction on synthetic pages: markup rules, suffix arrays, host templates."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shopsignals.llm.html_blocks import CHROME, split_blocks
from shopsignals.llm.main_text import extract_main_text
from shopsignals.llm.suffix_array import find_shared_runs, build_suffix_array
from shopsignals.llm.tables import SCHEMAS
from tests.helpers import assert_rows, get_executed_plan, create_df
from tests.llm.corpus import (
    EDGE_CASE_PAGES,
    collect_column,
    with_conflicting_columns,
    words,
)

MARKUP_CASES = {
    "<p>a &amp;\n b&#33; &lt;p&gt;</p><p> c<b>d</b>&nbsp;e<br>f": [
        "a & b! <p>",
        "cd e",
        "f",
    ],
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a": ["a"],
    "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>e</footer>": [
        "a"
    ],
    "<div class='cookieNotice'>c</div><div id=ad-1>d</div><div class=shadow>a</div>": [
        "a"
    ],
    "<p>a<span hidden>h</span><span class=ad>d</span> b<p style='display: none'>c": [
        "a b"
    ],
    "<p>x</p><article><header><h1>T</h1><p>by</header><p>a</article>": ["T", "a"],
    "<article><p>a<article>reply</article><section id=comments>c</section></article>": [
        "a"
    ],
    "<article><h1>T</h1></article><article>a longer teaser</article>": ["T"],
    "<h1>Site</h1><main><h1>T</h1><article class=has-comments>a</article></main>": [
        "T",
        "a",
    ],
    "<form class=left-sidebar><h1>T</h1><p>a</p><nav>n</nav></form>": ["T", "a"],
    "<div>x</div><main><ul><li>a<li>b</ul><p><a href=/>menu</a></main>": ["a", "b"],
    "</div><p><b>a<p>b</i><![odd]><table><tr><td>c<td>d": ["a", "b", "c", "d"],
    "<div>" * 20_000 + "a": ["a"],
}


def generate_line(seed: object, count: int = 25) -> str:
    return " ".join(words(seed, count))


def extract_texts(spark, pages: list[tuple[str, str]], **options) -> list[str]:
    rows = [(n, f"https://{host}/{n}", html) for n, (host, html) in enumerate(pages)]
    pages_df = with_conflicting_columns(create_df(spark, SCHEMAS["pages"], rows))
    return collect_column(extract_main_text(pages_df, **options), "text")


@pytest.mark.parametrize("case", range(len(MARKUP_CASES)))
def test_markup_rules_exclude_boilerplate(case):
    html, expected = list(MARKUP_CASES.items())[case]

    assert [
        block.text for block in split_blocks(html) if block.region != CHROME
    ] == expected


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 2), (1, 2), (300, 1), (500, 2), (500, 9)]
)
def test_suffix_array_and_shared_runs_match_brute_force(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = rng.integers(alphabet, size=size)
    page_ids = np.sort(rng.integers(9, size=size))
    stream = tokens.tolist()
    starts = [i for i in range(size - 3) if page_ids[i] == page_ids[i + 3]]
    run_page_pairs = {(tuple(stream[i : i + 4]), page_ids[i]) for i in starts}
    expected = Counter(run for run, _ in run_page_pairs)

    assert build_suffix_array(tokens).tolist() == sorted(
        range(size), key=lambda i: stream[i:]
    )
    actual = zip(*find_shared_runs(tokens, page_ids, 4))
    assert {
        tuple(stream[i : i + 4]): page_count for i, page_count in actual
    } == expected


@pytest.mark.parametrize("shard_pages", [500, 2])
def test_removes_repeated_host_template_regardless_of_sharding(spark, shard_pages):
    def build_page(n: int) -> str:
        rare = f"<div>{generate_line('on three pages')}</div>" if n < 3 else ""
        dated = f"<div>{generate_line('legal', 12)} day {n} {generate_line('terms', 12)}</div>"
        return f"<div>{generate_line('welcome')}</div><div>{generate_line(n, 60)}</div>{rare}{dated}"

    pages = [("big.example", build_page(n)) for n in range(40)]
    pages.append(
        (
            "other.example",
            f"<div>{generate_line('welcome')}</div><div>{generate_line('own')}</div>",
        )
    )

    *host_texts, other_host_text = extract_texts(spark, pages, shard_pages=shard_pages)

    assert host_texts == [generate_line(n, 60) for n in range(40)]
    assert other_host_text == f"{generate_line('welcome')}\n{generate_line('own')}"


def test_removes_article_blocks_only_if_on_nearly_all_pages(spark):
    bodies = [
        [generate_line(n, 40), *[generate_line("quotation")] * (n < 6)]
        for n in range(20)
    ]
    footer = f"<p>{generate_line('please share')}</article>"
    pages = [
        ("a.example", "<article><p>" + "<p>".join(body) + footer) for body in bodies
    ]

    assert extract_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_duplicate_pages_keep_their_text(spark):
    pages = [
        ("a.example", f"<article><p>{generate_line(1)}</article>"),
        ("b.example", f"<p>{generate_line(2)}"),
    ] * 9

    assert extract_texts(spark, pages) == [generate_line(1), generate_line(2)] * 9


def test_returns_one_row_per_edge_case_page(spark):
    long_text = " ".join(EDGE_CASE_PAGES[-1][2].removeprefix("<article><p>").split())

    result = extract_main_text(create_df(spark, SCHEMAS["pages"], EDGE_CASE_PAGES))

    expected = [(1, ""), (2, ""), (3, "loose"), (3, "loose"), (None, long_text)]
    assert_rows(result.select("page_id", "text"), expected)


def test_pages_are_parsed_and_shuffled_once(spark):
    pages = create_df(
        spark,
        SCHEMAS["pages"],
        [(n, "http://a.example", generate_line(0)) for n in range(5)],
    )

    plan = get_executed_plan(extract_main_text(pages))

    assert len(re.findall(r"ReusedExchange \[[^\]]*stream", plan)) == 2
