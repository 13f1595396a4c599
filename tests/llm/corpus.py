"""Helpers for building small test corpora. All words, texts and URLs are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopsignals.llm.tables import SCHEMAS
from tests.helpers import create_df, to_arrow

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_WORDS) + 1))
)

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = "score label row id size count shard key host rank kept slot weight lang_pred".split()


def words(seed: object, num_words: int) -> list[str]:
    return random.Random(str(seed)).choices(
        _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate a deterministic text of ``num_words`` words, split into sentences and lines."""
    tokens = words(seed, num_words)
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(
        s + sep for s, sep in zip(sentences, itertools.cycle("  \n"))
    ).strip()


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with out-of-vocabulary tokens."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def labels(spark: SparkSession, rows: Iterable[tuple[int, int | None]]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label int", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, ordered by the first column (the ID)."""
    return df.orderBy(df.columns[0]).toArrow()[name].to_pylist()


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 34 !!",
    "Ünï cödé\u00a0ÀB 漢字かな 😀 e\u0301 \x00 “quoted” İ",
    "a b c a b c a b c\nline\r\nline\nline\n\n \n \nline\r",
    generate_text("very long", 250_000),
    "x" * 40_000,
]
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1), "en", "web", 1),
    (1, generate_text(1), "en", "web", 1),
    (None, generate_text("no id"), None, None, None),
    *((2 + index, text, "de", "odd", 0) for index, text in enumerate(EDGE_CASE_TEXTS)),
]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "no scheme", "<p>loose"),
    (3, "no scheme", "<p>loose"),
    (
        None,
        "https://a.example/" + "😀x" * 20_000,
        f"<article><p>{generate_text('long page', 200_000)}",
    ),
]
