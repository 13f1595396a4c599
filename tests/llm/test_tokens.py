"""Tests that chunked tokenization exactly matches tokenizing the whole text."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from shopsignals.llm.tokens import tokenize
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Strings whose tokens are most likely to change next to a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endof",
        "'ll",
        "'",
        "s",
        "re",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
    ),
    *(
        "\u00a0",
        "\u0085",
        "\u2003",
        "é",
        "e\u0301",
        "漢字",
        "😀",
        "123",
        "!!",
        "word",
        "aaaaaaa",
    ),
    *(".", ",", "×", "í", "жук"),
]


@pytest.fixture(scope="module")
def file(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


def encode_unchunked(tokenizer_path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("chunk", "overlap"), [(23, 19), (64, 40), (5000, 100)])
def test_chunked_tokenization_matches_unchunked(spark, file, chunk, overlap):
    texts = [
        "".join(random.Random(n).choices(EDGE_CASE_FRAGMENTS, k=n)) for n in range(250)
    ]

    result = tokenize(documents(spark, texts), file, True, chunk, overlap)

    assert collect_column(result, "token_ids") == encode_unchunked(file, texts)


def test_counts_are_exact_for_edge_case_and_long_texts(spark, file):
    result = tokenize(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), file)

    assert collect_column(result, "n_tokens") == list(
        map(len, encode_unchunked(file, EDGE_CASE_TEXTS))
    )
    assert collect_column(result, "n_bytes") == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    assert max(collect_column(result, "n_chunks")) > 20


def test_overlap_widens_only_when_needed(spark, file):
    texts = [
        generate_text(1, 400)[:1600],
        generate_text(2, 100)[:400] + "z" * 400 + generate_text(3, 200)[:800],
    ]

    result = tokenize(
        documents(spark, texts), file, True, chunk_chars=100, overlap_chars=50
    )

    assert collect_column(result, "token_ids") == encode_unchunked(file, texts)
    baseline_chunks, long_word_chunks = collect_column(result, "n_chunks")
    assert baseline_chunks == 16 > long_word_chunks


def test_rows_with_duplicate_or_null_ids_are_not_merged(spark, file):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, "short"),
    ]
    token_counts = map(len, encode_unchunked(file, [text for _, text in rows]))

    result = tokenize(
        create_df(spark, "doc_id bigint, text string", rows), file, False, 200, 60
    )

    assert_rows(
        result.select("doc_id", "n_tokens"),
        zip([doc_id for doc_id, _ in rows], token_counts),
    )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(documents(spark, ["a"]), str(tokenizer_dir / "word_bpe_49k.json"))
