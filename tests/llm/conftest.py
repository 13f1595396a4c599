"""Fixtures for tokenizer files and the edge-case and empty corpora."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_PAGES, write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        pages=EDGE_CASE_PAGES,
        labels=[
            (1, 1, 0),
            (1, 0, None),
            (2, None, 1),
            (7, 1, 0),
            (8, 0, 0),
            (None, 1, 1),
        ],
        benchmark=[
            (1, None),
            (None, EDGE_CASE_DOCUMENTS[0][1]),
            (2, ""),
            (3, "short"),
            (3, "short"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
