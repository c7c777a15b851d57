from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, source string, key string, fp string, row_key string, suffix string, n_chars int"
LONG = " ".join(f"word{i % 977}" for i in range(40_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and extra columns named like inner ones."""
    texts = [(None, "no id here"), (1, None), (2, ""), (3, " \t\n "), (4, LONG), (5, "same row"), (5, "same row"), (6, "é 😀 ñ")]
    return spark.createDataFrame([(i, t, "a/b", "k", "f", "r", "s", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
