"""Tables and texts shared by the tests of this folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "documents.parquet"))


@pytest.fixture
def odd_texts(spark):
    """Made-up rows: null, empty, blank, very long, repeated, null id, and an
    extra column whose name an operator may want for itself."""
    long = " ".join(f"word{i % 7000} and, more" for i in range(30_000))
    texts = [None, "", " \n\t ", long, "the same text twice", "the same text twice", "a" * 200_000,
             "Ünïcode – “quotes” 漢字 مرحبا \u001c x", "double  spaces   and\r\n\x0b\x0c breaks \n\n end ",
             "<|endoftext|> inside <|startoftext|>text", "it's we'll ,'s O'Neil.", "ÉCOLE, Straße. İstanbul K"]
    rows = [(i if i != 5 else None, t, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long")
