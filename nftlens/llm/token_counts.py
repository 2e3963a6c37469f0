"""Token counts of whole texts without shuffling pre-tokens.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each one
alone, so the count of a text is the sum over its pre-tokens.  Tasks look the
counts up in two tiers: a broadcast table of frequent pre-tokens, and a cache
in each worker that remembers what it had to encode.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nftlens.llm import tokenizer_cache
from nftlens.llm.arrow_text import utf8_buffer
from nftlens.session import ship_package

#: How byte-level BPE vocabularies of this family cut texts into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: UTF-8 lead byte of U+0600.  Below it, every version of Unicode in use agrees
#: on what is a letter, a number or white space.
SETTLED_BEFORE = 0xD8

LONGEST_KEPT = 64
CACHE_ENTRIES = 400_000

COUNTS = T.StructType([
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("over_limit", T.BooleanType()),
])


class PieceCounts(dict):
    """Tokens per pre-token.  Starts as the broadcast table; misses are
    encoded and kept, and a full cache falls back to the table."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.model = frequent, tokenizer_cache.load(definition).model

    def __missing__(self, piece: str) -> int:
        n = len(self.model.tokenize(tokenizer_cache.byte_level(piece.encode())))
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


@lru_cache(maxsize=2)
def _piece_counts(definition: str, frequent: tuple[tuple[str, int], ...]) -> PieceCounts:
    return PieceCounts(definition, dict(frequent))


def _plain_special(definition: str) -> list[str]:
    return [t["content"] for t in json.loads(definition)["added_tokens"]]


def count_batches(batches: Iterator[pa.RecordBatch], definition: str,
                  frequent: tuple[tuple[str, int], ...], limit: int) -> Iterator[pa.RecordBatch]:
    """Batches whose last column is the text, with the counts in its place."""
    tokenizer, counts = tokenizer_cache.load(definition), _piece_counts(definition, frequent)
    special, split = _plain_special(definition), regex.compile(PRE_TOKENS).findall
    count = counts.__getitem__
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        data, bounds = utf8_buffer(column)
        settled = np.add.accumulate(np.r_[0, data >= SETTLED_BEFORE])
        settled = settled[bounds[1:]] == settled[bounds[:-1]]
        tokens = np.zeros(len(column), np.int64)
        for i, text in enumerate(column):
            text = text.as_py() or ""
            if settled[i] and not any(s in text for s in special):
                tokens[i] = sum(map(count, split(text)))
            else:
                tokens[i] = len(tokenizer.encode(text, add_special_tokens=False).ids)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.diff(bounds)), pa.array(tokens),
             pa.array(tokens > limit)],
            names=[*batch.schema.names[:-1], *COUNTS.names])


def frequent_pieces(docs: DataFrame, text_col: str, definition: str, entries: int,
                    sample_rows: int, seed: int = 7) -> tuple[tuple[str, int], ...]:
    """The most frequent pre-tokens of a sample of about ``sample_rows`` texts
    with their token counts.  They only save work: any table gives the same
    results."""
    rows = docs.count()
    if not rows:
        return ()
    counts = Counter()
    split = regex.compile(PRE_TOKENS).findall
    sample = docs.select(text_col).sample(min(1.0, sample_rows / rows), seed)
    for row in sample.toLocalIterator():
        counts.update(p for p in split(row[0] or "") if len(p) <= LONGEST_KEPT)
    fresh = PieceCounts(definition, {})
    return tuple((piece, fresh[piece]) for piece, _ in counts.most_common(entries))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512, entries: int = 30_000,
                 sample_rows: int = 1_000) -> DataFrame:
    """``id_col``, UTF-8 bytes, tokens and whether the tokens exceed ``limit``,
    for every row of ``docs``.

    Counts are those of the tokenizer for the whole text, without added begin
    or end tokens.  A null text is empty (0 bytes, 0 tokens); repeated rows
    and repeated or null ids are counted row by row; an empty table gives an
    empty result; other columns are ignored.  Characters on which Unicode
    versions may disagree, and texts with special tokens written out, go
    through the tokenizer whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    frequent = frequent_pieces(docs, text_col, definition, entries, sample_rows)
    shared = spark.sparkContext.broadcast((definition, frequent))
    narrow = docs.select(id_col, text_col)
    return narrow.mapInArrow(lambda b: count_batches(b, *shared.value, limit),
                             T.StructType([narrow.schema[0], *COUNTS.fields]))
