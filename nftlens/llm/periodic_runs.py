"""Runs of words that repeat with a period, as broken generators and copied
boilerplate leave them.

Two equal words that lie ``q`` words apart are a match on diagonal ``q``, and a
stretch with period ``q`` is an unbroken series of matches.  The words are read
once, in order: each adds to the match length of the diagonal of its earlier
occurrence, and a diagonal that breaks off with enough matches is a run.

A frequent word has many earlier occurrences, and hardly any begins a run.  So
words are looked up together with those that follow: in grams of 16 words for
periods up to 16, of 32 for periods up to 32, and so on.  A run holds its period
three times or more, so it matches on at least one whole gram.  Within a run the
nearest earlier occurrence of a gram lies exactly the smallest period before it:
two shorter distances would give the run a shorter period.  One diagonal for
each size of gram is therefore all there is to follow, and a text of n words
takes about n log n steps, even if it is one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.llm.arrow_text import ngrams, owners, runs, slices, span_hashes
from nftlens.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3
FIRST_GRAM = 16

RUN_COLUMNS = (T.StructType().add("n_words", "long")
               .add("runs", T.ArrayType(T.StructType().add("start", "long").add("length", "long")
                                        .add("period", "long")))
               .add("collapsed_text", "string"))
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

#: White space between words: the space and the control characters from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def follow_diagonals(places: np.ndarray, lags: np.ndarray, gram: int) -> Iterator[tuple[int, int, int]]:
    """Runs as (start, length, period), from the grams that occurred before and
    the distances to their earlier occurrences, in the order of the text."""
    lag = matched = last = 0
    for place, back in zip(places.tolist(), lags.tolist()):
        if back == lag and place == last + 1:
            matched += 1
        else:
            if matched + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                yield last + gram - matched - lag, matched + lag, lag
            lag, matched = back, gram
        last = place
    if matched + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
        yield last + gram - matched - lag, matched + lag, lag


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), sorted."""
    if len(words) < LEAST_WORDS:
        return []
    known: dict[bytes, int] = {}
    names = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    found, size = [], 1
    while size <= FIRST_GRAM or LEAST_PERIODS * (size // 2 + 1) <= len(words):
        if size >= FIRST_GRAM:
            order = np.argsort(names, kind="stable")
            again = names[order[1:]] == names[order[:-1]]
            lags = np.zeros(len(names), np.int64)
            lags[order[1:][again]] = (order[1:] - order[:-1])[again]
            shortest = size // 2 + 1 if size > FIRST_GRAM else 1
            places = np.flatnonzero((lags >= shortest) & (lags <= size))
            found += follow_diagonals(places, lags[places], size)
        # A gram of twice the size is a pair of grams.
        names = np.unique(names[:-size] * len(words) + names[size:], return_inverse=True)[1]
        size *= 2
    return sorted(found)


def without_repeats(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, with only the first period of every run."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n]


def repeating_texts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and whether the text has any gram
    twice.  Texts without one have no run."""
    if not len(data):
        return np.zeros(len(bounds) - 1, np.int64), np.zeros(len(bounds) - 1, bool)
    starts, ends = runs(~BLANK[data], bounds)
    firsts = np.searchsorted(starts, bounds)
    repeats = np.zeros(len(bounds) - 1, bool)
    grams = ngrams(span_hashes(data, starts, ends), FIRST_GRAM)
    if len(grams):
        text = owners(starts, bounds)
        inside = text[:len(grams)] == text[FIRST_GRAM - 1:]
        grams, text = grams[inside], text[:len(inside)][inside]
        order = np.lexsort((grams, text))
        same = (grams[order[1:]] == grams[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        repeats[text[order[1:][same]]] = True
    return np.diff(firsts), repeats


def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``RUN_COLUMNS`` in place of the text, the last column of each batch."""
    for batch in batches:
        for first, data, bounds in slices(batch.column(batch.num_columns - 1)):
            counts, repeats = repeating_texts(data, bounds)
            text, all_runs, collapsed = data.tobytes(), [], []
            for i, repeating in enumerate(repeats.tolist()):
                words = text[bounds[i]:bounds[i + 1]].split()
                found = periodic_runs(words) if repeating else []
                all_runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(without_repeats(words, found) if found else words))
            kept = batch.slice(first, len(counts)).columns[:-1]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(counts), pa.array(all_runs, pa.list_(_RUN)),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names[:-1], *RUN_COLUMNS.names])


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the periodic runs of every text.

    A run is a stretch of at least 24 words, and of at least three times its
    smallest period, that a word more on either side would break.  Words are
    numbered from 0 and separated by ASCII white space.  Adds ``n_words``,
    ``runs`` (``start``, ``length`` and ``period``, sorted) and ``collapsed_text``:
    the words joined by single spaces, with only the first period of each run.
    They replace columns of the same names.  A null or empty text has no words
    and no runs; repeated rows are searched alike; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    given = [c for c in docs.columns if c not in (text_col, *RUN_COLUMNS.names)]
    row = F.struct(*given) if given else F.struct(F.lit(0))
    packed = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    searched = packed.mapInArrow(run_batches, T.StructType([packed.schema["row"], *RUN_COLUMNS]))
    return searched.select(*[F.col(f"row.`{c}`") for c in given], *RUN_COLUMNS.names)
