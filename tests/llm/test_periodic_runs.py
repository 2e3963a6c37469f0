"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nftlens.llm.jobs import periodic_run_report
from nftlens.llm.periodic_runs import find_periodic_runs, periodic_runs


def all_periods(words: list[bytes]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            shorter = any(all(words[start + k] == words[start + k - p] for k in range(p, length))
                          for p in range(1, period))
            if length >= max(24, 3 * period) and not shorter:
                found.append((start, length, period))
            at = end + 1
    return sorted(found)


def test_random_words_with_planted_runs():
    draw = random.Random(3)
    for _ in range(600):
        n, kinds = draw.randrange(240), draw.choice([1, 2, 3, 50])
        words = [b"%d" % draw.randrange(kinds) for _ in range(n)]
        for _ in range(draw.randrange(4) if n else 0):
            start, period = draw.randrange(n), draw.randrange(1, draw.choice([3, 9, 20, 60]))
            for i in range(start + period, min(n, start + draw.choice([24, 3 * period, n]))):
                words[i] = words[i - period]
        assert periodic_runs(words) == all_periods(words)


def test_one_word_a_million_times():
    assert periodic_runs([b"again"] * 1_000_000) == [(0, 1_000_000, 1)]


def test_report(spark):
    # Made-up texts: two overlapping runs, equal numbers of periods, nothing to find.
    texts = ["a b " * 12 + "b " * 30, "x y z " * 8 + ". " + "u v w " * 8, "no run here", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in periodic_run_report(docs).collect()}
    assert rows[0][1:6] == (2, 23, 31, 1, 31000)
    assert rows[1][1:6] == (2, 0, 24, 3, 8000)
    assert all(rows[i][1:6] == (0, None, None, None, None) for i in (2, 3, 4))
    assert rows[3][6:] == rows[4][6:] and None not in rows[4][6:]


def test_odd_rows(odd_texts):
    found = find_periodic_runs(odd_texts)
    assert found.columns == ["doc_id", "kept", "n_words", "runs", "collapsed_text"]
    rows = found.orderBy("doc_id").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_texts.collect()}
    assert len(rows) == len(texts) and {r["kept"] for r in rows} == {"kept"}
    for r in rows:
        words = texts[r["doc_id"]].encode().split()
        assert r["n_words"] == len(words)
        if not r["runs"]:
            assert r["collapsed_text"].encode() == b" ".join(words)
    assert find_periodic_runs(odd_texts.limit(0)).collect() == []
    assert find_periodic_runs(odd_texts.select("text")).count() == len(texts)


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.range(1).select(F.lit("start " + "one two three " * 9 + "end").alias("text"))
    assert find_periodic_runs(docs).first()["collapsed_text"] == "start one two three end"
