"""The training mix against plain Python, and its curves against the schedules."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nftlens.llm.mixing import mix_sources, training_order

SCHEDULES = ((7.5, 2.5), (1.0, 3.0), (1.0,))


def targets(sizes: dict, weights: list[float], volume: float, most: int) -> dict:
    """Share the volume by weight; hold what is above a limit there and share the
    rest again, until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    held: dict = {}
    while True:
        left = volume * sum(sizes.values()) - sum(held.values())
        free = [s for s in names if s not in held]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if share[s] > most * sizes[s]}
        if not above:
            return held | share
        held |= above


def test_targets_and_uses(documents):
    rows = documents.collect()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    whole = defaultdict(int)
    for r in rows:
        whole[r["source"]] += size[r["doc_id"]]
    want = targets(whole, [5, 2, 1], 1.5, 2)
    mix = mix_sources(documents, SCHEDULES, keep=["source"]).collect()
    assert len(mix) == len(rows)
    taken = defaultdict(int)
    for r in mix:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == whole[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == sum(u["words"] for u in r["uses"]) <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    firsts = [r["uses"][0]["position"] for r in mix if r["uses"]]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and firsts[-1] <= 1
    assert not any(r["uses"] for r in mix[len(firsts):])
    assert sorted(map(str, mix_sources(documents.repartition(7), SCHEDULES, keep=["source"]).collect())) \
        == sorted(map(str, mix))


def test_shares_follow_the_schedules(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
        F.lit("ten words " * 5).alias("text"))
    order = training_order(mix_sources(docs, ((3.0, 0.0), (1.0, 1.0, 2.0)), volume=0.5, keep=["source"]))
    halves = {tuple(r[:2]): r[2] for r in order.groupBy(
        "source", (F.col("position") >= 0.5).alias("late")).agg(F.sum("words")).collect()}
    a, b = (sum(n for (s, _), n in halves.items() if s == x) for x in "ab")
    assert a + b == 100_000 and a / b == pytest.approx(1.5 / 1.25, rel=1e-3)
    assert halves["a", False] / a == pytest.approx(0.75, abs=0.01)
    assert halves["b", False] / b == pytest.approx(0.4, abs=0.01)


def test_odd_rows(odd_texts, spark):
    docs = odd_texts.withColumn("source", F.when(F.col("kept") == "none", "x")).withColumn("size", F.lit("text"))
    mix = mix_sources(docs, ((1.0,),), keep=["kept", "size", "doc_id"]).collect()
    assert len(mix) == docs.count()
    assert {r["taken"] for r in mix if r["doc_id"] in (0, 1, 2)} == {0}
    assert sum(r["taken"] for r in mix) == round(1.5 * mix[0]["source_size"])
    empty = mix_sources(docs.limit(0), SCHEDULES)
    assert empty.collect() == [] and empty.columns == [
        "doc_id", "size", "source_size", "target", "taken", "uses"]
    with pytest.raises(ValueError):
        mix_sources(docs, ((0.0, 0.0),))
