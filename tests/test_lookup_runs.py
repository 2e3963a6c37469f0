"""Lookup runs against plain Python, their restarts and their request budget;
and the tables published from stored answers and from raw responses."""

from __future__ import annotations

import collections
import json
import re

import brute as BR
from nftlens.sources import remote
from nftlens.sources.lookup_log import answer_keys


class Silent:
    """A service that must not be asked."""

    def get(self, key):
        raise AssertionError(key)


def test_a_stopped_run_goes_on(spark, tmp_path):
    # Made-up keys, and a service that breaks down at one of them.
    keys = spark.createDataFrame([("price", str(i), "USD") for i in range(40)] + [("price", None, "USD")],
                                 "source string, key string, token string")

    def service(broken):
        def ask(wanted):
            if wanted["key"] == broken:
                raise OSError("made-up breakdown")
            return remote.ReplayTransport([("throttled", None), ("ok", wanted["key"] * 2)])
        return ask

    path, policy = str(tmp_path / "answers"), remote.RetryPolicy(base_delay=0.0)
    try:
        answer_keys(keys, service("17"), path, policy, tasks=2, keys_per_portion=5)
        raise AssertionError("the run should have stopped")
    except Exception as stopped:
        assert "made-up breakdown" in str(stopped)
    stored = spark.read.parquet(path).count() if (tmp_path / "answers").exists() else 0
    assert stored < 40
    rows = answer_keys(keys, service(None), path, policy, tasks=2, keys_per_portion=5).collect()
    assert sorted(int(r["key"]) for r in rows) == list(range(40))
    assert all((r["value"], r["attempts"]) == (r["key"] * 2, 2) for r in rows)
    assert spark.read.parquet(path).count() == 40


def test_portions_stay_few(spark, tmp_path):
    # Made-up keys, far more than a portion is to hold.
    keys = spark.range(90).selectExpr("'price' source", "cast(id as string) key", "'USD' token")
    path = str(tmp_path / "answers")
    rows = answer_keys(keys, lambda wanted: remote.ReplayTransport([("ok", wanted["key"])]), path, tasks=1,
                       keys_per_portion=1).collect()
    assert sorted(int(r["key"]) for r in rows) == list(range(90)) and all(r["key"] == r["value"] for r in rows)
    assert spark.read.parquet(path).select("answered_at").distinct().count() <= 30


def test_budget_counts_retries():
    now = [0.0]

    def sleep(seconds):
        now[0] += seconds

    pacer = remote.Pacer(interval=3 / 10, clock=lambda: now[0], sleep=sleep)  # a third of ten calls a second
    asked = []

    class Throttling:
        def get(self, key):
            asked.append(now[0])
            return ("throttled", None) if len(asked) % 4 else ("ok", "1")

    for key in "abc":
        assert remote.call_with_retries(Throttling(), key, remote.RetryPolicy(base_delay=0.0), sleep, pacer)[1:] \
            == ("ok", 4)
    assert len(asked) == 12 and all(b - a >= 0.2999 for a, b in zip(asked, asked[1:]))
