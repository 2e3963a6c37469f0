"""Operators on small frames built by the tests, odd rows included."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comparing import assert_same_rows, rows_of_spark
from nftlens.functions import (exact_units, format_units_float32_text, parse_sale_time,
                               rate_answer_text, read_number)
from nftlens.operators.common import counted_fanout_join, exact_median
from nftlens.sources import remote
from nftlens.sources.marketplace import recorded_assets


def test_parsing_edge_cases(spark):
    df = spark.createDataFrame(
        [("2021-10-06T18:56:33", " 42 ", '{"ETH": {"USD": 1640.870}}'),
         ("2021-07-21T03:26:26.655877", "1.25e+21", '{"ETH": {}}'),
         ("2021-02-30T00:00:00", "NaN", '{"ETH": {"USD": 16'),
         ("not-a-date", "", '{"ETH": {"USD": "12.5"}}'),
         ("1634567890", "-1", None),
         (None, None, '{"Response": "Error", "Data": {}}')],
        "t string, p string, b string")
    got = rows_of_spark(df.select(parse_sale_time("t"), read_number("p"), rate_answer_text("b")))
    assert got == [
        (dt.datetime(2021, 10, 6, 18, 56, 33), 42.0, "1640.870"),
        (dt.datetime(2021, 7, 21, 3, 26, 26, 655877), 1.25e21, None),
        (None, None, None), (None, None, None), (None, -1.0, None), (None, None, None)]


def test_balance_formats(spark):
    df = spark.createDataFrame([("23456789120000000000000000",), ("0",), ("abc",), (None,),
                                ("123456789012345678901234567890123",)], "v string")
    got = rows_of_spark(df.select(format_units_float32_text("v", 18), exact_units("v", 18)))
    assert got[0][0] == "23,456,789.84"
    assert got[1] == ("0.00", 0.0)
    assert got[2] == (None, None) and got[3] == (None, None)
    assert got[4][1] == pytest.approx(123456789012345.678901234567890123)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)),
                max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", "d", None]),
                          st.sampled_from(["x", "y", None])), max_size=12))
def test_counted_fanout_join_equals_plain_join(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, v int")
    r_df = spark.createDataFrame(right, "k string, r string")
    for how in ["left", "full"]:
        got = rows_of_spark(counted_fanout_join(l_df, r_df, "k", ["r"], how).select("k", "v", "r"))
        want = []
        matched = set()
        for lk, lv in left:
            hits = [(j, rr) for j, (rk, rr) in enumerate(right) if lk is not None and rk == lk]
            for j, rr in hits:
                want.append((lk, lv, rr))
                matched.add(j)
            if not hits:
                want.append((lk, lv, None))
        if how == "full":
            want += [(None, None, rr) for j, (rk, rr) in enumerate(right) if j not in matched]
        assert_same_rows(got, want)


def test_recorded_assets_come_from_the_newest_usable_response(spark):
    # Made-up marketplace responses.
    def body(*prices):
        return json.dumps({"assets": [{"id": i, "last_sale": {"total_price": p}} for i, p in enumerate(prices)]})

    rows = [(1, "a", 1, 200, body("9")), (2, "a", 2, 200, body(" 42 ", "NaN", "1.25e+21", "100000000000000000001",
                                                              "100000000000000000002", None, "42")),
            (3, "a", 3, 429, body("7")), (4, "a", 4, 200, '{"assets": [{"id": 1'), (5, "b", 1, 200, body("1")),
            (6, "b", 2, 200, '{"assets": []}'), (7, "c", 1, 200, body("1"))]
    responses = spark.createDataFrame(rows, "response_id long, collection_key string, requested_at long, "
                                            "http_status int, body string")
    keys = spark.createDataFrame([("a",), ("b",)], "collection_key string")
    got = recorded_assets(responses, keys, limit=6)
    assert [(r.collection_key, r.rank, r.asset_id) for r in got.orderBy("rank").collect()] == [
        ("a", i, asset) for i, asset in enumerate([2, 4, 3, 0, 6, 1], 1)]
    assert "Python" not in got._jdf.queryExecution().toString()


class ScriptedTransport:
    """A made-up service: throttles each key a scripted number of times."""

    def __init__(self, script):
        self.script = script
        self.calls = collections.Counter()

    def get(self, key):
        self.calls[key] += 1
        throttles, answer = self.script[key]
        if self.calls[key] <= throttles:
            return "throttled", None
        if answer is None:
            return "error", None
        return "ok", answer


def test_retry_policy_bounds_attempts():
    t = ScriptedTransport({"a": (0, "1"), "b": (2, "2"), "c": (9, "3"), "d": (0, None)})
    policy = remote.RetryPolicy(max_attempts=4, base_delay=0.0)
    waits = []
    assert remote.call_with_retries(t, "a", policy, waits.append) == ("1", "ok", 1)
    assert remote.call_with_retries(t, "b", policy, waits.append) == ("2", "ok", 3)
    assert remote.call_with_retries(t, "c", policy, waits.append) == (None, "exhausted", 4)
    assert remote.call_with_retries(t, "d", policy, waits.append) == (None, "error", 1)
    assert remote.RetryPolicy(base_delay=0.5).delay(3) == 2.0


def test_rate_limited_lookup_asks_each_key_once(spark):
    script = {"k1": (1, "10"), "k2": (0, "20"), "k3": (7, "30")}

    def make():
        return ScriptedTransport(script)

    # The transport is defined here, so ship this module's code to the workers.
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keys = spark.createDataFrame([("k1",), ("k1",), ("k2",), ("k3",), (None,)], "key string")
    got = rows_of_spark(remote.rate_limited_lookup(
        keys, make, remote.RetryPolicy(max_attempts=5, base_delay=0.0), partitions=2))
    assert_same_rows(got, [("k1", "10", "ok", 2), ("k2", "20", "ok", 1),
                           ("k3", None, "exhausted", 5)])


def test_approx_and_sampling_bounds(spark, sf_mid):
    from nftlens.plans import analytics_jobs as AJ
    import brute as BR
    recs = BR.table(sf_mid, "asset_records")
    cur = BR.current_assets(recs)
    owners = collections.defaultdict(set)
    counts = collections.Counter()
    for a in cur:
        addr = BR.get(a, "owner", "address")
        if addr is not None:
            owners[BR.get(a, "asset_contract", "name")].add(addr.lower())
            counts[addr.lower()] += 1
    est = dict(rows_of_spark(AJ.approx_distinct_owners_job(spark, sf_mid)))
    for nft, ws in owners.items():
        n = len(ws)
        assert abs(est[nft] - n) <= (0.05 * n if n >= 100 else 2)
    total = sum(counts.values())
    top = dict(rows_of_spark(AJ.approx_top_owners_job(spark, sf_mid)))
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in top
        if c < 0.005 * total:
            assert w not in top
    for w, e in top.items():
        assert abs(e - counts[w]) <= 0.005 * total
    answers = BR.rate_answers(BR.table(sf_mid, "price_requests"))
    events = BR.sale_events(recs, answers)
    by = collections.defaultdict(list)
    for e in events:
        if e["payment_type"] in ("ETH", "WETH") and e["amount"] is not None:
            by[e["NFT"]].append(e["amount"])
    for nft, p10, p50, p90, n in rows_of_spark(AJ.approx_price_quantiles_job(spark, sf_mid)):
        vals = sorted(by[nft])
        assert n == len(vals) and p10 <= p50 <= p90
        for q, v in [(0.1, p10), (0.5, p50), (0.9, p90)]:
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - exact) <= tol for r in ranks)
    s1 = rows_of_spark(AJ.sample_sales_per_collection_job(spark, sf_mid, seed=5))
    s2 = rows_of_spark(AJ.sample_sales_per_collection_job(spark, sf_mid, seed=5))
    assert_same_rows(s1, s2)
    kept = collections.Counter(r[1] for r in s1)
    per = collections.Counter(e["NFT"] for e in events)
    for nft, n in per.items():
        assert abs(kept[nft] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_price_model_beats_collection_median(spark, sf_mid):
    from nftlens.plans import model_jobs as MDJ
    import brute as BR
    recs = BR.table(sf_mid, "asset_records")
    events = BR.sale_events(recs, {})
    cut, end = dt.datetime(2022, 5, 1), dt.datetime(2022, 6, 1)
    rows = [e for e in events if e["payment_type"] in ("ETH", "WETH")
            and e["amount"] is not None and e["amount"] > 0]
    train = [e for e in rows if e["txn_date"] < cut]
    test = {(e["id"], e["txn_date"]): math.log10(e["amount"]) for e in rows
            if cut <= e["txn_date"] < end}
    import statistics
    by = collections.defaultdict(list)
    for e in train:
        by[e["NFT"]].append(math.log10(e["amount"]))
    overall = statistics.median([math.log10(e["amount"]) for e in train])
    med = {k: statistics.median(v) for k, v in by.items()}
    nft_of = {(e["id"], e["txn_date"]): e["NFT"] for e in rows}
    base = math.sqrt(sum((med.get(nft_of[k], overall) - y) ** 2 for k, y in test.items())
                     / len(test))
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(MDJ.sale_price_model_job(spark, sf_mid))}
    assert set(got) == set(test)
    assert all(math.isfinite(v) for v in got.values())
    rmse = math.sqrt(sum((got[k] - y) ** 2 for k, y in test.items()) / len(test))
    assert rmse <= base + 1e-12


def test_json_scan_reads_arrays_and_lines(spark, tmp_path):
    from nftlens.sources.tables import json_scan
    # Made-up raw assets, one file as a JSON array and one as JSON Lines.
    a = {"id": 1, "token_id": "1", "asset_contract": {"name": "Cool Cats"},
         "owner": {"address": "0xA", "user": {"username": "x"}}}
    b = {"id": 2, "token_id": "2", "asset_contract": {"name": "Café Golems"}, "owner": None}
    (tmp_path / "arr").mkdir()
    (tmp_path / "arr" / "Cool_cats").write_text(json.dumps([a, b]))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "part.json").write_text(json.dumps(a) + "\n" + json.dumps(b) + "\n")
    for path, arrays in [(str(tmp_path / "arr"), True), (str(tmp_path / "lines"), False)]:
        rows = rows_of_spark(json_scan(spark, path, arrays).select("id", "asset_contract.name",
                                                                   "owner.address"))
        assert sorted(rows) == [(1, "Cool Cats", "0xA"), (2, "Café Golems", None)]


def test_small_functions(spark):
    from nftlens.functions import scale_units_float32, snapshot_label, token_map_get
    df = spark.createDataFrame([({"Usdc": "1500000"}, dt.date(2022, 1, 24))],
                               "m map<string,string>, d date")
    got = rows_of_spark(df.select(scale_units_float32(token_map_get("m", "Usdc"), 6),
                                  token_map_get("m", "usdc"), snapshot_label("d")))
    assert got == [(1.5, None, "01-24-22")]


def test_native_balance_from_service(spark):
    import sys
    from pyspark import cloudpickle
    from nftlens.operators.balances import native_balance_from_service
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def make():
        return ScriptedTransport({"0xab": (1, "5"), "0xcd": (0, None)})

    # Made-up owner keys: two spellings of one wallet and a null address.
    keys = spark.createDataFrame([("0xAB", "A"), ("0xab", "B"), ("0xcd", "C"), (None, "D")],
                                 "owner_address string, NFT string")
    got = rows_of_spark(native_balance_from_service(
        keys, make, remote.RetryPolicy(max_attempts=3, base_delay=0.0)))
    assert sorted(got, key=str) == sorted([("0xAB", "A", "5"), ("0xab", "B", "5"),
                                           ("0xcd", "C", None)], key=str)


def test_exact_median_equals_brute_force(spark):
    rows = ([("hot", float(v)) for v in [5, 1, 3, 3, 9, 7, 2, 8]]     # even count, repeats
            + [("odd", 4.0), ("odd", -1.5), ("odd", 10.0)]           # odd count
            + [("one", 2.5), ("nulls", None), ("nulls", 6.0)]        # single value, null value
            + [(None, 1.0), (None, 3.0)]                             # null group
            + [("empty", None)])                                     # no values at all
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    groups = collections.defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    want = {}
    for g, vs in groups.items():
        vs = sorted(vs)
        n = len(vs)
        want[g] = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
    assert got == want
