"""Cohorts, holding times, transfers, owners' wealth and price sensitivity,
each against a plain computation over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import statistics

import numpy as np
import pytest

import brute as BR
from comparing import assert_same_rows, rows_of_spark
from nftlens.plans import analytics_jobs as AJ


@pytest.fixture(scope="module")
def records(odd_dir):
    return BR.table(odd_dir, "asset_records")


@pytest.fixture(scope="module")
def events(records):
    return BR.sale_events(records, {})


def test_buyer_cohorts(spark, odd_dir, events):
    months = collections.defaultdict(collections.Counter)
    for e in events:
        if e["buyer"] is not None:
            months[e["buyer"]][e["txn_date"].date().replace(day=1)] += 1
    active, bought = collections.Counter(), collections.Counter()
    for counts in months.values():
        for month, n in counts.items():
            active[min(counts), month] += 1
            bought[min(counts), month] += n
    want = [(c, m, (m.year - c.year) * 12 + m.month - c.month, active[c, c], n, bought[c, m], n / active[c, c])
            for (c, m), n in active.items()]
    assert_same_rows(rows_of_spark(AJ.buyer_cohorts_job(spark, odd_dir)), want)


def test_holding_survival(spark, odd_dir, records, events):
    seen = {}
    for r in records:
        seen[r["id"]] = max(BR.naive(r["fetched_at"]), seen.get(r["id"], dt.datetime.min))
    held = collections.defaultdict(list)
    for asset, sales in itertools.groupby(sorted(events, key=lambda e: (e["id"], e["txn_date"])), key=lambda e: e["id"]):
        sales = list(sales)
        for sale, later in zip(sales, [*sales[1:], None]):
            end = later["txn_date"] if later else seen[asset]
            held[sale["NFT"]].append((max(0, (end - sale["txn_date"]) // dt.timedelta(days=1)), later is not None))
    want = []
    for nft, times in held.items():
        left = 1.0
        for days in sorted({d for d, resold in times if resold}):
            at_risk, resold = sum(d >= days for d, _ in times), sum(t == (days, True) for t in times)
            left *= 1 - resold / at_risk
            want.append((nft, days, at_risk, resold, left))
    assert_same_rows(rows_of_spark(AJ.holding_survival_job(spark, odd_dir)), want)


def test_off_market_transfers(spark, odd_dir, records):
    assets = collections.defaultdict(dict)
    for r in records:
        owner, sold = BR.get(r, "owner", "address"), BR.parse_time(BR.get(r, "last_sale", "event_timestamp"))
        if owner is not None and (r["last_sale"] is None or sold is not None):
            assets[r["id"]][BR.naive(r["fetched_at"])] = (owner.lower(), sold, BR.get(r, "asset_contract", "name"))
    want = []
    for asset, points in assets.items():
        ordered = sorted(points.items())
        for i, ((t0, a), (t1, b)) in enumerate(itertools.pairwise(ordered)):
            if a[0] != b[0] and (b[1] is None or b[1] in [p[1] for _, p in ordered[:i + 1]]):
                want.append((asset, b[2], a[0], b[0], t0, t1, b[1]))
    assert want
    assert_same_rows(rows_of_spark(AJ.off_market_transfers_job(spark, odd_dir)), want)


def test_collection_owner_wealth(spark, odd_dir, records):
    worth = {r["wallet"]: r for r in AJ.wallet_net_worth_job(spark, odd_dir).collect()}
    owners = collections.defaultdict(set)
    for asset in BR.current_assets(records):
        if (owner := BR.get(asset, "owner", "address")) is not None:
            owners[BR.get(asset, "asset_contract", "name")].add(owner.lower())
    want = []
    for nft, wallets in owners.items():
        tokens, nfts = ([worth[w][c] for w in sorted(wallets)] for c in ("token_usd", "nft_usd"))
        whole = sum(tokens) + sum(nfts)
        want.append((nft, len(wallets), statistics.median(tokens), sum(tokens), sum(nfts), sum(nfts) / whole if whole else None))
    assert_same_rows(rows_of_spark(AJ.collection_owner_wealth_job(spark, odd_dir)), want)


def test_collection_eth_sensitivity(spark, odd_dir, events):
    def week(t):
        return t.date() - dt.timedelta(days=t.weekday())

    prices, last = collections.defaultdict(list), {}
    for e in events:
        if e["payment_type"] in ("ETH", "WETH") and (e["amount"] or 0) > 0:
            prices[e["NFT"], week(e["txn_date"])].append(e["amount"])
    for r in rows_of_spark(AJ.hourly_rate_series_clean_job(spark, odd_dir).select("quote_time", "close")):
        last[week(r[0])] = max(last.get(week(r[0]), r), r)
    pairs = collections.defaultdict(list)
    for (nft, monday), amounts in prices.items():
        before = monday - dt.timedelta(days=7)
        if (nft, before) in prices and monday in last and before in last:
            pairs[nft].append((math.log(last[monday][1] / last[before][1]),
                               math.log(statistics.median(amounts) / statistics.median(prices[nft, before]))))
    got = {r["NFT"]: r for r in AJ.collection_eth_sensitivity_job(spark, odd_dir).collect()}
    assert {n: r["pairs"] for n, r in got.items()} == {n: len(p) for n, p in pairs.items()}
    for nft, p in pairs.items():
        x, y = np.array(p).T
        if len(p) > 1:
            assert got[nft]["beta"] == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6)
            assert got[nft]["correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-6)
        else:
            assert (got[nft]["beta"], got[nft]["correlation"]) == (None, None)
