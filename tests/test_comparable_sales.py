"""Comparable sales against a search over all pairs of a collection."""

from __future__ import annotations

import collections
import re

import brute as BR
from nftlens.plans import analytics_jobs


def traits_of(asset: dict) -> frozenset:
    return frozenset(tuple(re.sub(r"^\s+|\s+$", "", t[k]).lower() for k in ("trait_type", "value"))
                     for t in asset["traits"] or () if t and None not in (t["trait_type"], t["value"]))


def price(asset: dict) -> float | None:
    amount = BR.number(BR.get(asset, "last_sale", "total_price"))
    paid = BR.get(asset, "last_sale", "payment_token", "symbol") in ("ETH", "WETH")
    return amount / 1e18 if paid and amount is not None and amount > 0 else None


def check(got: list, assets: list[dict], n: int, whole: float = 1.0) -> None:
    """Every pair is right, ranks have no gaps, and the similarities add up to
    ``whole`` of the best possible, or more."""
    by_id = {a["id"]: a for a in assets}
    sold = collections.defaultdict(list)
    for a in assets:
        if price(a) is not None:
            sold[BR.get(a, "asset_contract", "name")].append((a["id"], traits_of(a)))
    best, numbers = 0.0, {}
    for a in assets:
        own = traits_of(a)
        alike = sorted((len(own & t) / len(own | t) for i, t in sold[BR.get(a, "asset_contract", "name")]
                        if i != a["id"] and own & t), reverse=True)[:n]
        best += sum(alike)
        if alike:
            numbers[a["id"]] = len(alike)
    found = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r["id"], r["rank"])):
        a, b = by_id[r["id"]], by_id[r["similar_id"]]
        assert r["NFT"] == BR.get(a, "asset_contract", "name") == BR.get(b, "asset_contract", "name")
        assert abs(r["similarity"] - len(traits_of(a) & traits_of(b)) / len(traits_of(a) | traits_of(b))) < 1e-12
        assert abs(r["amount"] - price(b)) <= 1e-9 * price(b)
        assert r["txn_date"] == BR.parse_time(BR.get(b, "last_sale", "event_timestamp"))
        found[r["id"]].append((r["rank"], r["similar_id"], r["similarity"]))
    for i, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r[1] for r in rows}) == len(rows) and i not in {r[1] for r in rows}
        assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
    if whole == 1.0:
        assert {i: len(rows) for i, rows in found.items()} == numbers
    assert sum(r["similarity"] for r in got) >= whole * best - 1e-6


def test_matches_are_the_best_of_the_collection(spark, odd_dir):
    assets = BR.current_assets(BR.table(odd_dir, "asset_records"))
    check(analytics_jobs.comparable_sales_job(spark, odd_dir).collect(), assets, 5)


def test_no_list_is_broadcast(spark, odd_dir):
    """Lists of sold assets look small where they are stored, and fill the driver when broadcast."""
    found = analytics_jobs.comparable_sales_job(spark, odd_dir)
    found.collect()
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
