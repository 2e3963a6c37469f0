"""Plain-Python versions of the inputs the jobs start from, written from
their definitions for brute-force comparison in tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq

SALE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def parse_time(text):
    if text is None or not SALE_TIME.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def get(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p)
    return d


def current_assets(records: list[dict]) -> list[dict]:
    best = {}
    for r in records:
        b = best.get(r["id"])
        if b is None or r["fetched_at"] > b["fetched_at"]:
            best[r["id"]] = r
    return list(best.values())


def rate_answers(requests: list[dict]) -> dict[int, str]:
    import json
    best = {}
    for r in requests:
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        usd = get(body, "ETH", "USD") if isinstance(body, dict) and isinstance(body.get("ETH"), dict) else None
        if isinstance(usd, bool) or not isinstance(usd, (int, float)):
            continue
        m = re.search(r'"USD"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*[,}]', r["body"])
        if not m:
            continue
        k = (r["requested_at"], r["request_id"])
        if r["ts"] not in best or k > best[r["ts"]][0]:
            best[r["ts"]] = (k, m.group(1))
    return {ts: v for ts, (k, v) in best.items()}


def sale_events(records: list[dict], answers: dict[int, str]) -> list[dict]:
    best = {}
    for r in records:
        sale = r["last_sale"]
        t = parse_time(get(sale, "event_timestamp"))
        if t is None:
            continue
        key = (r["id"], t)
        if key in best and best[key]["fetched_at"] >= r["fetched_at"]:
            continue
        dec = get(sale, "payment_token", "decimals")
        price = number(get(sale, "total_price"))
        amount = None if price is None or dec is None else price / (10.0 ** dec)
        seller = get(sale, "transaction", "from_account", "address")
        buyer = get(sale, "transaction", "to_account", "address")
        ptype = get(sale, "payment_token", "symbol")
        rate = answers.get(int(t.replace(tzinfo=dt.timezone.utc).timestamp() // 1))
        usd = (amount * float(rate) if ptype in ("ETH", "WETH") and amount is not None
               and rate is not None else None)
        best[key] = {"id": r["id"], "NFT": get(r, "asset_contract", "name"),
                     "token_id": r["token_id"], "txn_date": t,
                     "seller": seller.lower() if seller is not None else None,
                     "buyer": buyer.lower() if buyer is not None else None,
                     "payment_type": ptype, "amount": amount, "usd_value": usd,
                     "fetched_at": r["fetched_at"]}
    return list(best.values())
