"""Analytics jobs against brute-force Python versions of their definitions."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import pytest

import brute as BR
from comparing import assert_same_rows, rows_of_spark
from nftlens.plans import analytics_jobs as AJ
from nftlens.plans import state_jobs as STJ
from nftlens.plans import graph_jobs as GJ

DATASETS = ["sf_mid", "odd_dir"]


@pytest.fixture(scope="module")
def loaded(request):
    cache = {}

    def load(data_dir):
        if data_dir not in cache:
            recs = BR.table(data_dir, "asset_records")
            answers = BR.rate_answers(BR.table(data_dir, "price_requests"))
            cache[data_dir] = {
                "records": recs,
                "current": BR.current_assets(recs),
                "events": BR.sale_events(recs, answers),
                "answers": answers,
            }
        return cache[data_dir]
    return load


@pytest.mark.parametrize("which", DATASETS)
def test_wash_trade_candidates(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    ev = loaded(d)["events"]
    want = set()
    by_id = collections.defaultdict(list)
    for e in ev:
        by_id[e["id"]].append(e)
        if e["seller"] is not None and e["seller"] == e["buyer"]:
            want.add((e["id"], e["txn_date"], "self", e["NFT"], e["buyer"]))
    for sales in by_id.values():
        for s in sales:
            for p in sales:
                if None in (s["seller"], s["buyer"], p["seller"], p["buyer"]):
                    continue
                gap = s["txn_date"] - p["txn_date"]
                if (p["buyer"] == s["seller"] and p["seller"] == s["buyer"]
                        and dt.timedelta(0) < gap <= dt.timedelta(days=30)):
                    want.add((s["id"], s["txn_date"], "round_trip", s["NFT"], s["buyer"]))
    got = rows_of_spark(AJ.wash_trade_candidates_job(spark, d))
    assert_same_rows(got, list(want))


@pytest.mark.parametrize("which", DATASETS)
def test_price_outliers(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    ev = [e for e in loaded(d)["events"] if e["payment_type"] in ("ETH", "WETH")
          and e["amount"] is not None and e["amount"] > 0]
    groups = collections.defaultdict(list)
    for e in ev:
        groups[e["NFT"]].append(e["amount"])
    med = {k: statistics.median(v) for k, v in groups.items()}
    want = [(e["id"], e["txn_date"], e["NFT"], e["amount"], med[e["NFT"]],
             e["amount"] / med[e["NFT"]]) for e in ev if e["amount"] >= 10 * med[e["NFT"]]]
    assert_same_rows(rows_of_spark(AJ.price_outliers_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_collection_monthly_leaderboard(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    agg = collections.defaultdict(lambda: [None, 0])
    for e in loaded(d)["events"]:
        if e["NFT"] is None:
            continue
        k = (e["txn_date"].date().replace(day=1), e["NFT"])
        a = agg[k]
        a[1] += 1
        if e["usd_value"] is not None:
            a[0] = (a[0] or 0.0) + e["usd_value"]
    months = collections.defaultdict(list)
    for (m, nft), (usd, n) in agg.items():
        months[m].append((nft, usd, n))
    want = []
    for m, rows in months.items():
        rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0].encode()))
        for i, (nft, usd, n) in enumerate(rows[:10], start=1):
            want.append((m, i, nft, usd, n))
    assert_same_rows(rows_of_spark(AJ.collection_monthly_leaderboard_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_holding_concentration(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    held = collections.defaultdict(collections.Counter)
    for a in loaded(d)["current"]:
        addr = BR.get(a, "owner", "address")
        if addr is not None:
            held[BR.get(a, "asset_contract", "name")][addr.lower()] += 1
    want = []
    for nft, c in held.items():
        h = sorted(c.values(), reverse=True)
        n, total = len(h), sum(h)
        pairs = sum(abs(x - y) for x in h for y in h)
        gini = 0.0 if n == 1 else pairs / (2 * n * n * (total / n))
        want.append((nft, total, n, h[0] / total, sum(h[:10]) / total, gini))
    assert_same_rows(rows_of_spark(AJ.holding_concentration_job(spark, d)), want)


def _traits(asset):
    out = set()
    for t in asset["traits"] or []:
        if t is None or t["trait_type"] is None or t["value"] is None:
            continue
        out.add((t["trait_type"].strip().lower(), t["value"].strip().lower()))
    return out


@pytest.mark.parametrize("which", DATASETS)
def test_trait_rarity_scores(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    cur = loaded(d)["current"]
    size = collections.Counter(BR.get(a, "asset_contract", "name") for a in cur)
    cnt = collections.Counter()
    for a in cur:
        for t in _traits(a):
            cnt[(BR.get(a, "asset_contract", "name"), t)] += 1
    per = collections.defaultdict(list)
    for a in cur:
        nft = BR.get(a, "asset_contract", "name")
        ts = _traits(a)
        if ts:
            per[nft].append((a["id"], len(ts), sum(size[nft] / cnt[(nft, t)] for t in ts)))
    want = []
    for nft, rows in per.items():
        rows.sort(key=lambda r: (-r[2], r[0]))
        for i, (aid, n, r) in enumerate(rows, start=1):
            want.append((aid, nft, n, r, i))
    got = rows_of_spark(AJ.trait_rarity_scores_job(spark, d))
    assert_same_rows([g[:4] for g in got], [w[:4] for w in want])
    ranks = {(g[0]): g[4] for g in got}
    wanted = {(w[0]): w[4] for w in want}
    # Ranks can differ only between equal rarity scores of one collection.
    bad = [k for k in wanted if ranks[k] != wanted[k]]
    scores = {w[0]: (w[1], round(w[3], 9)) for w in want}
    tied = collections.Counter(scores.values())
    assert all(tied[scores[k]] > 1 for k in bad)


@pytest.mark.parametrize("which", DATASETS)
def test_trait_floor_prices(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    agg = {}
    for a in loaded(d)["current"]:
        nft = BR.get(a, "asset_contract", "name")
        sym = BR.get(a, "last_sale", "payment_token", "symbol")
        price = BR.number(BR.get(a, "last_sale", "total_price"))
        eth = price / 1e18 if sym in ("ETH", "WETH") and price is not None else None
        for t in _traits(a):
            k = (nft, t[0], t[1])
            s = agg.setdefault(k, [0, []])
            s[0] += 1
            if eth is not None:
                s[1].append(eth)
    want = [(k[0], k[1], k[2], n, len(p), min(p) if p else None, max(p) if p else None)
            for k, (n, p) in agg.items()]
    assert_same_rows(rows_of_spark(AJ.trait_floor_prices_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_owner_portfolios(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    answers = loaded(d)["answers"]
    agg = {}
    for a in loaded(d)["current"]:
        addr = BR.get(a, "owner", "address")
        if addr is None:
            continue
        sale = a["last_sale"]
        t = BR.parse_time(BR.get(sale, "event_timestamp"))
        sym = BR.get(sale, "payment_token", "symbol")
        dec = BR.get(sale, "payment_token", "decimals")
        price = BR.number(BR.get(sale, "total_price"))
        amt = None if price is None or dec is None else price / 10.0 ** dec
        rate = None if t is None else answers.get(int(t.replace(tzinfo=dt.timezone.utc).timestamp()))
        usd = amt * float(rate) if sym in ("ETH", "WETH") and amt is not None and rate else None
        s = agg.setdefault(addr.lower(), {"n": 0, "c": set(), "usd": None, "t": []})
        s["n"] += 1
        nft = BR.get(a, "asset_contract", "name")
        if nft is not None:
            s["c"].add(nft)
        if usd is not None:
            s["usd"] = (s["usd"] or 0.0) + usd
        if t is not None:
            s["t"].append(t)
    want = [(w, s["n"], len(s["c"]), s["usd"], min(s["t"]) if s["t"] else None,
             max(s["t"]) if s["t"] else None) for w, s in agg.items()]
    assert_same_rows(rows_of_spark(AJ.owner_portfolios_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_asset_current_state(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    recs = loaded(d)["records"]
    times = collections.defaultdict(set)
    for r in recs:
        times[r["id"]].add(r["fetched_at"])
    want = []
    for a in loaded(d)["current"]:
        owner = BR.get(a, "owner", "address")
        want.append((a["id"], BR.get(a, "asset_contract", "name"), a["token_id"],
                     owner.lower() if owner is not None else None,
                     BR.parse_time(BR.get(a, "last_sale", "event_timestamp")),
                     BR.get(a, "last_sale", "total_price"), BR.naive(a["fetched_at"]),
                     len(times[a["id"]])))
    assert_same_rows(rows_of_spark(STJ.asset_current_state_job(spark, d)), want)


def _ownership_runs(recs):
    obs = collections.defaultdict(dict)
    for r in recs:
        owner = BR.get(r, "owner", "address")
        obs[r["id"]][r["fetched_at"]] = owner.lower() if owner is not None else None
    want = []
    for aid, pts in obs.items():
        runs = []
        for at in sorted(pts):
            if not runs or runs[-1][1] != pts[at]:
                runs.append([at, pts[at]])
        for i, (start, owner) in enumerate(runs):
            end = runs[i + 1][0] if i + 1 < len(runs) else None
            want.append((aid, owner, BR.naive(start), BR.naive(end), end is None))
    return want


@pytest.mark.parametrize("which", DATASETS)
def test_ownership_history(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    want = _ownership_runs(loaded(d)["records"])
    assert_same_rows(rows_of_spark(STJ.ownership_history_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_snapshot_diff(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    recs = loaded(d)["records"]

    def state(day):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cur = BR.current_assets([r for r in recs if r["fetched_at"] < end])
        out = {}
        for a in cur:
            owner = BR.get(a, "owner", "address")
            out[a["id"]] = (owner.lower() if owner is not None else None,
                            BR.get(a, "last_sale", "event_timestamp"),
                            BR.get(a, "last_sale", "total_price"), a["num_sales"])
        return out

    s1, s2 = state(dt.date(2022, 6, 10)), state(dt.date(2022, 6, 20))
    names = ["owner", "event_timestamp", "total_price", "num_sales"]
    want = []
    for i in set(s1) | set(s2):
        if i not in s1:
            want.append((i, "added", None))
        elif i not in s2:
            want.append((i, "removed", None))
        elif s1[i] != s2[i]:
            want.append((i, "changed", ",".join(n for n, a, b in zip(names, s1[i], s2[i]) if a != b)))
    assert_same_rows(rows_of_spark(STJ.snapshot_diff_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_lookup_attempts(spark, request, which):
    d = request.getfixturevalue(which)
    reqs = sorted(BR.table(d, "balance_requests"),
                  key=lambda r: (r["requested_at"], r["request_id"]))
    groups = collections.defaultdict(list)
    for r in reqs:
        groups[(r["address"], r["action"], r["contract_address"])].append(r)
    want = []
    for (addr, action, contract), rows in groups.items():
        lookups, cur = [], None
        for r in rows:
            if r["attempt"] == 1:
                cur = [r]
                lookups.append(cur)
            elif cur is None:
                lookups.append([r])
            else:
                cur.append(r)
        for lk in lookups:
            last = lk[-1]
            res = last["result"]
            if last["status"] == "1" and res is not None and res.isdigit() and res.isascii():
                outcome = "ok"
            elif res == "Max rate limit reached":
                outcome = "throttled"
            else:
                outcome = "error"
            want.append((lk[0]["request_id"], addr, action, contract, len(lk), outcome,
                         res if outcome == "ok" else None))
    assert_same_rows(rows_of_spark(AJ.lookup_attempts_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_rate_series_and_as_of(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    feed = BR.table(d, "eth_usd_hourly")
    best = {}
    for r in feed:
        if r["close"] is None:
            continue
        b = best.get(r["quote_time"])
        if b is None or r["received_at"] > b["received_at"]:
            best[r["quote_time"]] = r
    hours = sorted(best)
    gaps = []
    for a, b in zip(hours, hours[1:]):
        n = int((b - a).total_seconds() // 3600) - 1
        if n > 0:
            gaps.append((BR.naive(a + dt.timedelta(hours=1)), BR.naive(b - dt.timedelta(hours=1)), n))
    assert_same_rows(rows_of_spark(AJ.rate_series_gaps_job(spark, d)), gaps)

    import bisect
    naive_hours = [BR.naive(h) for h in hours]
    want = []
    for e in loaded(d)["events"]:
        if e["payment_type"] not in ("ETH", "WETH"):
            continue
        i = bisect.bisect_right(naive_hours, e["txn_date"]) - 1
        q = naive_hours[i] if i >= 0 else None
        close = best[hours[i]]["close"] if i >= 0 else None
        usd = e["amount"] * close if e["amount"] is not None and close is not None else None
        want.append((e["id"], e["txn_date"], e["NFT"], e["amount"], q, close, usd))
    assert_same_rows(rows_of_spark(AJ.sales_as_of_hourly_rate_job(spark, d)), want)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    members = collections.defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = []
    for ms in members.values():
        smallest = min(ms, key=lambda s: s.encode())
        out += [(m, smallest, len(ms)) for m in ms]
    return out


@pytest.mark.parametrize("which", DATASETS)
def test_wallet_graph(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    edges = [(e["seller"], e["buyer"]) for e in loaded(d)["events"]
             if e["seller"] is not None and e["buyer"] is not None and e["seller"] != e["buyer"]]
    assert_same_rows(rows_of_spark(GJ.wallet_transfer_components_job(spark, d)),
                     _components(edges))
    # PageRank by power iteration to a tight tolerance.
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    w = collections.Counter(edges)
    out_w = collections.Counter()
    for (a, _), c in w.items():
        out_w[a] += c
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dang = sum(r[v] for v in nodes if out_w[v] == 0)
        nr = {v: 0.15 / n + 0.85 * dang / n for v in nodes}
        for (a, b), c in w.items():
            nr[b] += 0.85 * r[a] * c / out_w[a]
        delta = sum(abs(nr[v] - r[v]) for v in nodes)
        r = nr
        if delta < 1e-15:
            break
    got = dict((g[0], g[1]) for g in rows_of_spark(GJ.wallet_pagerank_job(spark, d)))
    assert set(got) == set(r)
    assert max(abs(got[v] - r[v]) for v in r) < 1e-9


@pytest.mark.parametrize("which", DATASETS)
def test_collection_floor_history(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    daily = {}
    for e in loaded(d)["events"]:
        if e["payment_type"] in ("ETH", "WETH") and e["amount"] is not None and e["NFT"] is not None:
            k = (e["NFT"], e["txn_date"].date())
            f, n = daily.get(k, (None, 0))
            daily[k] = (e["amount"] if f is None else min(f, e["amount"]), n + 1)
    want = []
    for (nft, day), (f, n) in daily.items():
        window = [v[0] for (m, dd), v in daily.items()
                  if m == nft and dt.timedelta(0) <= day - dd <= dt.timedelta(days=6)]
        want.append((nft, day, n, f, min(window)))
    assert_same_rows(rows_of_spark(AJ.collection_floor_history_job(spark, d)), want)


@pytest.mark.parametrize("which", DATASETS)
def test_wallet_realized_pnl(spark, request, loaded, which):
    d = request.getfixturevalue(which)
    by = collections.defaultdict(list)
    for e in loaded(d)["events"]:
        by[e["id"]].append(e)
    agg = {}
    for sales in by.values():
        sales.sort(key=lambda e: e["txn_date"])
        for p, s in zip(sales, sales[1:]):
            if (s["seller"] is not None and s["seller"] == p["buyer"]
                    and s["payment_type"] in ("ETH", "WETH") and p["payment_type"] in ("ETH", "WETH")
                    and s["amount"] is not None and p["amount"] is not None):
                a = agg.setdefault(s["seller"], [0, 0.0, 0.0, 0])
                a[0] += 1
                a[1] += p["amount"]
                a[2] += s["amount"]
                a[3] += s["amount"] - p["amount"] > 0
    want = [(w, n, c, pr, pr - c, wins / n) for w, (n, c, pr, wins) in agg.items()]
    got = rows_of_spark(AJ.wallet_realized_pnl_job(spark, d))
    assert_same_rows([g[:4] + (round(g[4], 6), g[5]) for g in got],
                     [w[:4] + (round(w[4], 6), w[5]) for w in want])
