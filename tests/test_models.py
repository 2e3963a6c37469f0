"""Models on made-up sales and wallets with a known pattern."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from comparing import rows_of_spark
from nftlens.operators import models as M


def _predicted(spark, effect: float):
    """Predictions, true values and collection medians of made-up sales whose
    price depends on rarity by ``effect``."""
    rng = random.Random(3)
    events, current, rarity, truth, before = [], [], [], {}, {"A": [], "B": []}
    for i in range(600):
        nft, log_rarity = "AB"[i % 2], rng.gauss(0, 1)
        day = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i % 150)
        y = (i % 2) + effect * log_rarity + rng.gauss(0, 0.1)
        events.append((i, nft, day, 10 ** y, "ETH"))
        current.append((i, 1))
        rarity.append((i, math.exp(log_rarity)))
        if day >= dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc):
            truth[i] = (nft, y)
        else:
            before[nft].append(y)
    out = M.sale_price_model(
        spark.createDataFrame(events, "id bigint, NFT string, txn_date timestamp, amount double, payment_type string"),
        spark.createDataFrame(current, "id bigint, num_sales bigint"),
        spark.createDataFrame(rarity, "id bigint, rarity double"))
    got = {r[0]: r[2] for r in rows_of_spark(out)}
    assert set(got) == set(truth)
    medians = {k: statistics.median(v) for k, v in before.items()}
    return got, truth, medians


def _rmse(pairs) -> float:
    return math.sqrt(statistics.fmean((a - b) ** 2 for a, b in pairs))


def test_price_model_learns_what_rarity_adds(spark):
    got, truth, medians = _predicted(spark, 0.5)
    model = _rmse((got[i], y) for i, (_, y) in truth.items())
    assert model < 0.4 * _rmse((medians[nft], y) for nft, y in truth.values())


def test_price_model_stays_close_to_medians_without_a_pattern(spark):
    got, truth, medians = _predicted(spark, 0.0)
    assert all(abs(got[i] - medians[nft]) < 0.05 for i, (nft, _) in truth.items())


def test_segments_tell_token_holders_apart(spark):
    """Wallets that differ only in their tokens fall into two segments."""
    wallets = [f"0x{i}" for i in range(40)]
    current = spark.createDataFrame(
        [({"address": w}, {"name": "A"}) for w in wallets],
        "owner struct<address: string>, asset_contract struct<name: string>")
    events = spark.createDataFrame([], "buyer string, seller string, amount double, payment_type string")
    native = spark.createDataFrame([(w, str(10 ** 18)) for w in wallets], "addr_key string, ETH_Balance string")
    tokens = spark.createDataFrame([(w, "Usdc", str(5000 * 10 ** 6)) for w in wallets[:15]],
                                   "addr_key string, token_key string, value string")
    registry = spark.createDataFrame([("Usdc", 6)], "token_key string, decimals int")
    features = M.wallet_features(current, events, native, tokens, registry)
    got = dict(rows_of_spark(M.wallet_segments(features, k=2).select("wallet", "segment")))
    assert len(got) == 40
    holders = {got[w] for w in wallets[:15]}
    others = {got[w] for w in wallets[15:]}
    assert len(holders) == len(others) == 1 and holders != others
