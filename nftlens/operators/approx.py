"""Approximate and sampled answers for quick exploration at scale.

All of them run in one pass with bounded memory per task: HyperLogLog++
sketches for distinct counts, Greenwald-Khanna summaries for quantiles,
Misra-Gries summaries for heavy hitters, and a hash-based Bernoulli sample
that does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.operators.events import eth_like
from nftlens.operators.holdings import held_assets
from nftlens.session import shared_dir, ship_package


def approx_distinct_owners(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct wallets per collection (HyperLogLog++), never above
    the collection's number of held assets."""
    held = held_assets(current)
    return (held.groupBy("NFT")
            .agg(F.approx_count_distinct("wallet", rsd).alias("est"),
                 F.count(F.lit(1)).alias("assets"))
            .select("NFT", F.least("est", "assets").cast("bigint").alias("owners_est")))


def approx_price_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of ETH/WETH sale amounts
    per collection; rank error at most n / accuracy."""
    priced = events.where(eth_like() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.1, 0.5, 0.9], accuracy)
    return (priced.groupBy("NFT").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("NFT", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"), "n"))


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition with at most k counters, and the
    number of its rows under a null wallet.

    Each Arrow batch is counted exactly, merged into the counters, and the
    counters are cut back to k by subtracting the (k+1)-th largest count;
    every count is then an underestimate by at most n_partition / (k + 1).
    """
    counters: dict[str, int] = {}
    total = 0
    for batch in batches:
        total += len(batch)
        for wallet, c in batch["wallet"].value_counts().items():
            counters[wallet] = counters.get(wallet, 0) + int(c)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {w: c - cut for w, c in counters.items() if c > cut}
    yield pd.DataFrame({"wallet": [None, *counters.keys()],
                        "count": pd.Series([total, *counters.values()], dtype="int64")})


def approx_top_owners(current: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Heavy-hitter wallets holding at least ``share`` of all held assets.

    One pass: each partition keeps a Misra-Gries summary of k counters
    (``mapInPandas``), the summaries are added per wallet (the merge of
    Misra-Gries summaries), and wallets whose estimate reaches
    ``0.75 * share`` of the total are reported.  With k = 1000 the total
    underestimate is at most T / 1001 (0.1% of T), so every wallet at or
    above ``share`` is found and none below half of it is.
    """
    ship_package(current.sparkSession)
    held = held_assets(current).select("wallet").where("wallet is not null")
    summaries = held.mapInPandas(lambda it: _misra_gries(it, k), "wallet string, count long")
    shared_dir(current.sparkSession)
    # At most k rows for each partition of the input are left here.  They are stored, so
    # that their total doesn't take a second pass over the assets.
    merged = summaries.groupBy("wallet").agg(F.sum("count").alias("assets_est")).checkpoint()
    total = merged.where(F.col("wallet").isNull()).agg(F.max("assets_est")).scalar()
    return merged.where(F.col("wallet").isNotNull() & (F.col("assets_est") >= 0.75 * share * total))


def bernoulli_keep(p: float, seed: int, *cols: str):
    """True for a pseudo-random fraction ``p`` of rows, decided by a hash of
    the row's key and the seed, so the same seed and input always give the
    same sample whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return u < F.lit(p)


def sample_sales_per_collection(events: DataFrame, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """An independent Bernoulli sample of sales within every collection."""
    return events.where(bernoulli_keep(fraction, seed, "id", "txn_date"))
