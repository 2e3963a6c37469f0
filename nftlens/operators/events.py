"""The sale history and the market statistics built on it.

``sale_events`` keeps every sale seen in any fetch, once: an asset's
``last_sale`` changes between fetches, so the fetch log holds a history of
sales.  Amounts respect the payment token's decimals; USD values use the
ETH/USD answer for the sale's second and exist only for ETH and WETH sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.config import ETH_LIKE_SYMBOLS
from nftlens.functions import epoch_seconds, parse_sale_time, scale_units
from nftlens.operators.common import exact_median, latest_per_key, top_n_per_group

SALE_EVENT_COLUMNS = ["id", "NFT", "token_id", "txn_date", "seller", "buyer",
                      "payment_type", "amount", "usd_value"]


def eth_like(column: str = "payment_type"):
    return F.col(column).isin(*ETH_LIKE_SYMBOLS)


def sale_rows(records: DataFrame) -> DataFrame:
    """Every fetched row that carries a readable sale, before deduplication."""
    sale = F.col("last_sale")
    tx = sale["transaction"]
    return (records.select(
        "id",
        F.col("asset_contract.name").alias("NFT"),
        "token_id",
        parse_sale_time(sale["event_timestamp"]).alias("txn_date"),
        F.lower(tx["from_account"]["address"]).alias("seller"),
        F.lower(tx["to_account"]["address"]).alias("buyer"),
        sale["payment_token"]["symbol"].alias("payment_type"),
        scale_units(sale["total_price"], sale["payment_token"]["decimals"]).alias("amount"),
        "fetched_at")
        .where(F.col("txn_date").isNotNull()))


def dedupe_sales(rows: DataFrame) -> DataFrame:
    """One row per (id, txn_date): the one from the newest fetch."""
    return latest_per_key(rows, ["id", "txn_date"], [F.col("fetched_at").desc()])


def value_sales(sales: DataFrame, answers: DataFrame) -> DataFrame:
    """Attach ``usd_value`` from the per-second rate answers (ETH/WETH only)."""
    keyed = sales.withColumn("_unix", epoch_seconds("txn_date"))
    joined = keyed.join(answers, keyed["_unix"] == answers["ts"], "left")
    return joined.withColumn(
        "usd_value", F.when(eth_like(), F.col("amount") * F.col("USD_Rate").try_cast("double"))
    ).select(*SALE_EVENT_COLUMNS)


def sale_events(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Deduplicated, token-aware sale history with USD values."""
    return value_sales(dedupe_sales(sale_rows(records)), answers)


def resale_returns(events: DataFrame) -> DataFrame:
    """Price change between consecutive sales of one asset, with the
    holding time, for pairs paid in ETH/WETH with a positive earlier price."""
    w = Window.partitionBy("id").orderBy("txn_date")
    paired = (events
              .withColumn("prev_txn_date", F.lag("txn_date").over(w))
              .withColumn("prev_amount", F.lag("amount").over(w))
              .withColumn("prev_type", F.lag("payment_type").over(w)))
    kept = paired.where(F.col("prev_txn_date").isNotNull() & eth_like() & eth_like("prev_type")
                        & (F.col("prev_amount") > 0))
    held = (F.unix_micros("txn_date") - F.unix_micros("prev_txn_date")) / F.lit(86400e6)
    return kept.select("id", "NFT", "prev_txn_date", "txn_date", "prev_amount", "amount",
                       (F.col("amount") / F.col("prev_amount")).alias("ratio"),
                       held.alias("held_days"))


def wash_trade_candidates(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Self-sales, and round trips: a sale undoing an earlier sale of the
    same asset between the same two wallets within ``window_days``.

    The round-trip search is an equi-join on (id, wallet pair), so only the
    sales of one asset between one pair of wallets are compared.
    """
    base = events.select("id", "txn_date", "NFT", "seller", "buyer")
    selfs = (base.where(F.col("seller").isNotNull() & (F.col("seller") == F.col("buyer")))
             .select("id", "txn_date", F.lit("self").alias("reason"), "NFT", "buyer"))
    p = base.select("id", F.col("txn_date").alias("p_date"), F.col("seller").alias("p_seller"),
                    F.col("buyer").alias("p_buyer"))
    s = base.where(F.col("seller").isNotNull() & F.col("buyer").isNotNull())
    cond = ((s["id"] == p["id"]) & (s["seller"] == p["p_buyer"]) & (s["buyer"] == p["p_seller"]))
    gap = F.unix_micros("txn_date") - F.unix_micros("p_date")
    trips = (s.join(p, cond)
             .where((gap > 0) & (gap <= F.lit(window_days * 86400 * 1_000_000)))
             .select(s["id"], "txn_date", F.lit("round_trip").alias("reason"), "NFT", "buyer")
             .distinct())
    return selfs.unionByName(trips)


def daily_active_wallets(events: DataFrame) -> DataFrame:
    """Per UTC day: sales, distinct buyers, sellers and trading wallets."""
    day = F.to_date("txn_date").alias("day")
    counts = (events.groupBy(day)
              .agg(F.count(F.lit(1)).alias("sales"),
                   F.countDistinct("buyer").alias("buyers"),
                   F.countDistinct("seller").alias("sellers")))
    wallets = (events.select(day, F.explode(F.array("buyer", "seller")).alias("wallet"))
               .groupBy("day").agg(F.countDistinct("wallet").alias("wallets")))
    return counts.join(wallets, "day", "left").select(
        "day", "sales", "buyers", "sellers", F.coalesce("wallets", F.lit(0)).alias("wallets"))


def collection_daily_stats(events: DataFrame) -> DataFrame:
    """Per collection and UTC day: sales, ETH and USD volume, floor and top
    ETH price, distinct buyers."""
    eth_amount = F.when(eth_like(), F.col("amount"))
    return (events.groupBy("NFT", F.to_date("txn_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum(eth_amount).alias("eth_volume"),
                 F.min(eth_amount).alias("floor_eth"),
                 F.max(eth_amount).alias("max_eth"),
                 F.sum("usd_value").alias("usd_volume"),
                 F.countDistinct("buyer").alias("buyers")))


def collection_monthly_leaderboard(events: DataFrame, n: int = 10) -> DataFrame:
    """Top n collections by USD volume in each calendar month."""
    monthly = (events.where(F.col("NFT").isNotNull())
               .groupBy(F.trunc("txn_date", "month").alias("month"), "NFT")
               .agg(F.sum("usd_value").alias("usd_volume"), F.count(F.lit(1)).alias("sales")))
    order = [F.col("usd_volume").desc_nulls_last(), F.col("NFT").asc()]
    return (top_n_per_group(monthly, ["month"], order, n)
            .select("month", F.col("rank").cast("int").alias("rank"), "NFT", "usd_volume", "sales"))


def payment_token_mix(events: DataFrame) -> DataFrame:
    """Per collection and payment token: sales and share of the
    collection's sales (the window runs over the small aggregate)."""
    mix = events.groupBy("NFT", "payment_type").agg(F.count(F.lit(1)).alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("NFT"))
    return mix.withColumn("share", F.col("sales") / total)


def price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Sales priced at least ``factor`` times their collection's median ETH
    price (exact median, the mean of the middle two for even counts, found
    by positions in a distributed sort so a large collection is split)."""
    priced = events.where(eth_like() & (F.col("amount") > 0))
    medians = exact_median(priced, "NFT", "amount").withColumnRenamed("NFT", "m_nft")
    return (priced.join(medians, priced["NFT"].eqNullSafe(medians["m_nft"]))
            .where(F.col("amount") >= F.lit(factor) * F.col("median"))
            .select("id", "txn_date", "NFT", "amount", "median",
                    (F.col("amount") / F.col("median")).alias("ratio")))


def collection_floor_history(events: DataFrame, days: int = 7) -> DataFrame:
    """Per collection and UTC day with ETH/WETH sales: the day's floor and
    the rolling floor over the last ``days`` days (that day included).

    Sales are first reduced to one row per (collection, day); the rolling
    window then runs over those daily rows only.
    """
    daily = (events.where(eth_like() & F.col("amount").isNotNull() & F.col("NFT").isNotNull())
             .groupBy("NFT", F.to_date("txn_date").alias("day"))
             .agg(F.min("amount").alias("floor_eth"), F.count(F.lit(1)).alias("sales")))
    w = (Window.partitionBy("NFT").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn(f"floor_{days}d", F.min("floor_eth").over(w)).select(
        "NFT", "day", "sales", "floor_eth", f"floor_{days}d")


def wallet_realized_pnl(events: DataFrame) -> DataFrame:
    """Realised ETH profit per wallet from reselling assets it had bought.

    Consecutive sales of one asset are paired (per-asset window, small
    groups); when the earlier sale's buyer is the later sale's seller and
    both were paid in ETH or WETH, the wallet realised ``later - earlier``.
    One row per wallet with at least one such resale.
    """
    w = Window.partitionBy("id").orderBy("txn_date")
    paired = (events.select("id", "txn_date", "seller", "buyer", "payment_type", "amount")
              .withColumn("prev_buyer", F.lag("buyer").over(w))
              .withColumn("prev_amount", F.lag("amount").over(w))
              .withColumn("prev_type", F.lag("payment_type").over(w)))
    resales = paired.where(F.col("seller").isNotNull() & (F.col("seller") == F.col("prev_buyer"))
                           & eth_like() & eth_like("prev_type")
                           & F.col("amount").isNotNull() & F.col("prev_amount").isNotNull())
    gain = F.col("amount") - F.col("prev_amount")
    return (resales.groupBy(F.col("seller").alias("wallet"))
            .agg(F.count(F.lit(1)).alias("resales"),
                 F.sum("prev_amount").alias("cost_eth"),
                 F.sum("amount").alias("proceeds_eth"),
                 F.sum(gain).alias("realized_eth"),
                 (F.count_if(gain > 0) / F.count(F.lit(1))).alias("win_rate")))
