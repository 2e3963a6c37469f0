"""Learned models over the sale history: a sale-price regressor and wallet
segments.  Both train with Spark ML on features built by DataFrame joins
and windows, so training data never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.operators.common import exact_median
from nftlens.operators.events import eth_like
from nftlens.session import shared_dir

#: Features of a sale that are compared with the mean of its collection.
RELATIVE = ["log_rarity", "log_sales", "months"]
FEATURES = ["prev_gap", *RELATIVE]


def price_features(events: DataFrame, current: DataFrame, rarity: DataFrame,
                   cutoff: str) -> DataFrame:
    """Per ETH/WETH sale: target ``y`` = log10(amount) and what was known of
    the asset: the price of its latest earlier sale before ``cutoff`` (so no
    later target is used), trait rarity, number of sales, and the months from
    the sale to ``cutoff``."""
    cut = F.to_timestamp(F.lit(cutoff))
    sales = (events.where(eth_like() & (F.col("amount") > 0))
             .select("id", "NFT", "txn_date", F.log10("amount").alias("y"),
                     F.months_between("txn_date", cut).alias("months")))
    known = F.when(F.col("txn_date") < cut, F.col("y"))
    w = Window.partitionBy("id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    sales = sales.withColumn("prev", F.last(known, ignorenulls=True).over(w))
    assets = current.select("id", F.log1p(F.coalesce("num_sales", F.lit(0)).cast("double"))
                            .alias("log_sales"))
    return (sales.join(assets, "id", "left")
            .join(rarity.select("id", F.log("rarity").alias("log_rarity")), "id", "left"))


def sale_price_model(events: DataFrame, current: DataFrame, rarity: DataFrame,
                     test_start: str = "2022-05-01", test_end: str = "2022-06-01") -> DataFrame:
    """Predict log10 ETH price of the sales from ``test_start`` to
    ``test_end`` from the sales before.

    The median price of the collection (of all sales for a new collection) is
    the starting point, and a linear model learns how far a sale lies from it
    by the asset's last price, rarity, number of sales and time.  A lasso
    penalty of three standard errors keeps a feature's weight at zero unless
    its effect stands out from the noise, so it needs no tuning.  A feature
    without a value counts as the collection's mean.  Without any earlier sale
    there is nothing to learn from, and predictions are null.
    """
    shared_dir(events.sparkSession)
    sales = price_features(events, current, rarity, test_start).checkpoint()
    start, end = (F.to_timestamp(F.lit(x)) for x in (test_start, test_end))
    train = sales.where(F.col("txn_date") < start)
    test = sales.where((F.col("txn_date") >= start) & (F.col("txn_date") < end))
    # Medians come from a distributed sort: no task holds a collection's prices.
    overall = (exact_median(train.select(F.lit(1).alias("all"), "y"), "all", "y")
               .select("median").scalar())
    means = train.groupBy(F.col("NFT").alias("m_nft")).agg(*[F.avg(c).alias(f"mean_{c}") for c in RELATIVE])
    medians = exact_median(train, "NFT", "y").withColumnRenamed("NFT", "b_nft")

    def featured(rows: DataFrame) -> DataFrame:
        based = (rows.join(medians, F.col("NFT").eqNullSafe(F.col("b_nft")), "left")
                 .join(means, F.col("NFT").eqNullSafe(F.col("m_nft")), "left")
                 .withColumn("base", F.coalesce("median", overall)))
        return based.select(
            "id", "txn_date", "base", (F.col("y") - F.col("base")).alias("gap"),
            F.coalesce(F.col("prev") - F.col("base"), F.lit(0.0)).alias("prev_gap"),
            *[F.coalesce(F.col(c) - F.col(f"mean_{c}"), F.lit(0.0)).alias(c) for c in RELATIVE])

    known = featured(train).checkpoint()
    n, spread = known.agg(F.count("gap"), F.stddev_pop("gap")).first()
    if not n:
        return test.select("id", "txn_date", F.lit(None).cast("double").alias("predicted"))
    gaps = LinearRegression(labelCol="gap", predictionCol="beyond", fitIntercept=False,
                            elasticNetParam=1.0, regParam=3 * spread / n ** 0.5)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gaps]).fit(known)
    return model.transform(featured(test)).select(
        "id", "txn_date", (F.col("base") + F.col("beyond")).alias("predicted"))


SEGMENT_FEATURES = ["assets", "collections", "buys", "sells", "eth_bought", "eth_sold",
                    "eth_balance", "tokens", "token_balance"]


def wallet_features(current: DataFrame, events: DataFrame, native: DataFrame,
                    tokens: DataFrame, registry: DataFrame) -> DataFrame:
    """Behavioural features per wallet on a log scale: holdings, trading
    activity, the native balance, and how many tokens it holds and how much
    of them in whole units (``tokens``: newest balance per wallet and token)."""
    held = (current.where(F.col("owner.address").isNotNull())
            .groupBy(F.lower("owner.address").alias("wallet"))
            .agg(F.count(F.lit(1)).alias("assets"),
                 F.countDistinct("asset_contract.name").alias("collections")))
    eth_amount = F.when(eth_like(), F.col("amount"))
    buys = (events.where(F.col("buyer").isNotNull()).groupBy(F.col("buyer").alias("wallet"))
            .agg(F.count(F.lit(1)).alias("buys"), F.sum(eth_amount).alias("eth_bought")))
    sells = (events.where(F.col("seller").isNotNull()).groupBy(F.col("seller").alias("wallet"))
             .agg(F.count(F.lit(1)).alias("sells"), F.sum(eth_amount).alias("eth_sold")))
    bal = native.select(F.col("addr_key").alias("wallet"),
                        (F.col("ETH_Balance").try_cast("double") / F.lit(1e18)).alias("eth_balance"))
    units = F.col("value").try_cast("double") / F.pow(F.lit(10.0), F.col("decimals"))
    owned = (tokens.join(registry.select("token_key", "decimals"), "token_key")
             .groupBy(F.col("addr_key").alias("wallet"))
             .agg(F.count_if(units > 0).alias("tokens"), F.sum(units).alias("token_balance")))
    wallets = (held.join(buys, "wallet", "full").join(sells, "wallet", "full")
               .join(bal, "wallet", "left").join(owned, "wallet", "left"))
    out = wallets.fillna(0, subset=SEGMENT_FEATURES)
    for c in SEGMENT_FEATURES:
        out = out.withColumn(c, F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    return out


def wallet_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of wallets over standardised behavioural features."""
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(features)
    return (model.transform(features)
            .select("wallet", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES))
