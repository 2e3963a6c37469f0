"""How wallets behave over time: whether buyers come back, how long they hold
what they bought, and which assets change hands without a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions import parse_sale_time

DAY_MICROS = 86_400 * 1_000_000


def buyer_cohorts(events: DataFrame) -> DataFrame:
    """Wallets by the month of their first purchase, and how many of them buy
    again in each later month.

    Purchases are first counted per wallet and month, so a wallet is a few rows,
    however much it buys.
    """
    bought = (events.where(F.col("buyer").isNotNull())
              .groupBy("buyer", F.trunc("txn_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("buyer"))))
    active = bought.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("n").alias("purchases"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (active.withColumn("cohort_size", size)
            .select("cohort", "month", since.cast("int").alias("months_since"), "cohort_size", "active", "purchases",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def holding_survival(events: DataFrame, records: DataFrame) -> DataFrame:
    """Share of bought assets that are still held after so many days, per
    collection (the Kaplan-Meier estimate).

    A holding ends with the asset's next sale.  Those without one run on to the
    asset's newest fetch and count as long as they have been watched.
    """
    seen = records.groupBy("id").agg(F.max("fetched_at").alias("seen"))
    next_sale = F.lead("txn_date").over(Window.partitionBy("id").orderBy("txn_date"))
    held = events.select("id", "NFT", "txn_date", next_sale.alias("sold")).join(seen, "id")
    micros = F.unix_micros(F.coalesce("sold", "seen")) - F.unix_micros("txn_date")
    days = F.floor(F.greatest(micros, F.lit(0)) / DAY_MICROS).cast("int")
    counts = held.groupBy("NFT", days.alias("held_days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("sold").alias("resold"))
    later = Window.partitionBy("NFT").orderBy(F.col("held_days").desc())
    earlier = Window.partitionBy("NFT").orderBy("held_days")
    return (counts.withColumn("at_risk", F.sum("n").over(later)).where("resold > 0")
            .withColumn("still_held", F.product(1 - F.col("resold") / F.col("at_risk")).over(earlier))
            .select("NFT", "held_days", "at_risk", "resold", "still_held"))


def off_market_transfers(records: DataFrame) -> DataFrame:
    """Changes of an asset's owner between two fetches that no new sale explains.

    Fetches without an owner, or whose last sale has no readable time, say
    nothing either way and are passed over.
    """
    points = records.select(
        "id", F.col("asset_contract.name").alias("NFT"), F.lower("owner.address").alias("to_owner"),
        parse_sale_time("last_sale.event_timestamp").alias("txn_date"), F.col("last_sale").isNull().alias("unsold"),
        "fetched_at").where(F.col("to_owner").isNotNull() & (F.col("unsold") | F.col("txn_date").isNotNull()))
    fetches = Window.partitionBy("id").orderBy("fetched_at")
    known_since = F.min("fetched_at").over(Window.partitionBy("id", "txn_date"))
    return (points.dropDuplicates(["id", "fetched_at"])
            .withColumn("from_owner", F.lag("to_owner").over(fetches))
            .withColumn("last_seen", F.lag("fetched_at").over(fetches))
            .withColumn("known_since", known_since)
            .where((F.col("from_owner") != F.col("to_owner"))
                   & (F.col("unsold") | (F.col("known_since") < F.col("fetched_at"))))
            .select("id", "NFT", "from_owner", "to_owner", "last_seen", "fetched_at", "txn_date"))
