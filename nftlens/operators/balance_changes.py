"""Changes of wallet balances between successive lookups, in exact amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.config import NATIVE_DECIMALS
from nftlens.functions import ascii_lower, exact_units, is_digits


def wallet_balance_changes(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """One row for every successful balance answer that differs from the one
    before it, per wallet and coin.

    Balances are whole numbers of any length and are compared as such; amounts
    in coins have 18 decimals and are null where they don't fit.  Answers are
    compared within a day first and then from day to day, by the first and the
    last of each day, so a wallet that is asked all the time isn't sorted by
    one task.
    """
    tokens = registry.select(ascii_lower("contract_address").alias("contract"), "token_key",
                             F.col("decimals").alias("token_decimals"))
    native = F.col("action") == "balance"
    answers = (requests.where((F.col("status") == "1") & is_digits("result"))
               .withColumn("contract", ascii_lower("contract_address")).join(tokens, "contract", "left")
               .where(native | (F.col("action") == "tokenbalance") & F.col("token_key").isNotNull())
               .select(F.lower("address").alias("wallet"), F.when(native, "ETH").otherwise(F.col("token_key")).alias("coin"),
                       F.when(native, NATIVE_DECIMALS).otherwise(F.col("token_decimals")).alias("decimals"),
                       F.to_date("requested_at").alias("day"),
                       F.struct("requested_at", "request_id",
                                F.regexp_replace("result", "^0+(?=.)", "").alias("units")).alias("answer")))
    of_day = Window.partitionBy("wallet", "coin", "day").orderBy("answer")
    within = answers.select("wallet", "coin", "decimals", "answer", F.lag("answer").over(of_day).alias("prev"))
    days = answers.groupBy("wallet", "coin", "decimals", "day").agg(
        F.min("answer").alias("answer"), F.max("answer").alias("last"))
    between = days.select("wallet", "coin", "decimals", "answer",
                          F.lag("last").over(Window.partitionBy("wallet", "coin").orderBy("day")).alias("prev"))
    pairs = within.unionByName(between).where(F.col("prev.units") != F.col("answer.units"))

    def coins(answer: str) -> Column:
        return exact_units(F.col(f"{answer}.units"), F.col("decimals"))

    # Whole units are subtracted, as the difference of two decimals would lose its last digit.
    units = F.col("answer.units").try_cast("decimal(38,0)") - F.col("prev.units").try_cast("decimal(38,0)")
    change = F.concat(units.cast("string"), F.lit("E-"), F.col("decimals").cast("string")).try_cast("decimal(38,18)")
    return pairs.select(
        F.col("answer.request_id").alias("request_id"), "wallet", "coin", F.col("prev.requested_at").alias("prev_as_of"),
        F.col("answer.requested_at").alias("as_of"), coins("prev").alias("prev_balance"), coins("answer").alias("balance"),
        F.when(coins("prev").isNotNull() & coins("answer").isNotNull(), change).alias("change"))
