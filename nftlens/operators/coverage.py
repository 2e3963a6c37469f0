"""Fetch coverage of the configured collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions import ascii_lower

# The collection registry is configuration; anything larger is a mistake.


def fetch_coverage(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Per configured collection: whether it is enabled, how many records
    and distinct assets were fetched, the newest fetch, and how many records
    disagree with its configured contract (address ignoring ASCII case, or
    name exactly)."""
    reg = registry.select("collection_key", ascii_lower("contract_address").alias("reg_address"),
                          F.col("contract_name").alias("reg_name"))
    recs = records.select("collection_key", "id", "fetched_at",
                          ascii_lower("asset_contract.address").alias("address"),
                          F.col("asset_contract.name").alias("name"))
    mismatch = (~F.col("address").eqNullSafe(F.col("reg_address"))
                | ~F.col("name").eqNullSafe(F.col("reg_name")))
    per = (recs.join(reg, "collection_key")
           .groupBy("collection_key")
           .agg(F.count(F.lit(1)).alias("records"),
                F.countDistinct("id").alias("current_assets"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.count_if(mismatch).alias("contract_mismatch")))
    return (registry.select("collection_key", "enabled")
            .join(per, "collection_key", "left")
            .select("collection_key", "enabled",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("current_assets", F.lit(0)).alias("current_assets"),
                    "last_fetched_at",
                    F.coalesce("contract_mismatch", F.lit(0)).alias("contract_mismatch")))
