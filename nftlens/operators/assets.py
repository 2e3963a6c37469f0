"""Current assets and the sales table built from them.

An asset is fetched again and again (daily fetches, late landings, exact
repeats).  The *current* asset is the row with the greatest ``fetched_at``
per ``id``; the sales table has one row per current asset, unsold ones
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.config import SALE_DECIMALS
from nftlens.functions import epoch_seconds, parse_sale_time, scale_units
from nftlens.operators.common import latest_per_key, top_n_per_group

SALES_COLUMNS = ["id", "NFT", "token_id", "num_sales", "username", "owner_address",
                 "txn_date", "payment_amt", "payment_type"]


def current_assets(records: DataFrame) -> DataFrame:
    """Per id, the fetched row with the greatest ``fetched_at``.

    Rows sharing id and fetched_at are copies, so the tie is harmless.
    """
    return latest_per_key(records, ["id"], [F.col("fetched_at").desc()])


def as_of(records: DataFrame, day) -> DataFrame:
    """Rows fetched before the end of the UTC day ``day`` (a date)."""
    end = F.to_timestamp(F.date_add(F.lit(day).cast("date"), 1))
    return records.where(F.col("fetched_at") < end)


def sales_flatten(current: DataFrame, *keep: str) -> DataFrame:
    """One sales row per current asset (the Processed NFT_Collection table),
    with the columns of ``current`` that are named in ``keep``.

    Amounts are divided by 10^18 whatever the payment token, as the
    published tables have always done; see ``events.sale_events`` for the
    token-aware history.
    """
    sale = F.col("last_sale")
    return current.select(
        "id",
        F.col("asset_contract.name").alias("NFT"),
        "token_id",
        "num_sales",
        F.col("owner.user.username").alias("username"),
        F.col("owner.address").alias("owner_address"),
        parse_sale_time(sale["event_timestamp"]).alias("txn_date"),
        scale_units(sale["total_price"], SALE_DECIMALS).alias("payment_amt"),
        sale["payment_token"]["symbol"].alias("payment_type"),
        *keep,
    )


def landed_sales(landed: DataFrame) -> DataFrame:
    """One sales row per asset as landed from the raw responses; times and
    amounts are read as in ``sales_flatten``."""
    return landed.select(
        F.col("contract_name").alias("NFT"), "token_id", "num_sales", "username", "owner_address",
        parse_sale_time("event_timestamp").alias("txn_date"),
        scale_units("total_price", SALE_DECIMALS).alias("payment_amt"),
        F.col("payment_symbol").alias("payment_type"))


def asset_listing(current: DataFrame) -> DataFrame:
    """Exploratory listing: the asset's own name, sale time and price as raw
    text, nothing parsed or trimmed."""
    sale = F.col("last_sale")
    return current.select(
        "id", "token_id", "num_sales", "name",
        F.col("owner.address").alias("owner_address"),
        F.col("owner.user.username").alias("username"),
        sale["event_timestamp"].alias("txn_date"),
        sale["total_price"].alias("payment_price"),
        sale["payment_token"]["symbol"].alias("payment_type"),
    )


def lookup_base(sales: DataFrame) -> DataFrame:
    """The columns that the key tables of the lookups are made from."""
    return sales.select("id", "NFT", "owner_address", "txn_date")


def price_keys(sales: DataFrame) -> DataFrame:
    """One price-lookup key per sales row, duplicates kept (CCompare)."""
    return sales.select("id", "NFT", "txn_date", epoch_seconds("txn_date").alias("unix"))


def owner_keys(sales: DataFrame) -> DataFrame:
    """One key per owner address as written (EScan).

    Keeps the collection of the owner's latest sale; ties, including owners
    whose dates are all null, go to the greatest collection name.  Planned
    as a partial and final aggregate, so a custody wallet owning a large
    share of all assets is combined map-side.
    """
    return (sales.groupBy("owner_address")
            .agg(F.max(F.struct("txn_date", "NFT")).alias("_latest"))
            .select("owner_address", F.col("_latest.NFT").alias("NFT")))


def owner_collection_pairs(sales: DataFrame) -> DataFrame:
    """Distinct (collection, owner) pairs; nulls are values of their own."""
    return sales.select("NFT", "owner_address").distinct()


def top_assets_per_collection(sales: DataFrame, n: int = 50) -> DataFrame:
    """The n most expensive sales per collection (the marketplace request's
    order and limit)."""
    order = [F.col("payment_amt").desc_nulls_last(), F.col("token_id").asc(), F.col("id").asc()]
    return (top_n_per_group(sales, ["NFT"], order, n)
            .select("NFT", F.col("rank").cast("int").alias("rank"), "id", "token_id", "payment_amt"))


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns kept."""
    return df.where(F.col(column).isNull())


def row_count(df: DataFrame) -> DataFrame:
    """A one-row table holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))
