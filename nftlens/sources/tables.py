"""Readers of the landed input tables.

Every input is a Parquet table ``<data_dir>/<name>.parquet``.  Readers
return the plain scan; callers select only the columns they need, and
Catalyst prunes the scan (nested fields included) and pushes filters into
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlens.session import use_utc

ASSET_RECORDS = "asset_records"
ASSET_RESPONSES = "asset_responses"
PRICE_REQUESTS = "price_requests"
BALANCE_REQUESTS = "balance_requests"
ETH_USD_HOURLY = "eth_usd_hourly"
COLLECTION_REGISTRY = "collection_registry"
TOKEN_REGISTRY = "token_registry"


# Declared schema of a raw marketplace asset (the fields the jobs use and
# the landed table carries); JSON is never read with inferred schemas.
ASSET_JSON_SCHEMA = (
    "id bigint, token_id string, num_sales bigint, name string, description string, "
    "asset_contract struct<address: string, name: string, schema_name: string, symbol: string, "
    "created_date: string>, "
    "collection struct<slug: string, name: string>, "
    "owner struct<address: string, user: struct<username: string>>, "
    "creator struct<address: string, user: struct<username: string>>, "
    "last_sale struct<event_timestamp: string, event_type: string, total_price: string, "
    "quantity: string, payment_token: struct<symbol: string, address: string, decimals: bigint, "
    "eth_price: string, usd_price: string>, transaction: struct<transaction_hash: string, "
    "block_number: string, timestamp: string, from_account: struct<address: string>, "
    "to_account: struct<address: string>>>, "
    "traits array<struct<trait_type: string, value: string, trait_count: bigint>>"
)

# The landed table adds where and when an asset was fetched.
ASSET_RECORD_SCHEMA = (ASSET_JSON_SCHEMA + ", image_url string, permalink string, "
                       "collection_key string, fetched_at timestamp")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched assets, read with their declared schema."""
    use_utc(spark)
    return spark.read.schema(ASSET_RECORD_SCHEMA).parquet(table_path(data_dir, ASSET_RECORDS))


def asset_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ASSET_RESPONSES)


def price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_REQUESTS)


def balance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BALANCE_REQUESTS)


def eth_usd_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ETH_USD_HOURLY)


def collection_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLLECTION_REGISTRY)


def token_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOKEN_REGISTRY)


def json_scan(spark: SparkSession, paths, array_files: bool = False) -> DataFrame:
    """Read raw asset JSON from files or folders with the declared schema.

    ``array_files`` reads files that each hold one JSON array of assets (one
    row per element); otherwise JSON Lines (one asset per line), which
    splits across tasks and keeps one bad line from spoiling a whole file.
    """
    use_utc(spark)
    reader = spark.read.schema(ASSET_JSON_SCHEMA).option("mode", "PERMISSIVE")
    if array_files:
        reader = reader.option("multiLine", "true")
    return reader.json(paths if isinstance(paths, str) else list(paths))
