"""Shared inputs of the jobs, built lazily from a data folder.

``Inputs`` wires the landed tables to the intermediate DataFrames that many
jobs start from (current assets, the sales table, per-second rate answers,
newest balance answers).  Nothing is computed until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators import assets as A
from nftlens.operators import balances as B
from nftlens.operators import events as E
from nftlens.operators import rates as R
from nftlens.sources import tables as T
from nftlens.sources.lookup_log import stored_answers
from nftlens.session import use_utc


class Inputs:
    """Lazily built DataFrames over one data folder, optionally as of a day
    (rows fetched or requested before the end of that UTC day).  With
    ``assets_json``, a folder of raw asset JSON (one array per file) fetched on
    that day takes the place of the landed asset table.  With ``lookups``, rates and
    balances are stored answers instead of the recorded requests: those under a path, or
    a DataFrame with one answer per key.  ``known_sales`` takes the place of the fetched
    assets where the sales row of each is known already; it lies by collection."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, assets_json: str | None = None,
                 lookups: str | DataFrame | None = None, known_sales: DataFrame | None = None):
        self.lookups = lookups
        self.known_sales = known_sales
        self.spark = use_utc(spark)
        self.assets_json = assets_json
        self.data_dir = data_dir
        self.as_of = as_of

    def _cut(self, df: DataFrame, column: str) -> DataFrame:
        if self.as_of is None:
            return df
        end = F.to_timestamp(F.date_add(F.lit(str(self.as_of)).cast("date"), 1))
        return df.where(F.col(column) < end)

    @cached_property
    def records(self) -> DataFrame:
        if self.known_sales is not None:
            return self.known_sales
        if self.assets_json is not None:
            fetched = F.current_timestamp() if self.as_of is None else F.to_timestamp(F.lit(str(self.as_of)))
            return (T.json_scan(self.spark, self.assets_json, array_files=True)
                    .withColumn("fetched_at", fetched))
        return self._cut(T.asset_records(self.spark, self.data_dir), "fetched_at")

    @cached_property
    def price_requests(self) -> DataFrame:
        return self._cut(T.price_requests(self.spark, self.data_dir), "requested_at")

    @cached_property
    def balance_requests(self) -> DataFrame:
        return self._cut(T.balance_requests(self.spark, self.data_dir), "requested_at")

    @cached_property
    def token_registry(self) -> DataFrame:
        return T.token_registry(self.spark, self.data_dir)

    @cached_property
    def collection_registry(self) -> DataFrame:
        return T.collection_registry(self.spark, self.data_dir)

    @cached_property
    def hourly(self) -> DataFrame:
        return T.eth_usd_hourly(self.spark, self.data_dir)

    @cached_property
    def responses(self) -> DataFrame:
        return T.asset_responses(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        return A.current_assets(self.records)

    @cached_property
    def sales(self) -> DataFrame:
        return self.known_sales if self.known_sales is not None else A.sales_flatten(self.current)

    @cached_property
    def price_keys(self) -> DataFrame:
        return A.price_keys(self.sales)

    @cached_property
    def owner_keys(self) -> DataFrame:
        return A.owner_keys(self.sales)

    def _found(self, source: str) -> DataFrame:
        stored = self.lookups if isinstance(self.lookups, DataFrame) else stored_answers(self.spark, self.lookups)
        return stored.where((F.col("source") == source) & (F.col("status") == "ok"))

    @cached_property
    def answers(self) -> DataFrame:
        if self.lookups:
            return self._found("price").select(F.col("key").cast("long").alias("ts"), F.col("value").alias("USD_Rate"))
        return R.price_answers(self.price_requests)

    @cached_property
    def rates(self) -> DataFrame:
        return R.usd_rate_lookup(self.price_keys, self.answers)

    @cached_property
    def native(self) -> DataFrame:
        if self.lookups:
            return self._found("balance").where("token = 'ETH'").select(
                F.col("key").alias("addr_key"), F.col("value").alias("ETH_Balance"))
        return B.native_answers(self.balance_requests)

    @cached_property
    def token_answers(self) -> DataFrame:
        if self.lookups:
            return self._found("balance").where("token <> 'ETH'").select(
                F.col("key").alias("addr_key"), F.col("token").alias("token_key"), "value")
        return B.token_answers(self.balance_requests, self.token_registry)

    @cached_property
    def sale_events(self) -> DataFrame:
        return E.sale_events(self.records, self.answers)
