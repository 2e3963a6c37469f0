"""The marketplace asset source: ``spark.read.format("nft_marketplace")``.

One input partition per configured collection; each partition requests
that collection's assets ordered by sale price, highest first, up to
``limit`` (the request the marketplace API supports), and yields one row per
asset in the landed shape.  A failed request fails the task loudly (Spark
retries it); it never lands a ``null`` file.

The fetch itself goes through a transport, ``HttpAssetTransport`` for the live
API.  Recorded responses need no source: ``recorded_assets`` answers from their
table.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from nftlens.session import ship_package
from nftlens.sources.responses import land_assets, newest_listings

SOURCE_SCHEMA = ("collection_key string, rank int, asset_id bigint, token_id string, "
                 "num_sales bigint, contract_name string, owner_address string, "
                 "username string, event_timestamp string, total_price string, "
                 "payment_symbol string")


def _price(asset: dict) -> Decimal:
    sale = asset.get("last_sale") or {}
    text = str(sale.get("total_price") or "").strip()
    try:
        price = Decimal(text)
    except InvalidOperation:
        return Decimal(-1)
    return price if price.is_finite() else Decimal(-1)


def _row(key: str, rank: int, a: dict) -> tuple:
    owner = a.get("owner") or {}
    user = owner.get("user")
    username = user.get("username") if isinstance(user, dict) else user
    sale = a.get("last_sale") or {}
    token = sale.get("payment_token") or {}
    ns = a.get("num_sales")
    try:
        ns = int(ns) if ns is not None else None
    except (TypeError, ValueError):
        ns = None
    return (key, rank, a.get("id"), a.get("token_id"), ns,
            (a.get("asset_contract") or {}).get("name"), owner.get("address"), username,
            sale.get("event_timestamp"), sale.get("total_price"), token.get("symbol"))


class HttpAssetTransport:
    """Requests ``<base_url>?asset_contract_address=...&order_by=sale_price
    &order_direction=desc&limit=n`` and returns the ``assets`` array."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = 30.0):
        self.base_url = base_url
        self.api_key = api_key
        self.timeout = timeout

    def assets(self, collection_key: str, contract: str, limit: int) -> list[dict]:
        query = urllib.parse.urlencode({"asset_contract_address": contract,
                                        "order_by": "sale_price", "order_direction": "desc",
                                        "limit": limit})
        req = urllib.request.Request(f"{self.base_url}?{query}")
        if self.api_key:
            req.add_header("X-API-KEY", self.api_key)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            body = json.loads(resp.read().decode("utf-8"))
        if not isinstance(body, dict) or not isinstance(body.get("assets"), list):
            raise RuntimeError(f"marketplace answered without an asset list for {collection_key}")
        return body["assets"]


class _CollectionPartition(InputPartition):
    def __init__(self, key: str, contract: str, limit: int):
        super().__init__(key)
        self.key, self.contract, self.limit = key, contract, limit


class _Reader(DataSourceReader):
    def __init__(self, options: dict, transport):
        self.options = options
        self.transport = transport

    def partitions(self):
        limit = int(self.options.get("limit", "50"))
        out = []
        for item in self.options.get("collections", "").split(","):
            if item.strip():
                key, _, contract = item.strip().partition("=")
                out.append(_CollectionPartition(key, contract or key, limit))
        return out

    def read(self, partition: _CollectionPartition):
        assets = self.transport.assets(partition.key, partition.contract, partition.limit)
        ordered = sorted(assets, key=_price, reverse=True)[: partition.limit]
        for rank, a in enumerate(ordered, start=1):
            yield _row(partition.key, rank, a)


class MarketplaceDataSource(DataSource):
    """Options: ``collections`` = comma list of ``key=contract``; ``limit``;
    ``base_url`` and ``api_key`` of the live API."""

    @classmethod
    def name(cls) -> str:
        return "nft_marketplace"

    def schema(self) -> str:
        return SOURCE_SCHEMA

    def reader(self, schema):
        transport = HttpAssetTransport(self.options["base_url"], self.options.get("api_key"))
        return _Reader(self.options, transport)


def read_marketplace(spark: SparkSession, collections: list[tuple[str, str]], limit: int = 50,
                     **options: str) -> DataFrame:
    """Fetch the top ``limit`` assets by sale price of each collection."""
    ship_package(spark)
    spark.dataSource.register(MarketplaceDataSource)
    spec = ",".join(f"{k}={c}" for k, c in collections)
    reader = spark.read.format("nft_marketplace").option("collections", spec).option(
        "limit", str(limit))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def recorded_assets(responses: DataFrame, collections: DataFrame, limit: int = 50) -> DataFrame:
    """What the source returns for ``collections`` (``collection_key``), from the
    newest usable recorded response of each.  Only one response a collection is
    unpacked and ranked."""
    keys = collections.select("collection_key")
    newest = newest_listings(responses.join(keys.distinct(), "collection_key", "left_semi"))
    # Equal prices keep the order of the response.
    landed = land_assets(newest).withColumn("position", F.monotonically_increasing_id())
    text = F.trim("total_price")
    number = text.try_cast("double")
    usable = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))
    # Doubles order numbers of any length, decimals tell close ones apart.
    order = [F.when(usable, number).otherwise(-1.0).desc(),
             F.coalesce(F.when(usable, text.try_cast("decimal(38,6)")), F.lit(-1)).desc(), F.col("position")]
    ranked = landed.withColumn("rank", F.row_number().over(Window.partitionBy("collection_key").orderBy(*order)))
    return (ranked.where(F.col("rank") <= limit).join(keys, "collection_key")
            .select(*[column.split()[0] for column in SOURCE_SCHEMA.split(",")]))
