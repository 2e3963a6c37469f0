"""Wallet balances from recorded balance lookups.

Each lookup attempt is a row of ``balance_requests``.  A successful answer
has status '1' and an all-digit result (base units as text).  Addresses are
matched ignoring ASCII case; the newest successful answer wins.  Balances
are the latest at request time, not at sale time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.config import (COLLECTION_WALLET_TOKENS, EXACT_TOKENS, NATIVE_DECIMALS,
                            PUBLISHED_TOKENS, TokenColumn)
from nftlens.functions import (ascii_lower, exact_units, format_units_float32_text, is_digits,
                               token_map_get)

def _newest():
    return F.struct("requested_at", "request_id")



def successful(requests: DataFrame, action: str) -> DataFrame:
    """Successful answers of one action ('balance' or 'tokenbalance')."""
    return requests.where((F.col("action") == action) & (F.col("status") == "1")
                          & is_digits("result"))


def native_answers(requests: DataFrame) -> DataFrame:
    """Newest successful native balance per address: ``(addr_key, ETH_Balance)``."""
    return (successful(requests, "balance")
            .select(ascii_lower("address").alias("addr_key"), "result", "requested_at", "request_id")
            .groupBy("addr_key")
            .agg(F.max_by("result", _newest()).alias("ETH_Balance")))


def token_answers(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Newest successful balance per address and registry token:
    ``(addr_key, token_key, value)``."""
    tokens = registry.select("token_key", ascii_lower("contract_address").alias("contract_key"))
    answers = (successful(requests, "tokenbalance")
               .select(ascii_lower("address").alias("addr_key"),
                       ascii_lower("contract_address").alias("contract_key"),
                       "result", "requested_at", "request_id"))
    return (answers.join(tokens, "contract_key")
            .groupBy("addr_key", "token_key")
            .agg(F.max_by("result", _newest()).alias("value")))


def token_maps(token_ans: DataFrame) -> DataFrame:
    """Per address, a map from token key to base-unit text (at most one entry
    per registry token)."""
    return (token_ans.groupBy("addr_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("token_key", "value")))
                 .alias("Token_Balance")))


def native_balance_lookup(keys: DataFrame, native: DataFrame) -> DataFrame:
    """ETH_Balance table: each owner key with its newest native balance."""
    k = keys.where(F.col("owner_address").isNotNull())
    return (k.join(native, ascii_lower(k["owner_address"]) == native["addr_key"], "left")
            .select("owner_address", "NFT", "ETH_Balance"))


def token_balance_lookup(keys: DataFrame, maps: DataFrame) -> DataFrame:
    """Token_Balance table: each owner key with its map of token balances
    (empty when no token was answered)."""
    k = keys.where(F.col("owner_address").isNotNull())
    empty = F.create_map().cast("map<string,string>")
    return (k.join(maps, ascii_lower(k["owner_address"]) == maps["addr_key"], "left")
            .select("owner_address", "NFT",
                    F.coalesce(F.col("Token_Balance"), empty).alias("Token_Balance")))


def native_balance_table(eth: DataFrame) -> DataFrame:
    """Structured ETH_Balance: wei text to ETH via a 32-bit float, formatted."""
    return eth.select("owner_address",
                      format_units_float32_text("ETH_Balance", NATIVE_DECIMALS).alias("ETH"))


def token_balance_table(tokens: DataFrame,
                        columns: Sequence[TokenColumn] = PUBLISHED_TOKENS) -> DataFrame:
    """Structured Token_Balance: one formatted column per token of the map."""
    return tokens.select(
        "owner_address",
        *[format_units_float32_text(token_map_get("Token_Balance", t.key), t.decimals)
          .alias(t.column) for t in columns])


def published_balances(eth_table: DataFrame, token_table: DataFrame) -> DataFrame:
    """Final_Balance: native balances left-joined to token balances on the
    owner address as written; token-only owners are dropped."""
    cols = [c for c in token_table.columns if c != "owner_address"]
    return (eth_table.join(token_table, "owner_address", "left")
            .select("owner_address", "ETH", *cols))


def published_balances_from_keys(keys: DataFrame, native: DataFrame, maps: DataFrame,
                                 columns: Sequence[TokenColumn] = PUBLISHED_TOKENS) -> DataFrame:
    """Final_Balance in one pass over the owner keys: each key is joined
    many-to-one to its newest native balance and its token map, then
    formatted.  Same rows as joining the structured native and token tables
    on the owner address, without building both and joining them again."""
    k = keys.where(F.col("owner_address").isNotNull()).select(
        "owner_address", ascii_lower("owner_address").alias("addr_key"))
    joined = k.join(native, "addr_key", "left").join(maps, "addr_key", "left")
    return joined.select(
        "owner_address",
        format_units_float32_text("ETH_Balance", NATIVE_DECIMALS).alias("ETH"),
        *[format_units_float32_text(token_map_get("Token_Balance", t.key), t.decimals)
          .alias(t.column) for t in columns])


def collection_wallets(pairs: DataFrame, native: DataFrame, token_ans: DataFrame,
                       columns: Sequence[TokenColumn] = COLLECTION_WALLET_TOKENS) -> DataFrame:
    """All five balances per (collection, owner) pair, formatted."""
    p = pairs.where(F.col("owner_address").isNotNull()).withColumn(
        "addr_key", ascii_lower("owner_address"))
    wide = (token_ans.groupBy("addr_key")
            .pivot("token_key", [t.key for t in columns])
            .agg(F.first("value")))
    joined = p.join(native, "addr_key", "left").join(wide, "addr_key", "left")
    return joined.select(
        "NFT", "owner_address",
        format_units_float32_text("ETH_Balance", NATIVE_DECIMALS).alias("ETH"),
        *[format_units_float32_text(F.col(f"`{t.key}`"), t.decimals).alias(t.column)
          for t in columns])


def balances_exact(keys: DataFrame, native: DataFrame, token_ans: DataFrame,
                   registry: DataFrame,
                   columns: Sequence[TokenColumn] = EXACT_TOKENS) -> DataFrame:
    """Exact decimal balances per owner key (no float rounding), for sums
    and sorting.  Token decimals come from the registry."""
    k = keys.where(F.col("owner_address").isNotNull()).select(
        "owner_address", ascii_lower("owner_address").alias("addr_key"))
    decimals = registry.select("token_key", "decimals")
    exact = (token_ans.join(decimals, "token_key")
             .withColumn("amount", exact_units("value", F.col("decimals")))
             .groupBy("addr_key").pivot("token_key", [t.key for t in columns])
             .agg(F.first("amount")))
    joined = k.join(native, "addr_key", "left").join(exact, "addr_key", "left")
    return joined.select(
        "owner_address",
        exact_units("ETH_Balance", NATIVE_DECIMALS).alias("ETH"),
        *[F.col(f"`{t.key}`").cast("decimal(38,18)").alias(t.column) for t in columns])


def owner_balance_dedup(sales: DataFrame, native: DataFrame) -> DataFrame:
    """One row per owner: latest sale time and newest native balance."""
    owners = (sales.where(F.col("owner_address").isNotNull())
              .groupBy("owner_address").agg(F.max("txn_date").alias("txn_date")))
    return (owners.join(native, ascii_lower(owners["owner_address"]) == native["addr_key"], "left")
            .select("owner_address", "txn_date", "ETH_Balance"))


def answers_from_service(keys: DataFrame, key_col: str, make_transport, policy=None,
                         requests_per_second: float | None = None) -> DataFrame:
    """Ask a live balance service for every distinct non-null key once
    (bounded retries, split request budget) and return ``(key, value,
    status, attempts)``; join it back to the key rows like a recorded table.
    Failed lookups have a null value and say why in ``status``."""
    from nftlens.sources.remote import rate_limited_lookup

    asked = keys.select(F.col(key_col).alias("key"))
    return rate_limited_lookup(asked, make_transport, policy, requests_per_second)


def native_balance_from_service(keys: DataFrame, make_transport, policy=None,
                                requests_per_second: float | None = None) -> DataFrame:
    """ETH_Balance table from a live service: no request for a null
    address, one request per distinct address, many-to-one join back."""
    k = keys.where(F.col("owner_address").isNotNull())
    found = answers_from_service(k.select(ascii_lower("owner_address").alias("a")), "a",
                                 make_transport, policy, requests_per_second)
    return (k.join(found, ascii_lower(k["owner_address"]) == found["key"], "left")
            .select("owner_address", "NFT", F.col("value").alias("ETH_Balance")))
