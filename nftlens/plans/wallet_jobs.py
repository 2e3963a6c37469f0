"""Wallet jobs: owner keys enriched with recorded balance lookups, the
structured and published balance tables, and exact balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlens.operators import assets as A
from nftlens.operators import balances as B
from nftlens.plans.inputs import Inputs
from nftlens.plans.sales_jobs import _resolve, persist
from nftlens.sources import lake


def native_balance_lookup_job(spark: SparkSession, data_dir: str, run_date=None,
                              root: str | None = None) -> DataFrame:
    """ETH_Balance: newest native balance per owner key, written by collection."""
    inputs = Inputs(spark, data_dir)
    run_date, root = _resolve(spark, inputs, run_date, root)
    df = B.native_balance_lookup(inputs.owner_keys, inputs.native)
    return persist(spark, df, root, "Processed", "ETH_Balance", run_date, ["NFT"])


def token_balance_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token_Balance: newest token balances per owner key as a map."""
    inputs = Inputs(spark, data_dir)
    return B.token_balance_lookup(inputs.owner_keys, B.token_maps(inputs.token_answers))


def native_balance_table_job(spark: SparkSession, data_dir: str, run_date=None,
                             root: str | None = None) -> DataFrame:
    """Structured ETH_Balance: formatted native balances, from all
    collections of the date's stored balance table."""
    run_date, root = _resolve(spark, Inputs(spark, data_dir), run_date, root)
    native_balance_lookup_job(spark, data_dir, run_date, root)
    return B.native_balance_table(
        lake.collections_union(spark, root, "Processed", "ETH_Balance", run_date))


def token_balance_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured Token_Balance: formatted token balance columns."""
    return B.token_balance_table(token_balance_lookup_job(spark, data_dir))


def published_balances_frame(inputs: Inputs) -> DataFrame:
    """Final_Balance as a DataFrame, without writing it."""
    return B.published_balances_from_keys(inputs.owner_keys, inputs.native,
                                          B.token_maps(inputs.token_answers))


def published_balances_job(spark: SparkSession, data_dir: str, run_date=None,
                           root: str | None = None, lookups: str | None = None) -> DataFrame:
    """Final_Balance, written for the run date.  Balances are the recorded ones,
    or the answers stored under ``lookups``."""
    inputs = Inputs(spark, data_dir, lookups=lookups)
    run_date, root = _resolve(spark, inputs, run_date, root)
    return persist(spark, published_balances_frame(inputs), root, "Published", "Final_Balance",
                   run_date)


def collection_wallets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five balances per (collection, owner) pair."""
    inputs = Inputs(spark, data_dir)
    return B.collection_wallets(A.owner_collection_pairs(inputs.sales), inputs.native,
                                inputs.token_answers)


def balances_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal balances per owner key."""
    inputs = Inputs(spark, data_dir)
    return B.balances_exact(inputs.owner_keys, inputs.native, inputs.token_answers,
                            inputs.token_registry)


def owner_balance_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One native-balance row per owner with the latest sale time."""
    inputs = Inputs(spark, data_dir)
    return B.owner_balance_dedup(inputs.sales, inputs.native)
