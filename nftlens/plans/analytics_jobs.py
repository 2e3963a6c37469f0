"""Market analytics jobs over the sale history, the current assets, the
hourly feed and the lookup logs.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlens.operators import approx as X
from nftlens.operators import behaviour as BH
from nftlens.operators import events as E
from nftlens.operators import feed as FD
from nftlens.operators import holdings as HO
from nftlens.operators import lookups as L
from nftlens.operators import rates as R
from nftlens.operators.balance_changes import wallet_balance_changes
from nftlens.operators.comparables import comparable_sales
from nftlens.operators.coverage import fetch_coverage
from nftlens.operators.price_index import collection_eth_sensitivity, collection_price_index
from nftlens.plans.inputs import Inputs


def sale_events_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).sale_events


def resale_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.resale_returns(sale_events_frame(spark, data_dir))


def wash_trade_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.wash_trade_candidates(sale_events_frame(spark, data_dir))


def daily_active_wallets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_active_wallets(sale_events_frame(spark, data_dir))


def collection_daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.collection_daily_stats(sale_events_frame(spark, data_dir))


def collection_monthly_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.collection_monthly_leaderboard(sale_events_frame(spark, data_dir))


def payment_token_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.payment_token_mix(sale_events_frame(spark, data_dir))


def price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_outliers(sale_events_frame(spark, data_dir))


def collection_floor_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and rolling 7-day ETH floor per collection."""
    return E.collection_floor_history(sale_events_frame(spark, data_dir))


def wallet_realized_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised ETH profit per wallet from resold assets."""
    return E.wallet_realized_pnl(sale_events_frame(spark, data_dir))


def owner_portfolios_frame(inputs: Inputs) -> DataFrame:
    return HO.owner_portfolios(inputs.current,
                               R.sales_usd_token_aware(inputs.current, inputs.answers))


def owner_portfolios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_portfolios_frame(Inputs(spark, data_dir))


def wallet_net_worth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    rate = HO.latest_close(FD.hourly_rate_series_clean(inputs.hourly))
    return HO.wallet_net_worth(owner_portfolios_frame(inputs), inputs.native,
                               inputs.token_answers, inputs.token_registry, rate)


def top_holders_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return HO.top_holders(Inputs(spark, data_dir).current, n)


def holding_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return HO.holding_concentration(Inputs(spark, data_dir).current)


def trait_rarity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return HO.trait_rarity_scores(Inputs(spark, data_dir).current)


def trait_floor_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return HO.trait_floor_prices(Inputs(spark, data_dir).current)


def approx_distinct_owners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_owners(Inputs(spark, data_dir).current)


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_price_quantiles(sale_events_frame(spark, data_dir))


def approx_top_owners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_owners(Inputs(spark, data_dir).current)


def sample_sales_per_collection_job(spark: SparkSession, data_dir: str,
                                    seed: int = 42) -> DataFrame:
    return X.sample_sales_per_collection(sale_events_frame(spark, data_dir), 0.01, seed)


def hourly_rate_series_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.hourly_rate_series_clean(Inputs(spark, data_dir).hourly)


def rate_series_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.rate_series_gaps(hourly_rate_series_clean_job(spark, data_dir))


def sales_as_of_hourly_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return FD.sales_as_of_hourly_rate(inputs.sale_events,
                                      FD.hourly_rate_series_clean(inputs.hourly))


def rate_source_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return FD.rate_source_check(inputs.price_requests, FD.hourly_rate_series_clean(inputs.hourly))


def lookup_attempts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.lookup_attempts(Inputs(spark, data_dir).balance_requests)


def lookup_status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return L.lookup_status_report(inputs.price_requests, inputs.balance_requests)


def fetch_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fetch_coverage(inputs.collection_registry, inputs.records)


def trait_price_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price of assets with a trait, relative to their collection's."""
    return HO.trait_price_premium(Inputs(spark, data_dir).current)


def comparable_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last sales of the assets most like each asset."""
    return comparable_sales(Inputs(spark, data_dir).current)


def holder_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common wallets of every two collections."""
    return HO.holder_overlap(Inputs(spark, data_dir).current)


def collection_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat-sales price index per collection."""
    return collection_price_index(E.resale_returns(sale_events_frame(spark, data_dir)))


def wallet_balance_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved in and out of wallets between successive balance lookups."""
    inputs = Inputs(spark, data_dir)
    return wallet_balance_changes(inputs.balance_requests, inputs.token_registry)


def buyer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back in the months after their first purchase."""
    return BH.buyer_cohorts(sale_events_frame(spark, data_dir))


def holding_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers keep an asset, per collection."""
    inputs = Inputs(spark, data_dir)
    return BH.holding_survival(inputs.sale_events, inputs.records)


def off_market_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that changed hands without a sale."""
    return BH.off_market_transfers(Inputs(spark, data_dir).records)


def collection_owner_wealth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins, tokens and NFTs of each collection's owners."""
    return HO.collection_owner_wealth(Inputs(spark, data_dir).current, wallet_net_worth_job(spark, data_dir))


def collection_eth_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price changes of each collection against those of the coin."""
    inputs = Inputs(spark, data_dir)
    return collection_eth_sensitivity(inputs.sale_events, FD.hourly_rate_series_clean(inputs.hourly))
