"""Each job stated in DuckDB SQL returns the same rows as its statement, on
the regular tables and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from nftlens.plans import analytics_jobs as AJ
from nftlens.plans import state_jobs as STJ
from nftlens.plans import sales_jobs as SJ
from nftlens.plans import wallet_jobs as WJ
from nftlens.plans.reference_sql import REFERENCE_SQL

from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "sales_flatten": SJ.sales_flatten_job,
    "asset_listing": SJ.asset_listing_job,
    "price_keys": SJ.price_keys_job,
    "usd_rate_lookup": SJ.usd_rate_lookup_job,
    "structured_sales": SJ.structured_sales_job,
    "published_sales": SJ.published_sales_job,
    "rate_join_outer": SJ.rate_join_outer_job,
    "sales_usd_dedupe_rates": SJ.sales_usd_dedupe_rates_job,
    "owner_keys": SJ.owner_keys_job,
    "owner_collection_pairs": SJ.owner_collection_pairs_job,
    "top_assets_per_collection": SJ.top_assets_per_collection_job,
    "null_filter": SJ.null_filter_job,
    "row_count": SJ.row_count_job,
    "native_balance_lookup": WJ.native_balance_lookup_job,
    "owner_balance_dedup": WJ.owner_balance_dedup_job,
    "sale_events": STJ.sale_events_job,
    "daily_active_wallets": AJ.daily_active_wallets_job,
    "collection_daily_stats": AJ.collection_daily_stats_job,
    "payment_token_mix": AJ.payment_token_mix_job,
    "resale_returns": AJ.resale_returns_job,
    "hourly_rate_series_clean": AJ.hourly_rate_series_clean_job,
    "lookup_status_report": AJ.lookup_status_report_job,
    "fetch_coverage": AJ.fetch_coverage_job,
    "top_holders": AJ.top_holders_job,
    "token_balance_lookup": WJ.token_balance_lookup_job,
    "native_balance_table": WJ.native_balance_table_job,
    "token_balance_table": WJ.token_balance_table_job,
    "published_balances": WJ.published_balances_job,
    "collection_wallets": WJ.collection_wallets_job,
    "sales_usd_token_aware": SJ.sales_usd_token_aware_job,
    "usd_valuation_formatted": SJ.usd_valuation_formatted_job,
    "sales_report": SJ.sales_report_job,
    "preview": SJ.preview_job,
    "rate_source_check": AJ.rate_source_check_job,
    "balances_exact": WJ.balances_exact_job,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(JOBS[name](spark, data_dir))
    want = rows_of_duck(duck(data_dir), REFERENCE_SQL[name])
    assert_same_rows(got, want)
