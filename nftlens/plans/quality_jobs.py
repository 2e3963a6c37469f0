"""The pipeline's checks as jobs over the published tables: schema, row
count and null counts, reported as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators import quality as Q
from nftlens.operators import rates as R
from nftlens.plans.inputs import Inputs
from nftlens.plans.pipeline import SCHEMAS
from nftlens.plans.sales_jobs import published_sales_frame
from nftlens.plans.wallet_jobs import published_balances_frame


def check_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final_NFT's columns, types and order against its contract."""
    return Q.check_schema(published_sales_frame(spark, data_dir), "Final_NFT",
                          SCHEMAS[("Published", "Final_NFT")])


def check_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final_NFT's row count against the structured sales' row count."""
    inputs = Inputs(spark, data_dir)
    structured = R.structured_sales(inputs.sales, inputs.rates)
    expected = structured.agg(F.count(F.lit(1))).scalar()
    return Q.check_row_count(R.published_sales(inputs.sales, inputs.rates), "Final_NFT", expected)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of Final_Balance's balance columns."""
    return Q.check_not_null(published_balances_frame(Inputs(spark, data_dir)), "Final_Balance",
                            ["ETH", "WETH", "USDC", "Tether"])
