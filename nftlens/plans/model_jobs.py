"""Learned models: the sale-price regressor and wallet segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlens.operators import holdings as HO
from nftlens.operators import models as M
from nftlens.plans.inputs import Inputs


def sale_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log10 ETH price of May 2022 sales, trained on earlier sales."""
    inputs = Inputs(spark, data_dir)
    rarity = HO.trait_rarity_scores(inputs.current)
    return M.sale_price_model(inputs.sale_events, inputs.current, rarity)


def wallet_segments_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """K-means behavioural segments of wallets."""
    inputs = Inputs(spark, data_dir)
    feats = M.wallet_features(inputs.current, inputs.sale_events, inputs.native,
                              inputs.token_answers, inputs.token_registry)
    return M.wallet_segments(feats, k)
