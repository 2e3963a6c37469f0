"""Wallet trade graph jobs: connected components and PageRank over the
seller-to-buyer edges of the sale history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlens.operators import graph as G
from nftlens.plans.inputs import Inputs


def wallet_transfer_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected wallet trade graph."""
    return G.connected_components(G.trade_edges(Inputs(spark, data_dir).sale_events))


def wallet_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the seller-to-buyer trade graph."""
    return G.pagerank(G.trade_edges(Inputs(spark, data_dir).sale_events))
