"""The trade graph's PageRank: what its rounds carry."""

from __future__ import annotations

import pytest

from nftlens.operators import graph


def test_rounds_carry_numbers_in_place_of_wallets(spark, monkeypatch):
    kept, keep = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: kept.append(df) or keep(df))
    # Made-up wallets; "hub" sells often enough to be dealt in parts.
    edges = spark.createDataFrame([("hub", f"w{i}") for i in range(6)] + [("w0", "hub")] * 2, "src string, dst string")
    ranks = {r["wallet"]: r["rank"] for r in graph.pagerank(edges, hub_edges=2).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    lost = sum(ranks[f"w{i}"] for i in range(1, 6)) / 7
    assert ranks["hub"] == pytest.approx(0.15 / 7 + 0.85 * (ranks["w0"] + lost))
    assert ranks["w3"] == pytest.approx(0.15 / 7 + 0.85 * (ranks["hub"] / 6 + lost))
    rounds = [df for df in kept if "rank" in df.columns]
    assert len(rounds) > 5 and all(kind != "string" for df in rounds for _, kind in df.dtypes)
