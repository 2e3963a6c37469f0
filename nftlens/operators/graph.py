"""The wallet trade graph: connected components and PageRank.

Both are iterative DataFrame jobs: each round is a join of the edge list
with the current node values and an aggregate by node.  Lineage is cut with
reliable checkpoints (``spark.checkpoint.dir``), so a lost executor only
recomputes the current round.  A hub wallet with a huge degree is a hot
join key on the edge side; adaptive skew handling splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.session import shared_dir


def trade_edges(events: DataFrame) -> DataFrame:
    """Sales between two different known wallets: ``(src, dst)`` = seller to
    buyer, one row per sale."""
    return (events.where(F.col("seller").isNotNull() & F.col("buyer").isNotNull()
                         & (F.col("seller") != F.col("buyer")))
            .select(F.col("seller").alias("src"), F.col("buyer").alias("dst")))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each wallet with the smallest wallet of its component and the
    component's size.

    Min-label propagation with pointer jumping: every round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels stay inside the component and only decrease, so the
    fixed point labels every component with its smallest member; jumping
    makes the number of rounds logarithmic in practice.
    """
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .distinct())
    und = _checkpoint(und)
    labels = (und.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
              .select("node", F.least("node", "m").alias("label")))
    labels = _checkpoint(labels)
    changed = 1
    while changed:
        cur = labels.select(F.col("node").alias("c_node"), F.col("label").alias("c_label"))
        via = (und.join(cur, und["src"] == cur["c_node"])
               .select(F.col("dst").alias("node"), F.col("c_label").alias("label")))
        m = _checkpoint(labels.unionByName(via).groupBy("node")
                        .agg(F.min("label").alias("label")))
        parent = m.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        new = (m.join(parent, m["label"] == parent["p_node"], "left")
               .select("node", F.least("label", F.coalesce("p_label", "label")).alias("label")))
        new = _checkpoint(new)
        old = labels.select(F.col("node").alias("o_node"), F.col("label").alias("o_label"))
        changed = (new.join(old, new["node"] == old["o_node"])
                   .where(F.col("label") != F.col("o_label")).limit(1).count())
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("wallet"), F.col("label").alias("component"), "size"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             check_every: int = 5, hub_edges: int = 100_000) -> DataFrame:
    """PageRank over weighted directed edges (repeated sales add weight),
    with the rank of wallets without outgoing edges spread evenly over all
    wallets.  Iterates to the fixed point: stops when the L1 change of a
    round falls below ``tol``.  The edges of a wallet are dealt in parts of
    about ``hub_edges``, each of which meets the wallet's rank in a task of its
    own.  Rounds work on numbers in place of wallets, and the edges stay where
    they were dealt, so that a round moves little more than ranks.
    """
    spark = edges.sparkSession
    weighted = _checkpoint(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    wallets = _checkpoint(weighted.select(F.col("src").alias("wallet")).unionByName(
        weighted.select(F.col("dst").alias("wallet"))).distinct().withColumn("node", F.monotonically_increasing_id()))
    numbered = _checkpoint(
        weighted.join(wallets.select(F.col("wallet").alias("src"), F.col("node").alias("s")), "src")
        .join(wallets.select(F.col("wallet").alias("dst"), F.col("node").alias("d")), "dst")
        .select(F.col("s").alias("src"), F.col("d").alias("dst"), "w"))
    out = numbered.groupBy("src").agg(
        F.sum("w").alias("out_w"), F.ceil(F.count(F.lit(1)) / hub_edges).cast("int").alias("parts"))
    links = _checkpoint(numbered.join(out, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst",
        (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "part"))
    nodes = _checkpoint(wallets.select("node").join(out.select(F.col("src").alias("node"), "parts"), "node", "left"))
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / max(n, 1)).alias("rank"), "parts")
    ranks = _checkpoint(ranks)
    delta, rounds = None, 0
    while n and (delta is None or delta >= tol):
        dangling = ranks.where(F.col("parts").isNull()).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        given = ranks.where(F.col("parts").isNotNull()).select(
            F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        contrib = (links.join(given, ["src", "part"])
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (ranks.select("node", "parts", F.col("rank").alias("old"))
               .join(contrib, "node", "left")
               .select("node", "parts", "old",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / F.lit(n)))
                       .alias("rank")))
        new = _checkpoint(new)
        ranks = new.drop("old")
        rounds += 1
        if rounds % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
    return wallets.join(ranks, "node").select("wallet", "rank")
