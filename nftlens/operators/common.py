"""Generic DataFrame building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (e.g. newest first).

    Planned as a hash shuffle on the key with a per-key top-1; Spark inserts
    a partial ``WindowGroupLimit`` before the shuffle, so repeated rows of a
    key are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (no gaps, ties broken by ``order``).

    The rank filter lets Spark keep only n rows per group on the map side
    (``WindowGroupLimit``), so a hot group never ships more than n rows per
    task to the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def counted_fanout_join(left: DataFrame, right: DataFrame, key: str, payload: Sequence[str],
                        how: str = "left") -> DataFrame:
    """Equi-join that pairs every left row with every right row of its key,
    without shipping the pairs through a shuffle.

    The right side is first reduced to ``(key, payload..., copies)``: right
    rows that agree on key and payload would produce identical output rows,
    so only their number matters.  The reduced side is joined many-to-one
    and each joined row is repeated ``copies`` times by a narrow ``explode``.
    A key shared by n left and m right rows therefore costs one shuffle of
    the n left rows (split by adaptive skew handling when hot) instead of a
    sort-merge over n x m candidates.  Null keys never match.

    ``how`` is 'left' or 'full'.  The full join is built as the left join
    plus the right rows whose key no left row has (an anti join against the
    distinct left keys), because adaptive execution can split a hot key of
    a left join but not of a full outer join.  Right-only rows keep every
    left column null.
    """
    if how not in ("left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    reduced = (right.where(F.col(key).isNotNull())
               .groupBy(key, *payload).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumnRenamed(key, "_rkey"))
    keyed = left.withColumn("_lkey", F.col(key))
    joined = keyed.join(reduced, F.col("_lkey") == F.col("_rkey"), "left")
    copies = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    out = (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
           .select(*left.columns, *payload))
    if how == "left":
        return out
    left_keys = left.where(F.col(key).isNotNull()).select(F.col(key).alias("_lkey")).distinct()
    unmatched = reduced.join(left_keys, F.col("_rkey") == F.col("_lkey"), "left_anti")
    right_nulls = (right.where(F.col(key).isNull()).select(*payload)
                   .withColumn("_copies", F.lit(1)))
    right_only = (unmatched.select(*payload, "_copies").unionByName(right_nulls)
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                  .select(*[F.lit(None).cast(left.schema[c].dataType).alias(c)
                            for c in left.columns], *payload))
    return out.unionByName(right_only)


def rank_within_group(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Dense 1..n position of every row within its group under ``order``
    (which must be total), without sending a group to a single task.

    Rows are range-partitioned on (group, order), sorted and numbered, so a hot
    group spans many partitions.  Per (partition, group), at most partitions x
    groups rows, the first number and the count of rows before it give each
    row's place.  The sorted frame is checkpointed once so both passes see the
    same numbers.
    """
    from nftlens.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, F.col(group), *order)
                .sortWithinPartitions(F.col(group), *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_at", F.monotonically_increasing_id())
                .checkpoint())
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy(F.col("_pid").alias("_p"), F.col(group).alias("_g"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
               .select("_p", "_g", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1)
                       .alias("_offset")))
    return (numbered.join(offsets, (F.col("_pid") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .select(*df.columns, (F.col("_at") + F.col("_offset")).alias(rank_col)))


def exact_medians(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count), for any number of groups of any size.

    Rows are first counted per distinct value, where they lie, so a price that
    most sales share is one row.  Distinct values then fall into buckets in
    ascending order; the counts of a group's buckets tell which of them hold
    the middle, and only those are sorted.  Groups may be null; null values are
    left out, and so are groups without others.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.floor(F.signum("_v") * F.log1p(F.abs("_v") * 1e9) * 64)))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("_n").over(group)
    buckets = (counts.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_n"))
               .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_bucket").alias("_b"),
                       F.col("_n").alias("_held"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                       F.floor((size + 1) / 2).alias("_low"), (F.floor(size / 2) + 1).alias("_high"))
               .where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_held") >= F.col("_low"))))
    same = F.col("_bucket") == F.col("_b")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*groups, "_bucket").orderBy("_v"))
    middle = counts.join(buckets, same).withColumn("_upto", upto)

    def at(place: str) -> Column:
        holds = (F.col("_upto") >= F.col(place)) & (F.col("_upto") - F.col("_n") < F.col(place))
        return F.max(F.when(holds, F.col("_v")))

    return middle.groupBy(*groups).agg(((at("_low") + at("_high")) / 2).alias(out))


def exact_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per value of one column."""
    return exact_medians(df, [group], value, out)
