"""Asset state over time: the current-state table, type-2 ownership history
and the difference between two dates.

Merges are order-independent and idempotent: the state keeps, per asset,
the newest fetched row and the set of fetch times seen, so merging days in
any order, or a day twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions import parse_sale_time
from nftlens.operators.assets import as_of, current_assets

STATE_COLUMNS = ["id", "NFT", "token_id", "owner", "txn_date", "total_price", "fetched_at",
                 "fetches"]


def state_candidates(records: DataFrame) -> DataFrame:
    """Fetched rows in the stored state's shape (one fetch time each)."""
    return records.select(
        "id", F.col("asset_contract.name").alias("NFT"), "token_id",
        F.lower("owner.address").alias("owner"),
        parse_sale_time("last_sale.event_timestamp").alias("txn_date"),
        F.col("last_sale.total_price").alias("total_price"),
        "fetched_at",
        F.array("fetched_at").alias("fetch_times"))


def merge_asset_state(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge state-shaped rows into a stored state.

    Per id the row with the greatest ``fetched_at`` wins (an older late
    fetch never overwrites a newer one) and the fetch-time sets are unioned.
    Both are commutative and idempotent, so the result does not depend on
    merge order or repeats.  Groups are per asset, so they stay small.
    """
    rows = incoming if state is None else state.unionByName(incoming)
    payload = F.struct("NFT", "token_id", "owner", "txn_date", "total_price", "fetched_at")
    merged = (rows.groupBy("id")
              .agg(F.max_by(payload, "fetched_at").alias("s"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetch_times"))))
                   .alias("fetch_times")))
    return merged.select("id", "s.*", "fetch_times")


def state_view(state: DataFrame) -> DataFrame:
    """The published shape of the state table."""
    return state.select("id", "NFT", "token_id", "owner", "txn_date", "total_price",
                        "fetched_at", F.size("fetch_times").cast("bigint").alias("fetches"))


def ownership_points(records: DataFrame) -> DataFrame:
    """Distinct ownership observations ``(id, at, owner)``; repeats count once."""
    return (records.select("id", F.col("fetched_at").alias("at"),
                           F.lower("owner.address").alias("owner"))
            .dropDuplicates(["id", "at"]))


def build_runs(points: DataFrame) -> DataFrame:
    """Collapse ordered observations into runs of one owner per asset."""
    points = points.dropDuplicates(["id", "at"])
    w = Window.partitionBy("id").orderBy("at")
    changed = ~F.lag("owner").over(w).eqNullSafe(F.col("owner"))
    first = F.row_number().over(w) == 1
    runs = (points.withColumn("_new", (first | changed).cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "_run")
            .agg(F.first("owner").alias("owner"), F.min("at").alias("valid_from"),
                 F.max("at").alias("last_seen")))
    w2 = Window.partitionBy("id").orderBy("valid_from")
    return (runs.withColumn("valid_to", F.lead("valid_from").over(w2))
            .select("id", "owner", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "last_seen"))


def merge_sightings(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge new ``ownership_points`` into the stored ones."""
    return new if stored is None else stored.unionByName(new).dropDuplicates(["id", "at"])


def history_view(history: DataFrame) -> DataFrame:
    return history.select("id", "owner", "valid_from", "valid_to", "is_current")


def _state_at(records: DataFrame, day) -> DataFrame:
    return current_assets(as_of(records, day)).select(
        "id", F.lower("owner.address").alias("owner"),
        F.col("last_sale.event_timestamp").alias("event_timestamp"),
        F.col("last_sale.total_price").alias("total_price"), "num_sales")


def snapshot_diff(records: DataFrame, day1, day2) -> DataFrame:
    """Assets added, removed or changed between the states at two days, with
    the changed fields (null-safe) in a fixed order."""
    a = _state_at(records, day1).alias("a")
    b = _state_at(records, day2).alias("b")
    joined = a.join(b, F.col("a.id") == F.col("b.id"), "full")
    fields = ["owner", "event_timestamp", "total_price", "num_sales"]
    diffs = [F.when(~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}")), F.lit(f)) for f in fields]
    changed_list = F.concat_ws(",", *diffs)
    change = (F.when(F.col("a.id").isNull(), F.lit("added"))
              .when(F.col("b.id").isNull(), F.lit("removed"))
              .when(changed_list != "", F.lit("changed")))
    out = joined.select(F.coalesce(F.col("a.id"), F.col("b.id")).alias("id"),
                        change.alias("change"),
                        F.when(change == "changed", changed_list).alias("fields"))
    return out.where(F.col("change").isNotNull())
