"""Jobs that keep state over time: the stored sale history, the current
state of every asset, ownership history and differences between dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators import events as E
from nftlens.operators import history as H
from nftlens.plans.inputs import Inputs
from nftlens.session import lake_root
from nftlens.sources import lake


def _fetched(inputs: Inputs, day) -> DataFrame:
    """The records fetched on the UTC day ``day``, or all of them for None."""
    if day is None:
        return inputs.records
    start = F.lit(str(day)).cast("date")
    return inputs.records.where((F.col("fetched_at") >= F.to_timestamp(start))
                                & (F.col("fetched_at") < F.to_timestamp(F.date_add(start, 1))))


def merge_sale_events(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge fetched sale rows into a stored sale table: one row per
    (id, txn_date), the newest fetch winning; idempotent."""
    union = rows if stored is None else stored.unionByName(rows)
    return E.dedupe_sales(union)


def sale_events_job(spark: SparkSession, data_dir: str, root: str | None = None,
                    day=None) -> DataFrame:
    """Deduplicated sale history, with the fetches of ``day`` (all by default)
    merged into the stored sales table."""
    inputs = Inputs(spark, data_dir)
    table = lake.BucketedTable(spark, f"{root or lake_root(spark, data_dir)}/Processed/Sale_Events")
    stored = table.merge(E.sale_rows(_fetched(inputs, day)), merge_sale_events)
    return E.value_sales(stored, inputs.answers)


def asset_current_state_job(spark: SparkSession, data_dir: str,
                            root: str | None = None, day=None) -> DataFrame:
    """Merge the fetches of ``day`` (all by default) into the stored
    current-state table."""
    inputs = Inputs(spark, data_dir)
    table = lake.BucketedTable(spark, f"{root or lake_root(spark, data_dir)}/State/Asset_State")
    return H.state_view(table.merge(H.state_candidates(_fetched(inputs, day)), H.merge_asset_state))


def ownership_history_job(spark: SparkSession, data_dir: str,
                          root: str | None = None, day=None) -> DataFrame:
    """Ownership history, after the fetches of ``day`` (all by default) are
    merged into the stored sightings.  Every sighting is kept, as a late fetch
    can split a run anywhere."""
    inputs = Inputs(spark, data_dir)
    table = lake.BucketedTable(spark, f"{root or lake_root(spark, data_dir)}/State/Ownership_Sightings")
    return H.history_view(H.build_runs(table.merge(H.ownership_points(_fetched(inputs, day)), H.merge_sightings)))


def snapshot_diff_job(spark: SparkSession, data_dir: str, day1: str = "2022-06-10",
                      day2: str = "2022-06-20") -> DataFrame:
    return H.snapshot_diff(Inputs(spark, data_dir).records, day1, day2)
