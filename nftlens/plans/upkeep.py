"""Upkeep of stored run dates: erasing a wallet, filling in rates that failed
lookups left open, and taking over dates from an older folder layout.

The first two rewrite only the partitions that change.  Their new rows are
first written beside the table and marked as whole, and then take the place of
the old ones.  Until the mark stands the table is as it was; after it, the next
run of either job puts the rows in place, so a job may stop anywhere.  Run one
of them at a time, and not beside a daily run of the same dates.
"""

from __future__ import annotations

import datetime as dt
import string
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.config import LAYERS
from nftlens.operators import rates as R
from nftlens.plans import pipeline
from nftlens.plans.inputs import Inputs
from nftlens.session import use_utc
from nftlens.sources import lake

#: Tables written at the same time.
AT_ONCE = 6

RATED = [("Processed", "USD_Price"), ("Structured", "NFT_Collection"), ("Published", "Final_NFT")]


class StoredTable:
    """One date of a table, of which single partitions can be replaced."""

    def __init__(self, spark: SparkSession, root: str, layer: str, table: str, run_date: str):
        self.spark, self.root = spark, root
        self.place = (layer, table, run_date)
        self.path = lake.snapshot_path(root, *self.place)
        self.beside = f"{root.rstrip('/')}/_rewrites/{layer}/{table}/run_date={run_date}"
        self.split = lake.by_collection(spark, self.path)

    def read(self, path: str | None = None) -> DataFrame:
        with lake.string_partitions(self.spark):
            return self.spark.read.parquet(path or self.path)

    def partition(self) -> Column:
        return F.col("NFT") if self.split else F.lit(None).cast("string")

    def of(self, rows: DataFrame, partitions: list[str | None]) -> DataFrame:
        """Those of ``rows`` that lie in the given partitions."""
        if not self.split:
            return rows
        known = F.col("NFT").isin([p for p in partitions if p is not None])
        return rows.where(F.coalesce(known, F.lit(None in partitions)))

    def replace(self, rows: DataFrame) -> None:
        """``rows`` take the place of the partitions that they belong to.

        They come from the table's own files, one collection after the other, so
        neither write has to gather them."""
        rows.write.mode("overwrite").option("compression", lake.CODEC).parquet(f"{self.beside}/rows")
        mark = self.spark.createDataFrame([(self.split,)], "split boolean")
        mark.write.mode("overwrite").parquet(f"{self.beside}/whole")
        self._put_in_place()
        lake.remove_own(self.spark, self.beside)

    def empty(self, partition: str | None) -> None:
        """Leave no rows in a partition."""
        rows = self.read().limit(0)
        if self.split:
            lake.write_collection_partition(rows.drop("NFT"), self.root, *self.place, partition)
        else:
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.path)

    def finish(self) -> None:
        """Put rows in place that a stopped run left whole, and keep no copy."""
        whole = f"{self.beside}/whole"
        mark = self.spark.read.parquet(whole).first() if lake.path_exists(self.spark, whole) else None
        if mark is not None:
            self.split = mark["split"]
            self._put_in_place()
        for name in ("whole", "rows"):  # the mark goes first
            (self.spark.createDataFrame([], "split boolean").write.mode("overwrite")
             .parquet(f"{self.beside}/{name}"))

    def _put_in_place(self) -> None:
        rows = self.read(f"{self.beside}/rows")
        if self.split:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("compression", lake.CODEC).partitionBy("NFT").parquet(self.path))
        else:
            if "USD_Value" in rows.columns:
                rows = R.sales_by_value(rows)
            rows.write.mode("overwrite").option("compression", lake.CODEC).parquet(self.path)


def finish_rewrites(spark: SparkSession, root: str) -> None:
    """Finish what stopped runs left half replaced."""
    for run_date, names in lake.stored_tables(spark, f"{root.rstrip('/')}/_rewrites", LAYERS).items():
        for layer, table in names:
            StoredTable(spark, root, layer, table, run_date).finish()


def _counted(tables: list[StoredTable], frames: list[DataFrame], **counts: Column) -> list[list]:
    """For every table its partitions with their ``rows`` and ``counts``, from one
    job.  There are as many rows as partitions, whatever these hold."""
    parts = [frame.groupBy(table.partition().alias("part")).agg(F.count(F.lit(1)).alias("rows"),
                                                                *[c.alias(n) for n, c in counts.items()])
             .withColumn("at", F.lit(i)) for i, (table, frame) in enumerate(zip(tables, frames))]
    found: list[list] = [[] for _ in tables]
    for row in reduce(DataFrame.unionByName, parts).collect():
        found[row["at"]].append(row)
    return found


def forget_wallet(spark: SparkSession, root: str, wallet: str) -> DataFrame:
    """Erase a wallet's rows from all dated tables of the lake in ``root``.

    A row goes if its ``owner_address`` is ``wallet``, in upper or lower case.
    All others stay, and partitions without the wallet aren't touched.  Returns
    ``removed`` rows and ``rows`` left per run date, layer and table.  Running it
    again removes nothing, and finishes what a stopped run left.

    What other jobs keep outside these tables isn't changed: landed assets, stored
    lookups and the state of backfills still know the wallet, and a date
    that is built from them anew holds it again.
    """
    use_utc(spark)
    finish_rewrites(spark, root)

    def lower(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    report = []
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for run_date, names in lake.stored_tables(spark, root, LAYERS).items():
            tables = [StoredTable(spark, root, *n, run_date) for n in names]
            frames = [t.read() for t in tables]
            marked = [f.withColumn("_gone", F.coalesce(lower(F.col("owner_address")) == lower(F.lit(wallet)),
                                                       F.lit(False)) if "owner_address" in f.columns else F.lit(False))
                      for f in frames]
            found = _counted(tables, marked, removed=F.count_if("_gone"))

            def erase(table: StoredTable, rows: DataFrame, parts: list) -> None:
                left = [p["part"] for p in parts if 0 < p["removed"] < p["rows"]]
                if left:
                    table.replace(table.of(rows, left).where(~F.col("_gone")).drop("_gone"))
                for p in parts:
                    if p["removed"] == p["rows"]:
                        table.empty(p["part"])

            list(pool.map(erase, tables, marked, found))
            for (layer, table), parts in zip(names, found):
                removed = sum(p["removed"] for p in parts)
                report.append((dt.date.fromisoformat(run_date), layer, table, removed,
                               sum(p["rows"] for p in parts) - removed))
    return spark.createDataFrame(report, "run_date date, layer string, table string, removed bigint, rows bigint")


def fill_missing_rates(spark: SparkSession, root: str, data_dir: str) -> DataFrame:
    """Give stored sales without a rate the one of their UTC day, if by now a
    lookup of any second of that day has an answer.

    Covers the rate table, the structured sales and the published sales of every
    run date in ``root``; the last also get their USD value.  Rates that are there
    stay.  The quality report of a date that changes is renewed.  Returns, per run
    date and table, its ``rows``, those ``filled`` and those still ``missing`` a
    rate, and the USD value of filled published sales.  Running it again fills
    nothing.
    """
    finish_rewrites(spark, root)
    # Kept while the job runs, as every table asks for it twice.  One row per calendar day fits every task.
    kept = f"{root.rstrip('/')}/_rewrites/rates-{uuid.uuid4().hex}"
    (R.daily_rates(Inputs(spark, data_dir).price_requests).select("day", F.col("USD_Rate").alias("_rate"))
     .coalesce(1).write.parquet(kept))
    daily = F.broadcast(spark.read.parquet(kept))
    report = []
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for run_date, stored in lake.stored_tables(spark, root, LAYERS).items():
            names = [n for n in RATED if n in stored]
            if not names:
                continue
            tables = [StoredTable(spark, root, *n, run_date) for n in names]
            frames = []
            for table in tables:
                rows = table.read()
                known = (rows.withColumn("_day", F.when(F.col("USD_Rate").isNull(), F.to_date("txn_date")))
                         .join(daily, F.col("_day") == F.col("day"), "left")
                         .withColumn("_filled", F.col("_rate").isNotNull())
                         .withColumn("USD_Rate", F.coalesce("USD_Rate", "_rate")))
                added = F.lit(None).cast("double")
                if "USD_Value" in rows.columns:
                    known = known.withColumn("USD_Value", F.when(F.col("_filled"), R.usd_value())
                                             .otherwise(F.col("USD_Value")))
                    added = F.when(F.col("_filled"), F.col("USD_Value"))
                frames.append(known.select(*rows.columns, "_filled", added.alias("_added")))
            found = _counted(tables, frames, filled=F.count_if("_filled"),
                             missing=F.count_if(F.col("USD_Rate").isNull()), added=F.sum("_added"))

            def fill(table: StoredTable, rows: DataFrame, parts: list) -> None:
                changed = [p["part"] for p in parts if p["filled"]]
                if changed:
                    table.replace(table.of(rows, changed).drop("_filled", "_added"))

            list(pool.map(fill, tables, frames, found))
            missing = {}
            for name, parts in zip(names, found):
                rows, filled, missing[name] = (sum(p[c] for p in parts) for c in ("rows", "filled", "missing"))
                usd = [p["added"] for p in parts if p["added"] is not None]
                report.append((dt.date.fromisoformat(run_date), *name, rows, filled, missing[name],
                               sum(usd) if usd else None))
            renew_report(spark, root, run_date, stored, missing, any(p["filled"] for parts in found for p in parts))
    lake.remove_own(spark, kept)
    return spark.createDataFrame(report, "run_date date, layer string, table string, rows bigint, filled bigint, "
                                         "missing bigint, usd_added double")


def renew_report(spark: SparkSession, root: str, run_date: str, stored: list[tuple[str, str]],
                 missing: dict[tuple[str, str], int], changed: bool) -> None:
    """Check a date's tables again if it has a quality report and they changed, in
    this run or in one that stopped before it came to the report."""
    if not lake.path_exists(spark, lake.snapshot_path(root, "Quality", "Report", run_date)):
        return
    old = {(r["layer"], r["table"], r["check"], r["column"]): r
           for r in lake.read_snapshot(spark, root, "Quality", "Report", run_date).collect()}
    reported = {name: old.get((*name, "not_null", "USD_Rate")) for name in missing}
    if not changed and all(r is None or r["actual"] == str(missing[name]) for name, r in reported.items()):
        return
    snap = pipeline.Snapshot(spark, root, run_date)
    snap.written = stored
    stats = snap.stats({(layer, table): cols for layer, table, cols in pipeline.NOT_NULL})
    assets = int(old[("Preprocessed", "CCompare", "row_count", None)]["expected"])
    rows = pipeline.quality_rows(snap, stats, assets)
    lake.write_snapshot(spark.createDataFrame(rows, pipeline.REPORT_SCHEMA), root, "Quality", "Report", run_date)


def import_old_snapshots(spark: SparkSession, old: str, root: str) -> DataFrame:
    """Copy dated tables from ``<old>/<layer>/<MM-dd-yy>/<table>`` into the lake in
    ``root``; the old folders stay as they are.

    A date that the lake has tables of already is left out.  Each table shows up
    whole or not at all, and a note of the dates begun lets a later run bring in
    the tables that are missing after a stop.  Returns, for every imported date,
    the ``rows`` of each table in the lake and its named ``collections``, null for
    tables without collections.
    """
    use_utc(spark)
    root = root.rstrip("/")
    held = lake.stored_tables(spark, root, LAYERS)
    begun = {name.removeprefix("run_date=") for name in lake.folders(spark, f"{root}/_imports")}
    sources: dict[str, list[tuple[str, str, str]]] = {}
    for layer in LAYERS:
        for name in lake.folders(spark, f"{old}/{layer}"):
            try:
                run_date = str(dt.datetime.strptime(name, "%m-%d-%y").date())
            except ValueError:
                continue
            if run_date in begun or run_date not in held:
                path = f"{old.rstrip('/')}/{layer}/{name}"
                sources.setdefault(run_date, []).extend(
                    (layer, table, f"{path}/{table}") for table in lake.folders(spark, path))
    staging = f"{root}/_staging/{uuid.uuid4().hex}"

    def bring(run_date: str, layer: str, table: str, path: str) -> DataFrame:
        if (layer, table) not in held.get(run_date, []):
            split = ["NFT"] if layer in ("Preprocessed", "Processed") else []
            with lake.string_partitions(spark):
                rows = spark.read.parquet(path)
            if "USD_Value" in rows.columns:
                rows = R.sales_by_value(rows)
            lake.write_snapshot(rows, staging, layer, table, run_date, split, gathered=lake.by_collection(spark, path))
            lake.publish_snapshot(spark, staging, root, layer, table, run_date, split)
        stored = lake.read_snapshot(spark, root, layer, table, run_date)
        named = F.countDistinct(F.nullif("NFT", F.lit(""))) if "NFT" in stored.columns else F.lit(None).cast("long")
        return stored.agg(F.count(F.lit(1)).alias("rows"), named.alias("collections")).select(
            F.lit(run_date).cast("date").alias("run_date"), F.lit(layer).alias("layer"), F.lit(table).alias("table"),
            "rows", "collections")

    counts = []
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for run_date, tables in sorted(sources.items()):
            if run_date not in begun:
                spark.range(1).write.parquet(f"{root}/_imports/run_date={run_date}")
            counts += pool.map(lambda t: bring(run_date, *t), tables)
    lake.remove_own(spark, staging)
    if not counts:
        return spark.createDataFrame([], "run_date date, layer string, table string, rows bigint, collections bigint")
    return reduce(DataFrame.unionByName, counts)
