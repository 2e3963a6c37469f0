"""The daily pipeline as Spark jobs: preprocess, the full daily snapshot of
every layer with its quality report, a restartable backfill over a range
of dates, and the rebuild of one collection's partition.

Each layer is built from the previous layer's written tables, so a day's
run reads the raw inputs once and every later step starts from Parquet.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nftlens.operators import assets as A
from nftlens.operators import balances as B
from nftlens.operators import lookups as L
from nftlens.operators import quality as Q
from nftlens.operators import rates as R
from nftlens.plans.inputs import Inputs
from nftlens.plans.sales_jobs import default_run_date
from nftlens.session import brief_shuffles, lake_root
from nftlens.sources import lake

DEFAULT_RUN_DATE = "2022-06-15"

# Column contracts of the structured and published tables.
SCHEMAS = {
    ("Structured", "NFT_Collection"):
        "NFT:string,token_id:string,num_sales:bigint,username:string,owner_address:string,"
        "txn_date:timestamp,payment_amt:double,payment_type:string,USD_Rate:string",
    ("Structured", "ETH_Balance"): "owner_address:string,ETH:string",
    ("Structured", "Token_Balance"): "owner_address:string,WETH:string,USDC:string,Tether:string",
    ("Published", "Final_NFT"):
        "NFT:string,token_id:string,num_sales:bigint,username:string,owner_address:string,"
        "txn_date:timestamp,payment_amt:double,payment_type:string,USD_Rate:string,"
        "USD_Value:double",
    ("Published", "Final_Balance"):
        "owner_address:string,ETH:string,WETH:string,USDC:string,Tether:string",
}

# Columns that must never be null, per (layer, table).
NOT_NULL = [
    ("Preprocessed", "EScan", ["owner_address"]),
    ("Preprocessed", "CCompare", ["unix"]),
    ("Processed", "USD_Price", ["USD_Rate"]),
    ("Structured", "NFT_Collection", ["USD_Rate"]),
    ("Processed", "Token_Balance", ["Token_Balance"]),
    ("Processed", "ETH_Balance", ["ETH_Balance"]),
    ("Structured", "Token_Balance", ["WETH", "USDC", "Tether"]),
    ("Structured", "ETH_Balance", ["ETH"]),
    ("Published", "Final_NFT", ["USD_Value"]),
    ("Published", "Final_Balance", ["ETH", "WETH", "USDC", "Tether"]),
]

COUNT_COLUMNS = "layer string, table string, rows bigint"


def _day(d) -> str:
    return lake._day(d)


class Snapshot:
    """Writes and reads the tables of one run date."""

    def __init__(self, spark: SparkSession, root: str, run_date):
        self.spark = spark
        self.root = root
        self.run_date = _day(run_date)
        self.written: list[tuple[str, str]] = []

        self.schemas: dict[tuple[str, str], object] = {}
        self._lock = threading.Lock()

    def write(self, df: DataFrame, layer: str, table: str, by_collection: bool = False,
              gathered: bool = False) -> DataFrame:
        cols = df.columns
        lake.write_snapshot(df, self.root, layer, table, self.run_date,
                            ["NFT"] if by_collection else (), gathered)
        with self._lock:
            self.written.append((layer, table))
            self.schemas[(layer, table)] = df.schema
        return self.read(layer, table).select(*cols)

    def read(self, layer: str, table: str) -> DataFrame:
        return lake.read_snapshot(self.spark, self.root, layer, table, self.run_date,
                                  self.schemas.get((layer, table)))

    def stats(self, not_null: dict[tuple[str, str], list[str]]) -> list:
        """Row count and null counts of the listed columns of every written
        table, in one job (one aggregate row per table)."""
        parts = []
        for layer, table in self.written:
            cols = not_null.get((layer, table), [])
            nulls = F.create_map(*[x for c in cols for x in
                                   (F.lit(c), F.count_if(F.col(f"`{c}`").isNull()))]) \
                if cols else F.create_map().cast("map<string,bigint>")
            parts.append(self.read(layer, table)
                         .agg(F.count(F.lit(1)).alias("rows"), nulls.alias("nulls"))
                         .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"),
                                 "rows", "nulls"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.collect()


def _in_parallel(*tasks):
    """Run independent table writes as concurrent Spark jobs (driver
    threads); the scheduler interleaves their tasks, so small tables do not
    wait for each other."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def preprocess(inputs: Inputs, snap: Snapshot) -> dict[str, DataFrame]:
    """Preprocess: the sales table and the two lookup-key tables."""
    sales = snap.write(inputs.sales, "Processed", "NFT_Collection", by_collection=True,
                       gathered=inputs.known_sales is not None)
    base = A.lookup_base(sales)
    escan, ccompare = _in_parallel(
        lambda: snap.write(A.owner_keys(base), "Preprocessed", "EScan", by_collection=True),
        lambda: snap.write(A.price_keys(base), "Preprocessed", "CCompare", by_collection=True, gathered=True))
    return {"sales": sales, "escan": escan, "ccompare": ccompare}


def build_day(spark: SparkSession, data_dir: str, run_date, root: str,
              assets_json: str | None = None, inputs: Inputs | None = None) -> DataFrame:
    """Build and write every layer for ``run_date`` from the inputs known by
    the end of that day, store the day's quality report, and return
    ``(layer, table, rows)`` for the written tables.  Assets come from the
    landed table, or from a folder of raw JSON where ``assets_json`` names one;
    ``inputs`` replaces all of them.

    Each layer reads the previous layer's written tables; tables of one
    layer that do not depend on each other are written concurrently.
    """
    inputs = inputs or Inputs(spark, data_dir, _day(run_date), assets_json)
    snap = Snapshot(spark, root, run_date)
    pre = preprocess(inputs, snap)
    sales, keys, ccompare = pre["sales"], pre["escan"], pre["ccompare"]
    rates, eth, tokens = _in_parallel(
        lambda: snap.write(R.usd_rate_lookup(ccompare, inputs.answers), "Processed", "USD_Price",
                           by_collection=True),
        lambda: snap.write(B.native_balance_lookup(keys, inputs.native), "Processed",
                           "ETH_Balance", by_collection=True),
        lambda: snap.write(B.token_balance_lookup(keys, B.token_maps(inputs.token_answers)),
                           "Processed", "Token_Balance", by_collection=True))
    structured, eth_table, token_table = _in_parallel(
        lambda: snap.write(R.structured_sales(sales, rates), "Structured", "NFT_Collection"),
        lambda: snap.write(B.native_balance_table(eth), "Structured", "ETH_Balance"),
        lambda: snap.write(B.token_balance_table(tokens), "Structured", "Token_Balance"))
    _in_parallel(
        lambda: snap.write(R.sales_by_value(R.usd_valuation(structured))
                           .select(*R.PUBLISHED_COLUMNS), "Published", "Final_NFT"),
        lambda: snap.write(B.published_balances(eth_table, token_table), "Published",
                           "Final_Balance"))
    stats = snap.stats({(layer, table): cols for layer, table, cols in NOT_NULL})
    assets = inputs.records.select("id").distinct().count()
    report = quality_rows(snap, stats, assets)
    lake.write_snapshot(spark.createDataFrame(report, REPORT_SCHEMA), root, "Quality", "Report",
                        snap.run_date)
    return spark.createDataFrame([(s["layer"], s["table"], s["rows"]) for s in stats],
                                 COUNT_COLUMNS)


REPORT_SCHEMA = ("layer string, table string, check string, column string, expected string, "
                 "actual string, passed boolean")


def quality_rows(snap: Snapshot, stats: list, current_assets: int) -> list[tuple]:
    """The pipeline's tests as report rows over a day's written tables:
    null checks, row counts and schemas.  Failures are rows, not errors."""
    by = {(s["layer"], s["table"]): s for s in stats}
    rows = []
    for layer, table, cols in NOT_NULL:
        for c in cols:
            actual = str(by[(layer, table)]["nulls"][c])
            rows.append((layer, table, "not_null", c, "0", actual, actual == "0"))
    checks = [("Preprocessed", "CCompare", current_assets),
              ("Processed", "NFT_Collection", current_assets),
              ("Published", "Final_NFT", by[("Structured", "NFT_Collection")]["rows"])]
    for layer, table, expected in checks:
        actual = str(by[(layer, table)]["rows"])
        rows.append((layer, table, "row_count", None, str(expected), actual,
                     actual == str(expected)))
    for (layer, table), expected in SCHEMAS.items():
        stored = lake.read_snapshot(snap.spark, snap.root, layer, table, snap.run_date)
        actual = Q.schema_text(stored)
        rows.append((layer, table, "schema", None, expected, actual, actual == expected))
    return rows


def daily_snapshot_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       root: str | None = None, assets_json: str | None = None) -> DataFrame:
    """Write every layer's tables for one run date (safe to repeat) and
    return the row count of each table."""
    root = root or lake_root(spark, data_dir)
    counts = build_day(spark, data_dir, run_date, root, assets_json)
    return counts.select("layer", "table", "rows")


def quality_report_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       root: str | None = None) -> DataFrame:
    """Run the daily snapshot for a date and return its stored quality report."""
    root = root or lake_root(spark, data_dir)
    build_day(spark, data_dir, run_date, root)
    return lake.read_snapshot(spark, root, "Quality", "Report", run_date).select(
        "layer", "table", "check", "column", "expected", "actual", "passed")


def preprocess_assets_job(spark: SparkSession, data_dir: str, run_date=None,
                          root: str | None = None, assets_json: str | None = None) -> DataFrame:
    """Preprocess job: write the sales table, owner keys and price keys for
    one run and report their row counts."""
    inputs = Inputs(spark, data_dir, assets_json=assets_json)
    run_date = run_date or default_run_date(inputs)
    root = root or lake_root(spark, data_dir)
    snap = Snapshot(spark, root, run_date)
    stored = snap.write(inputs.sales, "Processed", "NFT_Collection")
    snap.write(A.owner_keys(stored), "Preprocessed", "EScan", by_collection=True)
    snap.write(A.price_keys(stored), "Preprocessed", "CCompare", by_collection=True)
    stats = snap.stats({})
    return spark.createDataFrame([(s["table"], s["rows"]) for s in stats],
                                 "table string, rows bigint")


def _completion_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/_runs/run_date={_day(run_date)}"


def finished_dates(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A table's rows of every date that a backfill has finished; a date that
    is still being built, or was left half built, doesn't show."""
    with lake.string_partitions(spark):
        runs = spark.read.parquet(f"{root.rstrip('/')}/_runs").select("run_date").distinct()
    return lake.read_table_all_dates(spark, root, layer, table).join(runs, "run_date", "left_semi")


def _day_state_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/_state/run_date={_day(run_date)}"


def _by_day(rows: DataFrame, key: list[str], at: str, first: dt.date) -> DataFrame:
    """The rows that are the newest of their key at the end of a day, from ``first``
    on: from the day ``since`` until before the day ``until``, null where none is newer."""
    later = Window.partitionBy(*key).orderBy(at)
    since = F.greatest(F.to_date(F.col(at)), F.lit(first))
    return (rows.withColumn("since", since).withColumn("until", F.lead("since").over(later))
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def carry_state(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, root: str) -> str:
    """Store what is known by the end of each day of a range, and return where:
    the newest sales row of every asset and the newest answer of every lookup.

    A row is stored once, with the days for which it holds, so the size follows
    that of the history and not the number of days.  The state of the day before
    the range is taken on; only where there is none are all earlier fetches and
    requests read.
    """
    path, before = _day_state_path(root, last), _day_state_path(root, first - dt.timedelta(days=1))
    known = lake.path_exists(spark, f"{before}/lookups")
    inputs = Inputs(spark, data_dir, _day(last))
    start = F.to_timestamp(F.lit(_day(first)).cast("date"))

    def fresh(rows: DataFrame, at: str) -> DataFrame:
        return rows.where(F.col(at) >= start) if known else rows

    def with_known(rows: DataFrame, name: str) -> DataFrame:
        if not known:
            return rows
        return spark.read.parquet(f"{before}/{name}").where("until IS NULL").select(*rows.columns).unionByName(rows)

    def store(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").option("compression", lake.CODEC).parquet(f"{path}/{name}")

    sales = with_known(A.sales_flatten(fresh(inputs.records, "fetched_at"), "fetched_at"), "sales")
    answers = with_known(L.successful_lookups(fresh(inputs.price_requests, "requested_at"),
                                              fresh(inputs.balance_requests, "requested_at"),
                                              inputs.token_registry), "lookups")
    # Collections lie together, so that no day has to gather them for its tables.
    store(_by_day(sales, ["id"], "fetched_at", first).hint("rebalance", "NFT"), "sales")
    # A second in which many sales were made has many answers: few of them are left for each day.
    daily = L.newest_lookups(answers.withColumn("day", F.to_date("answered_at.requested_at")), "day").drop("day")
    daily = daily.repartition("key")  # all tokens of a wallet lie together, and each task of a day sums them up
    # The answers come last: a state that has them is whole.
    store(_by_day(daily.withColumn("at", F.col("answered_at.requested_at")), L.KEY, "at", first).drop("at"), "lookups")
    return path


def known_inputs(spark: SparkSession, data_dir: str, run_date, state: str) -> Inputs:
    """The inputs of one day from the ``state`` of a range that holds it."""
    day = F.lit(_day(run_date)).cast("date")

    def known(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{state}/{name}")
        return rows.where((F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day)))

    return Inputs(spark, data_dir, _day(run_date), lookups=known("lookups"),
                  known_sales=known("sales").select(*A.SALES_COLUMNS))


def daily_snapshot_backfill_job(spark: SparkSession, data_dir: str, first="2022-06-01",
                                last="2022-06-30", root: str | None = None,
                                concurrent_dates: int = 4) -> DataFrame:
    """Catch-up over a range of dates, restartable at any point.

    The history is read once for the whole range, and stored such that each date
    finds what was known by then.  From that, a date's tables are built in a
    folder that no reader looks at, up to ``concurrent_dates`` dates at once, and
    moved to their places when all are written; then the date's completion
    record (its table counts) is stored.  A restart skips dates that have one
    and builds any other date from scratch.  The result is read from the
    records.
    """
    root = root or lake_root(spark, data_dir)
    d, end = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    days = [d + dt.timedelta(days=i) for i in range((end - d).days + 1)]
    pending = [day for day in days if not lake.path_exists(spark, _completion_path(root, day))]

    def build(day: dt.date, state: str) -> None:
        staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
        counts = build_day(spark, data_dir, day, staging, inputs=known_inputs(spark, data_dir, day, state))
        tables = [(r["layer"], r["table"]) for r in counts.collect()]
        for layer, table in [*tables, ("Quality", "Report")]:
            by_collection = layer in ("Preprocessed", "Processed")
            lake.publish_snapshot(spark, staging, root, layer, table, day, ["NFT"] if by_collection else ())
        counts.coalesce(1).write.mode("overwrite").parquet(_completion_path(root, day))
        lake.remove_own(spark, staging)

    if pending:
        with brief_shuffles(spark), ThreadPoolExecutor(max_workers=max(1, concurrent_dates)) as pool:
            # It stays, as the next range goes on from its last day.
            state = carry_state(spark, data_dir, pending[0], pending[-1], root)
            builds = [pool.submit(build, day, state) for day in pending]
            try:
                for built in builds:
                    built.result()
            finally:
                pool.shutdown(cancel_futures=True)
    with lake.string_partitions(spark):
        records = spark.read.parquet(f"{root.rstrip('/')}/_runs")
    lo, hi = _day(days[0]), _day(days[-1])
    return (records.where((F.col("run_date") >= lo) & (F.col("run_date") <= hi))
            .select(F.col("run_date").cast("date").alias("run_date"), "layer", "table", "rows"))


def reprocess_collection_job(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                             collection: str = "Café Golems",
                             root: str | None = None) -> DataFrame:
    """Rebuild one collection's partition of the stored rate table for a
    date; every other collection is left untouched.  Returns the stored
    table's row count per collection afterwards."""
    root = root or lake_root(spark, data_dir)
    inputs = Inputs(spark, data_dir, as_of=_day(run_date))
    table_path = lake.snapshot_path(root, "Processed", "USD_Price", run_date)
    if not lake.path_exists(spark, table_path):
        lake.write_snapshot(inputs.rates, root, "Processed", "USD_Price", run_date, ["NFT"])
    fresh = inputs.rates.where(F.col("NFT") == collection).drop("NFT")
    lake.write_collection_partition(fresh, root, "Processed", "USD_Price", run_date, collection)
    stored = lake.read_snapshot(spark, root, "Processed", "USD_Price", run_date)
    return stored.groupBy("NFT").agg(F.count(F.lit(1)).alias("rows"))
