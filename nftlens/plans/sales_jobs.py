"""Sales jobs: from landed asset records and price lookups to the published
USD-valued sales, and the smaller tables around them.

Every ``*_job(spark, data_dir, ...)`` reads the landed tables from
``data_dir`` and returns a DataFrame.  Jobs that the pipeline persists
write their table into the lake (``root``, by default under the shared
folder of ``spark.checkpoint.dir``) for ``run_date`` and return the table as
read back, so the result is computed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators import assets as A
from nftlens.operators import rates as R
from nftlens.plans.inputs import Inputs
from nftlens.session import lake_root
from nftlens.sources import lake
from nftlens.sources import responses as RS


def default_run_date(inputs: Inputs) -> dt.date:
    """The UTC day of the newest fetch: the day a daily run would cover."""
    newest = inputs.records.agg(F.max("fetched_at").alias("m")).first()["m"]
    return (newest or dt.datetime.now(dt.timezone.utc)).date()


def persist(spark: SparkSession, df: DataFrame, root: str, layer: str, table: str, run_date,
            partition_by=()) -> DataFrame:
    """Write one dated table and return it read back in the original column
    order."""
    cols = df.columns
    lake.write_snapshot(df, root, layer, table, run_date, partition_by)
    return lake.read_snapshot(spark, root, layer, table, run_date).select(*cols)


def _resolve(spark, inputs, run_date, root):
    return (run_date or default_run_date(inputs)), (root or lake_root(spark, inputs.data_dir))


def sales_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales row per current asset."""
    return Inputs(spark, data_dir).sales


def asset_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory listing of current assets with raw sale text."""
    return A.asset_listing(Inputs(spark, data_dir).current)


def price_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price-lookup key per sales row."""
    return Inputs(spark, data_dir).price_keys


def owner_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key row per owner address."""
    return Inputs(spark, data_dir).owner_keys


def owner_collection_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (collection, owner) pairs."""
    return A.owner_collection_pairs(Inputs(spark, data_dir).sales)


def top_assets_per_collection_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n most expensive current sales per collection."""
    return A.top_assets_per_collection(Inputs(spark, data_dir).sales, n)


def null_filter_job(spark: SparkSession, data_dir: str, column: str = "txn_date") -> DataFrame:
    """Sales rows that cannot be priced because their time is null."""
    return A.null_filter(Inputs(spark, data_dir).sales, column)


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw asset records, repeats included."""
    return A.row_count(Inputs(spark, data_dir).records)


def usd_rate_lookup_job(spark: SparkSession, data_dir: str, run_date=None,
                        root: str | None = None) -> DataFrame:
    """The rate table (USD_Price), written partitioned by collection."""
    inputs = Inputs(spark, data_dir)
    run_date, root = _resolve(spark, inputs, run_date, root)
    return persist(spark, inputs.rates, root, "Processed", "USD_Price", run_date, ["NFT"])


def structured_sales_job(spark: SparkSession, data_dir: str, run_date=None,
                         root: str | None = None) -> DataFrame:
    """Structured NFT_Collection: sales joined to rates with the fan-out."""
    inputs = Inputs(spark, data_dir)
    run_date, root = _resolve(spark, inputs, run_date, root)
    df = R.structured_sales(inputs.sales, inputs.rates)
    return persist(spark, df, root, "Structured", "NFT_Collection", run_date)


def published_sales_job(spark: SparkSession, data_dir: str, run_date=None,
                        root: str | None = None, lookups: str | None = None) -> DataFrame:
    """Final_NFT: USD-valued sales, largest first, written for the run date.
    Rates are the recorded ones, or the answers stored under ``lookups``."""
    inputs = Inputs(spark, data_dir, lookups=lookups)
    run_date, root = _resolve(spark, inputs, run_date, root)
    return publish(spark, inputs.sales, inputs.rates, root, run_date)


def publish(spark: SparkSession, sales: DataFrame, rates: DataFrame, root: str, run_date) -> DataFrame:
    """Write Final_NFT for a date and return it, largest first.  Files have no
    order when read back, so only the result is sorted."""
    valued = R.usd_valuation(R.structured_sales(sales, rates)).select(*R.PUBLISHED_COLUMNS)
    return R.sales_by_value(persist(spark, valued, root, "Published", "Final_NFT", run_date))


def raw_json_publish_job(spark: SparkSession, data_dir: str, run_date=None,
                         root: str | None = None) -> DataFrame:
    """Final_NFT straight from the marketplace's responses.

    Usable responses are landed as raw JSON lines by collection, the others
    listed with a reason; the files are read back with their declared schema,
    valued at the rate of each sale's UTC day and published for ``run_date``, by
    default the day of the newest response.  A re-run replaces all three.
    """
    inputs = Inputs(spark, data_dir)
    if run_date is None:
        newest = inputs.responses.agg(F.max("requested_at")).first()[0]
        run_date = (newest or dt.datetime.now(dt.timezone.utc)).date()
    root = root or lake_root(spark, data_dir)
    landing = lake.snapshot_path(root, "Raw", "Asset_Lines", run_date)
    (RS.asset_lines(inputs.responses).hint("rebalance", "collection_key")
     .write.mode("overwrite").partitionBy("collection_key").text(landing))
    lake.write_snapshot(RS.quarantine(inputs.responses), root, "Raw", "Quarantine", run_date)
    sales = A.landed_sales(RS.read_asset_lines(spark, landing))
    daily = R.daily_rates(inputs.price_requests)
    rates = (sales.select("txn_date", F.to_date("txn_date").alias("day")).join(daily, "day", "left")
             .select("txn_date", "USD_Rate"))
    return publish(spark, sales, rates, root, run_date)


def published_sales_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final_NFT as a DataFrame, without writing it."""
    inputs = Inputs(spark, data_dir)
    return R.published_sales(inputs.sales, inputs.rates)


def usd_valuation_formatted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published sales with the USD value as single-precision text."""
    return R.usd_valuation_formatted(published_sales_frame(spark, data_dir))


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook sales report with formatted amounts."""
    inputs = Inputs(spark, data_dir)
    return R.sales_report(R.structured_sales(inputs.sales, inputs.rates))


def preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n published sales in a fixed order."""
    return R.preview(published_sales_frame(spark, data_dir), n)


def rate_join_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prototype full outer join of sales and rates."""
    inputs = Inputs(spark, data_dir)
    return R.rate_join_outer(inputs.sales, inputs.rates)


def sales_usd_dedupe_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD-valued sales, one row per sale."""
    inputs = Inputs(spark, data_dir)
    return R.sales_usd_dedupe_rates(inputs.sales, inputs.answers)


def sales_usd_token_aware_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD-valued sales respecting the payment token."""
    inputs = Inputs(spark, data_dir)
    return R.sales_usd_token_aware(inputs.current, inputs.answers)
