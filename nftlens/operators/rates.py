"""ETH/USD rates from recorded price lookups, and USD valuation of sales.

A price lookup asks for the daily close of the UTC day holding an epoch
second.  Each attempt is recorded in ``price_requests``; the answer for a
second is the newest attempt whose body is a valid answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.config import ETH_LIKE_SYMBOLS
from nftlens.functions import (epoch_seconds, format_amount, parse_sale_time, rate_answer_text,
                               scale_units)
from nftlens.operators.common import counted_fanout_join

STRUCTURED_COLUMNS = ["NFT", "token_id", "num_sales", "username", "owner_address",
                      "txn_date", "payment_amt", "payment_type", "USD_Rate"]
PUBLISHED_COLUMNS = STRUCTURED_COLUMNS + ["USD_Value"]


def price_answers(requests: DataFrame) -> DataFrame:
    """One row per asked second holding a valid answer: ``(ts, USD_Rate)``.

    The rate is the number exactly as written in the newest valid answer
    (greatest requested_at, then request_id).  Throttled, error and cut-off
    bodies never answer.
    """
    answered = (requests
                .select("ts", "requested_at", "request_id",
                        rate_answer_text("body").alias("rate"))
                .where(F.col("rate").isNotNull()))
    return (answered.groupBy("ts")
            .agg(F.max_by("rate", F.struct("requested_at", "request_id")).alias("USD_Rate"))
            .hint("rebalance"))


def daily_rates(requests: DataFrame) -> DataFrame:
    """One row per UTC day holding a valid answer: ``(day, USD_Rate)``.

    An answer is the close of its day, so the newest one for any second of a day
    serves all sales of that day."""
    answered = requests.select(F.to_date(F.timestamp_seconds("ts")).alias("day"), "requested_at", "request_id",
                               rate_answer_text("body").alias("rate")).where(F.col("rate").isNotNull())
    return answered.groupBy("day").agg(F.max_by("rate", F.struct("requested_at", "request_id")).alias("USD_Rate"))


def with_rates(rows: DataFrame, second: str, answers: DataFrame) -> DataFrame:
    """``rows`` with the answer for their epoch second, null where there is none.

    Rows without a second get keys of their own that no answer has, so they
    spread over all tasks.  ``answers`` is dealt anew before the join, which
    lets adaptive execution split a second that many sales share.
    """
    spread = F.coalesce(F.col(second), -1 - F.pmod(F.xxhash64("id"), F.lit(1 << 40)) - (1 << 41))
    return rows.withColumn("_second", spread).join(
        answers, F.col("_second") == answers["ts"], "left").drop("_second")


def usd_rate_lookup(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """The rate table (USD_Price): every price key with its answer.

    Each distinct second is looked up once (``answers`` has one row per
    second); the join is many-to-one, so keys shared by a bulk buy are
    handled by adaptive skew splitting of the key side.
    """
    return (with_rates(keys, "unix", answers)
            .select("id", "NFT", "txn_date", "USD_Rate"))


def structured_sales(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales joined to the rate table on the exact sale timestamp.

    Keeps the project's fan-out: n sales sharing one timestamp each appear
    n times.  Built with ``counted_fanout_join`` so the n x n rows are made
    by a narrow explode after a many-to-one join, not by pairing rows in a
    shuffle.
    """
    out = counted_fanout_join(sales, rates.select("txn_date", "USD_Rate"), "txn_date",
                              ["USD_Rate"], how="left")
    return out.select(*STRUCTURED_COLUMNS)


def rate_join_outer(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Prototype full outer join on the sale timestamp, keeping only the
    sales side's timestamp (right-only rows have every sales column null)."""
    out = counted_fanout_join(sales.select(*STRUCTURED_COLUMNS[:-1]),
                              rates.select("txn_date", "USD_Rate"), "txn_date",
                              ["USD_Rate"], how="full")
    return out.select(*STRUCTURED_COLUMNS)


def usd_value(amount="payment_amt", rate="USD_Rate"):
    """Amount times the rate text read as a double; null when either is."""
    return F.col(amount) * F.col(rate).try_cast("double")


def usd_valuation(priced: DataFrame) -> DataFrame:
    """Append ``USD_Value`` whatever the payment token (published behaviour)."""
    return priced.withColumn("USD_Value", usd_value())


def sales_by_value(valued: DataFrame, column: str = "USD_Value") -> DataFrame:
    """Global sort, largest first, nulls last (a range-partitioned sort)."""
    return valued.orderBy(F.col(column).desc_nulls_last())


def published_sales(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """The Final_NFT table: structured sales valued in USD, largest first."""
    return sales_by_value(usd_valuation(structured_sales(sales, rates))).select(*PUBLISHED_COLUMNS)


def usd_valuation_formatted(published: DataFrame) -> DataFrame:
    """Cloud variant: sorted on the double, then narrowed to a 32-bit float
    and formatted as text."""
    return (sales_by_value(published)
            .withColumn("USD_Value", format_amount(F.col("USD_Value").cast("float").cast("double"))))


def sales_report(structured: DataFrame) -> DataFrame:
    """Notebook sales report: sorted by amount times rate, amount and USD
    price formatted with no single-precision step."""
    value = usd_value()
    return (structured.withColumn("_value", value)
            .orderBy(F.col("_value").desc_nulls_last())
            .select("NFT", "token_id", "num_sales", "username", "owner_address", "txn_date",
                    format_amount("payment_amt").alias("payment_amt"), "payment_type",
                    F.col("USD_Rate").alias("usd_rate"),
                    format_amount("_value").alias("usd_price")))


def preview(published: DataFrame, n: int = 10) -> DataFrame:
    """The first n published sales in a fixed order, with their position.

    ``orderBy(...).limit(n)`` plans a ``TakeOrderedAndProject``: each task
    keeps its own top n, so only n rows per task reach the driver.
    """
    order = [F.col("USD_Value").desc_nulls_last(), F.col("NFT").asc(), F.col("token_id").asc()]
    top = published.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # The window runs over at most n rows.
    return top.withColumn("pos", F.row_number().over(w).cast("int")).select("pos", *PUBLISHED_COLUMNS)


def sales_usd_dedupe_rates(sales: DataFrame, answers: DataFrame) -> DataFrame:
    """USD-valued sales with exactly one row per sale: the rate is joined by
    epoch second to the per-second answers, so shared timestamps never fan
    out.  The form to use for sums."""
    keyed = sales.withColumn("_unix", epoch_seconds("txn_date"))
    return (with_rates(keyed, "_unix", answers)
            .withColumn("USD_Value", usd_value())
            .select("id", "NFT", "token_id", "num_sales", "username", "owner_address",
                    "txn_date", "payment_amt", "payment_type", "USD_Rate", "USD_Value"))


def sales_usd_token_aware(current: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per current asset, amounts scaled by the payment token's own
    decimals and valued only when paid in ETH or WETH."""
    sale = F.col("last_sale")
    rows = current.select(
        "id", F.col("asset_contract.name").alias("NFT"), "token_id",
        parse_sale_time(sale["event_timestamp"]).alias("txn_date"),
        sale["payment_token"]["symbol"].alias("payment_type"),
        scale_units(sale["total_price"], sale["payment_token"]["decimals"]).alias("payment_amt"),
    )
    keyed = rows.withColumn("_unix", epoch_seconds("txn_date"))
    eth_like = F.col("payment_type").isin(*ETH_LIKE_SYMBOLS)
    return (with_rates(keyed, "_unix", answers)
            .withColumn("USD_Value", F.when(eth_like, usd_value()))
            .select("id", "NFT", "token_id", "txn_date", "payment_type", "payment_amt",
                    "USD_Rate", "USD_Value"))
