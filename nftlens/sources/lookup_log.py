"""Answers of remote lookups, stored so that no key is asked twice.

Lookups are slow and metered: a run over millions of keys takes hours.  It is
therefore done in portions, and the answers of each are stored before the next
begins.  A run that was stopped goes on with the keys that have no answer yet,
and later jobs read the stored answers like a recorded table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.session import shared_dir, ship_package
from nftlens.sources.lake import path_exists, remove_own
from nftlens.sources.remote import Pacer, RetryPolicy, call_with_retries

KEY = ["source", "key", "token"]
#: A run is done in so many portions at most, however many keys it has.
MOST_PORTIONS = 30
ANSWERS = "source string, key string, token string, value string, status string, attempts int"


def stored_answers(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored answer of every key."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ANSWERS)
    newest = F.max_by(F.struct("value", "status", "attempts"), "answered_at")
    return spark.read.parquet(path).groupBy(*KEY).agg(newest.alias("a")).select(*KEY, "a.*")


def ask_batches(batches: Iterator[pd.DataFrame], service: Callable, policy: RetryPolicy,
                pacer: Pacer) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for wanted in batch.to_dict("records"):
            value, status, attempts = call_with_retries(service(wanted), wanted["key"], policy, pacer=pacer)
            rows.append((*(wanted[k] for k in KEY), value, status, attempts))
        yield pd.DataFrame(rows, columns=[*KEY, "value", "status", "attempts"])


def answer_keys(wanted: DataFrame, service: Callable, path: str, policy: RetryPolicy | None = None,
                requests_per_second: float | None = None, tasks: int | None = None,
                keys_per_portion: int = 100_000, ask_again: Sequence[str] = ()) -> DataFrame:
    """Ask ``service`` once for every distinct key of ``wanted`` that has no
    answer under ``path``, store the answers there, and return those of all
    wanted keys.

    ``wanted`` has the columns ``source``, ``key`` and ``token``, and any others
    that the service needs; rows with a null key are not asked.
    ``requests_per_second`` is the budget of all tasks together, retries
    included.  Failures are answers too; name their status in ``ask_again`` to
    ask for them anew.  One run at a time may write to ``path``.
    """
    spark = wanted.sparkSession
    shared_dir(spark)
    ship_package(spark)
    policy = policy or RetryPolicy()
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = wanted.where(F.col("key").isNotNull()).dropDuplicates(KEY)
    known = stored_answers(spark, path).where(~F.col("status").isin(*ask_again))
    pending = keys.join(known, KEY, "left_anti").withColumn(
        "bucket", F.pmod(F.xxhash64(*KEY), F.lit(MOST_PORTIONS)).cast("int"))
    # Kept, as the stored answers change while it is used, and in buckets, so that each portion reads only its own keys.
    kept = f"{shared_dir(spark)}/pending-lookups/{uuid.uuid4().hex}"
    try:
        pending.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(kept)
        pending = spark.read.schema(pending.schema).parquet(kept)
        portions = min(MOST_PORTIONS, -(-pending.count() // keys_per_portion))
        for portion in range(portions):
            part = pending.where(F.col("bucket") % portions == portion).repartition(tasks, *KEY)
            answers = part.mapInPandas(
                lambda b: ask_batches(b, service, policy, Pacer.shared(requests_per_second, tasks)), ANSWERS)
            answers.withColumn("answered_at", F.current_timestamp()).write.mode("append").parquet(path)
    finally:
        remove_own(spark, kept)
    return stored_answers(spark, path).join(keys.select(*KEY), KEY, "left_semi")
