"""Stored state merged day by day, and a day built from raw asset JSON."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from comparing import rows_of_spark
from nftlens.plans import pipeline as P
from nftlens.plans import state_jobs as ST
from nftlens.sources import lake
from nftlens.sources import tables as T


def _store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_days_merge_in_any_order(spark, tmp_path):
    # Made-up owners of one asset on five days.
    owners = {f"2022-06-0{i + 1}": o for i, o in enumerate("aabaa")}
    rows = [(1, {"address": o}, dt.datetime.fromisoformat(day + "T10:00:00+00:00")) for day, o in owners.items()]
    records = spark.createDataFrame(rows, "id bigint, owner struct<address: string>, fetched_at timestamp")
    records.write.parquet(f"{tmp_path}/asset_records.parquet")
    data = str(tmp_path)
    jobs = {"history": ST.ownership_history_job, "state": ST.asset_current_state_job}
    for name, job in jobs.items():
        whole = sorted(map(str, rows_of_spark(job(spark, data, f"{tmp_path}/whole"))))
        assert len(whole) == {"history": 3, "state": 1}[name]
        # The days between come late, and one comes twice.
        for n in (1, 5, 2, 3, 4, 3):
            stepwise = job(spark, data, f"{tmp_path}/steps", day=f"2022-06-0{n}")
        assert sorted(map(str, rows_of_spark(stepwise))) == whole


def test_a_day_from_raw_json(spark, tmp_path):
    """250 assets, six of which were sold in three shared seconds, give 256
    published sales that pass every check of the quality report."""
    start = dt.datetime(2022, 5, 1, tzinfo=dt.timezone.utc)
    seconds = [i if i >= 6 else i // 2 for i in range(250)]
    # Made-up assets, two raw files of one array each.
    assets = [{"id": i, "token_id": str(i), "num_sales": 1, "asset_contract": {"name": f"Cats {i % 5}"},
               "owner": {"address": f"0x{i:040x}", "user": {"username": f"u{i}"}},
               "last_sale": {"event_timestamp": (start + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S"),
                             "total_price": str(10 ** 18), "payment_token": {"symbol": "ETH"}}}
              for i, s in enumerate(seconds)]
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "one.json").write_text(json.dumps(assets[:100]))
    (raw / "two.json").write_text(json.dumps(assets[100:]))
    asked = start + dt.timedelta(days=1)
    _store(spark, tmp_path, "price_requests",
           [(s, int(start.timestamp()) + s, "ETH", "USD", asked, 1, '{"ETH": {"USD": 2000.5}}') for s in set(seconds)],
           "request_id bigint, ts bigint, fsym string, tsyms string, requested_at timestamp, attempt int, body string")
    tokens = [("Wrapped_eth", "WETH", 18, "0xw"), ("Usdc", "USDC", 6, "0xu"), ("Tether", "Tether", 6, "0xt")]
    _store(spark, tmp_path, "token_registry", tokens,
           "token_key string, column_name string, decimals int, contract_address string")
    _store(spark, tmp_path, "balance_requests",
           [(i * 4 + k, f"0x{i:040x}", "tokenbalance" if token else "balance", token, asked, 1, "1", str(10 ** 18))
            for i in range(250) for k, token in enumerate([None, "0xw", "0xu", "0xt"])],
           "request_id bigint, address string, action string, contract_address string, requested_at timestamp, "
           "attempt int, status string, result string")
    root = f"{tmp_path}/lake"
    counts = {(r[0], r[1]): r[2] for r in rows_of_spark(
        P.daily_snapshot_job(spark, str(tmp_path), "2022-06-15", root, str(raw)))}
    assert counts[("Processed", "NFT_Collection")] == 250
    assert counts[("Published", "Final_NFT")] == 256
    assert counts[("Published", "Final_Balance")] == 250
    report = rows_of_spark(lake.read_snapshot(spark, root, "Quality", "Report", "2022-06-15"))
    assert len(report) > 20 and [r for r in report if not r[-1]] == []
    # The date shows among the finished ones once its run is recorded.
    spark.range(1).write.parquet(f"{root}/_runs/run_date=2022-06-14")
    assert P.finished_dates(spark, root, "Published", "Final_NFT").count() == 0
    spark.range(1).write.parquet(f"{root}/_runs/run_date=2022-06-15")
    assert P.finished_dates(spark, root, "Published", "Final_NFT").count() == 256


def test_declared_schema_matches_the_landed_table(spark, sf_small):
    stored = spark.read.parquet(T.table_path(sf_small, T.ASSET_RECORDS)).schema
    declared = T.asset_records(spark, sf_small).schema
    assert {f.name: f.dataType for f in declared} == {f.name: f.dataType for f in stored}


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = lake.BucketedTable(spark, str(tmp_path / "t"), buckets=8)

    def newest(stored, new):
        rows = new if stored is None else stored.unionByName(new)
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "t" / "data").rglob("*.parquet")}

    whole = spark.range(1000).withColumn("v", F.lit(1))
    assert table.merge(whole.where("id < 0"), newest).count() == 0 and table.read() is None
    table.merge(whole, newest)
    first = files()
    for value in range(2, 7):
        merged = table.merge(whole.where("id = 5").withColumn("v", F.lit(value)), newest)
        assert (merged.count(), merged.agg(F.sum("v")).first()[0]) == (1000, 999 + value)
    later = files()
    # One bucket has a second place, which the merges took in turns.
    assert len({p.parent for p in later}) == 9
    assert sum(later.get(p) == t for p, t in first.items()) >= 7
    reopened = lake.BucketedTable(spark, str(tmp_path / "t"), buckets=3)
    assert reopened.merge(whole.where("id = 6").withColumn("v", F.lit(9)), newest).count() == 1000


def test_a_failed_merge_changes_nothing(spark, tmp_path):
    table = lake.BucketedTable(spark, str(tmp_path / "t"), buckets=4)
    rows = spark.range(100)
    table.merge(rows, lambda stored, new: new)
    try:
        table.merge(rows, lambda stored, new: new.withColumn("id", F.raise_error(F.lit("made-up failure")).cast("long")))
        raise AssertionError("the merge should have failed")
    except Exception as failed:
        assert "made-up failure" in str(failed)
    assert table.read().count() == 100
