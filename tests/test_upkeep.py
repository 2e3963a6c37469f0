"""Upkeep of stored run dates: wallets erased, rates filled in, old folders taken
over.  The wallets and sales are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

import brute as BR
from nftlens.plans import pipeline, upkeep
from nftlens.sources import lake

OWNERS = "id long, owner_address string, NFT string"
ROWS = [(1, "0xAb", "One"), (2, "0xaB", "Two words"), (2, "0xcd", "Two words"), (2, "0xcd", "Two words"),
        (3, None, "Café"), (4, "0xab", None), (5, "0xef", None), (6, "0xef", "Six")]


@pytest.fixture
def owners(spark, tmp_path):
    root = str(tmp_path / "lake")
    for day in ("2022-06-01", "2022-06-02"):
        rows = spark.createDataFrame(ROWS, OWNERS)
        lake.write_snapshot(rows, root, "Preprocessed", "EScan", day, ["NFT"])
        lake.write_snapshot(rows.drop("NFT"), root, "Structured", "ETH_Balance", day)
        lake.write_snapshot(rows.select("id"), root, "Published", "Other", day)
    return root


def rows_in(spark, root, layer, table, day="2022-06-01"):
    rows = lake.read_snapshot(spark, root, layer, table, day).collect()
    return collections.Counter(tuple(r.asDict()[c] for c in ("id", "owner_address", "NFT") if c in r) for r in rows)


def files(root):
    return set(glob.glob(f"{root}/**/*.parquet", recursive=True))


def wallets_on_disk(root):
    held = set()
    for file in files(root):
        table = pq.ParquetFile(file).read()
        if "owner_address" in table.column_names:
            held |= {str(v).lower() for v in table["owner_address"].to_pylist()}
    return held


def test_a_wallet_is_erased_and_nothing_else(spark, owners):
    before = files(owners)
    got = {tuple(r) for r in upkeep.forget_wallet(spark, owners, "0XAB").collect()}
    days = [dt.date(2022, 6, 1), dt.date(2022, 6, 2)]
    assert got == {(d, *t) for d in days for t in [("Preprocessed", "EScan", 3, 5), ("Structured", "ETH_Balance", 3, 5),
                                                   ("Published", "Other", 0, 8)]}
    left = [r for r in ROWS if (r[1] or "").lower() != "0xab"]
    for day in map(str, days):
        assert rows_in(spark, owners, "Preprocessed", "EScan", day) == collections.Counter(left)
        assert rows_in(spark, owners, "Structured", "ETH_Balance", day) == collections.Counter(r[:2] for r in left)
    assert "0xab" not in wallets_on_disk(owners)
    untouched = {f for f in before if "NFT=Six" in f or "NFT=Caf" in f or "/Other/" in f}
    assert len(untouched) >= 6 and untouched <= files(owners)
    again = files(owners)
    assert {r["removed"] for r in upkeep.forget_wallet(spark, owners, "0xab").collect()} == {0}
    assert files(owners) == again


@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stopped_run_is_finished_by_the_next(spark, owners, monkeypatch, when):
    put = upkeep.StoredTable._put_in_place

    def stop(self):
        if when == "after":
            put(self)
        else:  # as a write that has removed the old rows and no more
            lake.remove_own(spark, f"{self.path}/NFT=Two words" if self.split else self.path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep.StoredTable, "_put_in_place", stop)
        with pytest.raises(RuntimeError):
            upkeep.forget_wallet(spark, owners, "0xab")
    got = upkeep.forget_wallet(spark, owners, "0xab").collect()
    assert {(r["table"], r["rows"]) for r in got} == {("EScan", 5), ("ETH_Balance", 5), ("Other", 8)}
    assert len(got) == 6 and "0xab" not in wallets_on_disk(owners)


def test_missing_rates_are_filled_from_later_lookups(spark, sf_mid, tmp_path):
    root, day = str(tmp_path), "2022-06-10"
    pipeline.build_day(spark, sf_mid, day, root)
    requests = BR.table(sf_mid, "price_requests")
    newest = {(r["ts"], r["requested_at"], r["request_id"]): r for r in requests}
    daily: dict[dt.date, str] = {}
    for key in sorted(newest, key=lambda k: k[1:]):
        answer = BR.rate_answers([newest[key]])
        daily |= {dt.datetime.fromtimestamp(ts, dt.timezone.utc).date(): rate for ts, rate in answer.items()}

    def published():
        return [r.asDict() for r in lake.read_snapshot(spark, root, "Published", "Final_NFT", day).collect()]

    want, filled, added = [], 0, 0.0
    for r in published():
        rate = daily.get(r["txn_date"].date()) if r["USD_Rate"] is None and r["txn_date"] else None
        if rate is not None:
            value = None if r["payment_amt"] is None else r["payment_amt"] * float(rate)
            r |= {"USD_Rate": rate, "USD_Value": value}
            filled, added = filled + 1, added + (value or 0.0)
        want.append(r)
    got = {r["table"]: r for r in upkeep.fill_missing_rates(spark, root, sf_mid).collect()}
    assert filled and got["Final_NFT"]["filled"] == filled
    assert got["Final_NFT"]["usd_added"] == pytest.approx(added)
    assert got["USD_Price"]["filled"] and got["USD_Price"]["usd_added"] is None
    now = published()
    assert sorted(map(repr, now)) == sorted(map(repr, want))
    for file in glob.glob(f"{root}/Published/Final_NFT/run_date={day}/*.parquet"):
        values = [v for v in pq.ParquetFile(file).read()["USD_Value"].to_pylist() if v is not None]
        assert values == sorted(values, reverse=True)
    report = {(r["table"], r["column"]): r for r in lake.read_snapshot(spark, root, "Quality", "Report", day).collect()
              if r["check"] == "not_null"}
    assert report[("USD_Price", "USD_Rate")]["actual"] == str(got["USD_Price"]["missing"])
    assert report[("Final_NFT", "USD_Value")]["actual"] == str(sum(r["USD_Value"] is None for r in now))
    before = files(root)
    assert {r["filled"] for r in upkeep.fill_missing_rates(spark, root, sf_mid).collect()} == {0}
    assert files(root) == before


def test_old_folders_are_imported_once(spark, tmp_path, monkeypatch):
    old, root = str(tmp_path / "old"), str(tmp_path / "lake")
    rows = spark.createDataFrame([r for r in ROWS if r[2]], OWNERS).drop("id")
    for day in ("06-01-22", "06-02-22", "notes"):
        rows.write.partitionBy("NFT").parquet(f"{old}/Preprocessed/{day}/EScan")
        rows.write.parquet(f"{old}/Published/{day}/Final_Balance")
    lake.write_snapshot(rows.limit(1), root, "Published", "Final_Balance", "2022-06-02")
    sources, held = files(old), files(f"{root}/Published")
    publish = lake.publish_snapshot

    def stop(spark, staging, root, layer, *rest):
        if layer == "Published":
            raise RuntimeError("stopped")
        publish(spark, staging, root, layer, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(lake, "publish_snapshot", stop)
        with pytest.raises(RuntimeError):
            upkeep.import_old_snapshots(spark, old, root)
    for _ in range(2):
        got = {tuple(r) for r in upkeep.import_old_snapshots(spark, old, root).collect()}
        assert got == {(dt.date(2022, 6, 1), "Preprocessed", "EScan", 6, 4),
                       (dt.date(2022, 6, 1), "Published", "Final_Balance", 6, 4)}
    stored = lake.read_snapshot(spark, root, "Preprocessed", "EScan", "2022-06-01")
    assert {r["NFT"] for r in stored.collect()} == {"One", "Two words", "Café", "Six"}
    assert files(old) == sources and held <= files(root)
    assert lake.folders(spark, f"{root}/Preprocessed/EScan") == ["run_date=2022-06-01"]


def most_stages(spark, work):
    """Of any job that ``work`` runs: more than one if rows are shuffled."""
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    work()
    return max(len(tracker.getJobInfo(job).stageIds) for job in set(tracker.getJobIdsForGroup(None)) - before)


def test_partitions_are_replaced_without_a_shuffle(spark, owners):
    table = upkeep.StoredTable(spark, owners, "Preprocessed", "EScan", "2022-06-01")
    left = table.of(table.read(), ["Two words"]).where("owner_address = '0xcd'")
    assert most_stages(spark, lambda: table.replace(left)) == 1
    assert rows_in(spark, owners, "Preprocessed", "EScan") == collections.Counter(r for r in ROWS if r[1] != "0xaB")


def test_folders_by_collection_are_imported_without_a_shuffle(spark, tmp_path):
    old, root = str(tmp_path / "old"), str(tmp_path / "lake")
    rows = spark.createDataFrame(ROWS, OWNERS)
    rows.write.partitionBy("NFT").parquet(f"{old}/Preprocessed/06-01-22/EScan")
    assert most_stages(spark, lambda: upkeep.import_old_snapshots(spark, old, root)) == 1
    assert rows_in(spark, root, "Preprocessed", "EScan") == collections.Counter(ROWS)


def test_rates_are_looked_for_once(spark, sf_small, tmp_path, monkeypatch):
    root, frames, counted = str(tmp_path), [], upkeep._counted
    sales = spark.createDataFrame([(1, "One", dt.datetime(2022, 3, 1), None)],
                                  "id long, NFT string, txn_date timestamp, USD_Rate string")
    lake.write_snapshot(sales, root, "Processed", "USD_Price", "2022-06-01", ["NFT"])

    def seen(tables, rows, **counts):
        frames.extend(f for frame in rows for f in frame.inputFiles())
        return counted(tables, rows, **counts)

    monkeypatch.setattr(upkeep, "_counted", seen)
    assert upkeep.fill_missing_rates(spark, root, sf_small).count() == 1
    assert frames and not any("price_requests" in f for f in frames)
