"""The lake and the daily pipeline: dated overwrites, collection partitions,
restartable backfill and the quality report."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import brute as BR
from comparing import assert_same_rows, rows_of_spark
from nftlens.plans import pipeline as P
from nftlens.plans import sales_jobs as SJ
from nftlens.sources import lake


def test_collection_names_round_trip(spark):
    root = tempfile.mkdtemp(prefix="nftlens-lake-")
    # Made-up collection names with spaces, Unicode and path characters.
    names = ["Cool Cats", "Café Golems", "Ωmega Shards", "a/b=c%d", None]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "NFT string, v int")
    lake.write_snapshot(df, root, "Processed", "T", "2022-06-01", ["NFT"])
    back = lake.read_snapshot(spark, root, "Processed", "T", "2022-06-01").select("NFT", "v")
    assert sorted(rows_of_spark(back), key=lambda r: r[1]) == [(n, i) for i, n in enumerate(names)]


def test_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="nftlens-lake-")
    one = spark.createDataFrame([(1,)], "v int")
    two = spark.createDataFrame([(2,), (3,)], "v int")
    lake.write_snapshot(one, root, "Published", "T", "2022-06-01")
    lake.write_snapshot(one, root, "Published", "T", "2022-06-02")
    lake.write_snapshot(two, root, "Published", "T", "2022-06-02")
    all_dates = lake.read_table_all_dates(spark, root, "Published", "T")
    got = sorted(rows_of_spark(all_dates.select("run_date", "v")))
    assert got == [("2022-06-01", 1), ("2022-06-02", 2), ("2022-06-02", 3)]


def test_partition_pruning_reaches_the_scan(spark):
    root = tempfile.mkdtemp(prefix="nftlens-lake-")
    df = spark.createDataFrame([("A", 1), ("B", 2)], "NFT string, v int")
    lake.write_snapshot(df, root, "Processed", "T", "2022-06-01", ["NFT"])
    q = lake.read_collection(spark, root, "Processed", "T", "2022-06-01", "A")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "NFT" in plan
    assert rows_of_spark(q) == [(1,)]


def test_reprocess_collection_touches_one_partition(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="nftlens-lake-")
    before = dict(rows_of_spark(P.reprocess_collection_job(spark, sf_mid, root=root,
                                                           collection="No Such Collection")))
    after = dict(rows_of_spark(P.reprocess_collection_job(spark, sf_mid, root=root,
                                                          collection="Café Golems")))
    assert before == after
    # Clearing: a collection whose new result is empty loses its old rows.
    stored = lake.read_snapshot(spark, root, "Processed", "USD_Price", P.DEFAULT_RUN_DATE)
    name = stored.where(F.col("NFT").isNotNull()).select("NFT").first()["NFT"]
    empty = stored.where(F.lit(False)).drop("NFT", "run_date")
    lake.write_collection_partition(empty, root, "Processed", "USD_Price", P.DEFAULT_RUN_DATE, name)
    counts = dict(rows_of_spark(lake.read_snapshot(spark, root, "Processed", "USD_Price",
                                                   P.DEFAULT_RUN_DATE)
                                .groupBy("NFT").count()))
    assert name not in counts
    assert {k: v for k, v in after.items() if k != name} == counts


def test_daily_snapshot_is_repeatable_and_checks_pass(spark, sf_small):
    root = tempfile.mkdtemp(prefix="nftlens-lake-")
    first = rows_of_spark(P.daily_snapshot_job(spark, sf_small, "2022-06-20", root=root))
    final_nft = rows_of_spark(lake.read_snapshot(spark, root, "Published", "Final_NFT",
                                                 "2022-06-20"))
    second = rows_of_spark(P.daily_snapshot_job(spark, sf_small, "2022-06-20", root=root))
    assert_same_rows(first, second)
    assert_same_rows(final_nft, rows_of_spark(lake.read_snapshot(
        spark, root, "Published", "Final_NFT", "2022-06-20")))
    assert len(first) == 11
    report = rows_of_spark(P.quality_report_job(spark, sf_small, "2022-06-20", root=root))
    checks = {(r[0], r[1], r[2], r[3]): r for r in report}
    assert all(r[6] for k, r in checks.items() if k[2] in ("schema", "row_count")), report


def test_backfill_restart_equals_single_run(spark, sf_small):
    a = tempfile.mkdtemp(prefix="nftlens-lake-")
    b = tempfile.mkdtemp(prefix="nftlens-lake-")
    once = rows_of_spark(P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-10",
                                                       "2022-06-12", root=a))
    # A run stopped after the first date, then restarted over the range.
    P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-10", "2022-06-10", root=b)
    restarted = rows_of_spark(P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-10",
                                                            "2022-06-12", root=b))
    assert_same_rows(restarted, once)
    assert len(once) == 33


def test_backfill_concurrent_dates_equal_one_at_a_time(spark, sf_small):
    together = rows_of_spark(P.daily_snapshot_backfill_job(
        spark, sf_small, "2022-06-13", "2022-06-15",
        root=tempfile.mkdtemp(prefix="nftlens-lake-"), concurrent_dates=3))
    in_order = rows_of_spark(P.daily_snapshot_backfill_job(
        spark, sf_small, "2022-06-13", "2022-06-15",
        root=tempfile.mkdtemp(prefix="nftlens-lake-"), concurrent_dates=1))
    assert_same_rows(together, in_order)
    assert len(together) == 33


def test_published_sales_sorted_largest_first(spark, sf_small):
    rows = rows_of_spark(SJ.published_sales_job(spark, sf_small,
                                                root=tempfile.mkdtemp(prefix="nftlens-lake-")))
    values = [r[-1] for r in rows]
    nonnull = [v for v in values if v is not None]
    assert nonnull == sorted(nonnull, reverse=True)
    assert all(v is None for v in values[len(nonnull):])


def test_backfilled_dates_equal_daily_runs(spark, sf_small, tmp_path):
    daily, backfilled = str(tmp_path / "daily"), str(tmp_path / "backfilled")
    # The second date was published before, by hand, and is replaced.
    P.daily_snapshot_job(spark, sf_small, "2022-06-01", root=backfilled)
    lake.write_snapshot(spark.range(3), backfilled, "Published", "Final_NFT", "2022-06-12")
    P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-11", "2022-06-13", root=backfilled)
    for date in ("2022-06-11", "2022-06-12", "2022-06-13"):
        counts = P.daily_snapshot_job(spark, sf_small, date, root=daily).collect()
        for layer, table, _ in counts:
            want, got = (lake.read_snapshot(spark, root, layer, table, date) for root in (daily, backfilled))
            assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
    # Only the last state is kept, and nothing is left under construction.
    assert [p.name for p in (tmp_path / "backfilled" / "_state").iterdir()] == ["run_date=2022-06-13"]
    assert list((tmp_path / "backfilled" / "_staging").iterdir()) == []


def test_a_date_shows_only_when_it_is_whole(spark, sf_small, tmp_path, monkeypatch):
    root = str(tmp_path)
    with monkeypatch.context() as broken:
        broken.setattr(P, "quality_rows", lambda *_: 1 / 0)  # a made-up failure after all tables are written
        try:
            P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-11", "2022-06-11", root=root)
            raise AssertionError("the run should have failed")
        except ZeroDivisionError:
            pass
    assert not (tmp_path / "Published").exists()
    assert P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-11", "2022-06-11", root=root).count() == 11
    assert lake.read_table_all_dates(spark, root, "Published", "Final_NFT").count() > 0


def test_a_backfill_keeps_little_while_it_runs(spark, sf_small, tmp_path, monkeypatch):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, held, carry = spark.conf.get(setting), [], P.carry_state

    def counted(*args):
        state = carry(*args)
        held.append((len(list((tmp_path / "_state").iterdir())), spark.conf.get(setting)))
        return state

    monkeypatch.setattr(P, "carry_state", counted)
    P.daily_snapshot_backfill_job(spark, sf_small, "2022-06-11", "2022-06-14", root=str(tmp_path), concurrent_dates=1)
    assert held == [(1, "true")]
    assert spark.conf.get(setting) == before


def test_a_backfill_stores_each_known_row_once(spark, sf_small, tmp_path):
    root, daily = str(tmp_path / "backfilled"), str(tmp_path / "daily")
    for first, last in (("2022-06-11", "2022-06-12"), ("2022-06-13", "2022-06-13")):
        P.daily_snapshot_backfill_job(spark, sf_small, first, last, root=root)
        sales = spark.read.parquet(f"{root}/_state/run_date={last}/sales").collect()
        # What was known before the range counts from its first day, and later days only add what they changed.
        fetched = {(r["id"], max(str(r["fetched_at"].date()), first)) for r in BR.table(sf_small, "asset_records")
                   if str(r["fetched_at"].date()) <= last}
        assert sorted((r["id"], str(r["since"])) for r in sales) == sorted(fetched)
    for layer, table, _ in P.daily_snapshot_job(spark, sf_small, last, root=daily).collect():
        want, got = (lake.read_snapshot(spark, r, layer, table, last) for r in (daily, root))
        assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
