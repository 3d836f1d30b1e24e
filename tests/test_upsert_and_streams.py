"""Batch upsert and streaming jobs equal their batch results, whatever the batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.plans import daily as daily_jobs
from panelspark.plans import panel as panel_jobs
from panelspark.plans import upsert as U
from panelspark.sources import batches
from panelspark.streaming import daily_feed as S
from tests.oracle import assert_same_rows, rows_of


def _same(a, b):
    ga, gb = rows_of(a.toPandas()), rows_of(b.toPandas())
    key = lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r)
    assert sorted(ga, key=key) == sorted(gb, key=key)


def test_upsert_equals_harmonise(spark, sf001, tmp_path):
    got = U.merged_panel_upsert(spark, sf001, batches=3, out=str(tmp_path / "store"))
    assert_same_rows(got, panel_jobs.HARMONISE_PANEL_SQL, sf001)


def test_upsert_replay_after_stop_changes_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    U.start_panel(spark, spark.read.parquet(f"{sf001}/annual_causes.parquet"), store)
    daily = spark.read.schema(S.V.DAILY_SCHEMA).parquet(f"{sf001}/daily_reports.parquet")
    first, second = daily.where(F.dayofmonth("last_updated") <= 15), daily.where(F.dayofmonth("last_updated") > 15)
    assert U.apply_batch(spark, store, first, 0)
    assert U.apply_batch(spark, store, second, 1)
    before = U.read_panel(spark, store).toPandas()
    assert not U.apply_batch(spark, store, first, 0)
    assert not U.apply_batch(spark, store, second, 1)
    assert len(U.read_panel(spark, store).toPandas()) == len(before)
    assert_same_rows(U.read_panel(spark, store), panel_jobs.HARMONISE_PANEL_SQL, sf001)


def _half_batches(spark, sf001):
    daily = spark.read.schema(S.V.DAILY_SCHEMA).parquet(f"{sf001}/daily_reports.parquet")
    return daily.where(F.dayofmonth("last_updated") <= 15), daily.where(F.dayofmonth("last_updated") > 15)


def test_upsert_counts_batches_that_arrive_out_of_order(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    U.start_panel(spark, spark.read.parquet(f"{sf001}/annual_causes.parquet"), store)
    first, second = _half_batches(spark, sf001)
    assert U.apply_batch(spark, store, second, 1)
    assert U.apply_batch(spark, store, first, 0)
    assert_same_rows(U.read_panel(spark, store), panel_jobs.HARMONISE_PANEL_SQL, sf001)


@pytest.mark.parametrize("step", ["parquet of the rows", "ledger"])
def test_upsert_survives_a_stop_within_a_batch(spark, sf001, tmp_path, monkeypatch, step):
    store = str(tmp_path / "store")
    U.start_panel(spark, spark.read.parquet(f"{sf001}/annual_causes.parquet"), store)
    first, second = _half_batches(spark, sf001)
    assert U.apply_batch(spark, store, first, 0)

    def stop(rows, table, batches):
        if step == "ledger":  # the rows are written, but the ledger does not name them yet
            rows.write.parquet(f"{table}/rows/stopped")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(batches, "_add_folder", stop)
        U.apply_batch(spark, store, second, 1)
    assert U.apply_batch(spark, store, second, 1)
    assert_same_rows(U.read_panel(spark, store), panel_jobs.HARMONISE_PANEL_SQL, sf001)


def test_combined_batches_are_not_added_again(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MANY_FOLDERS", 2)
    store = str(tmp_path / "store")
    U.start_panel(spark, spark.read.parquet(f"{sf001}/annual_causes.parquet"), store)
    first, second = _half_batches(spark, sf001)
    assert U.apply_batch(spark, store, first, 0) and U.apply_batch(spark, store, second, 1)
    assert not U.apply_batch(spark, store, first, 0)
    assert len(batches._counting(batches._ledger(spark, f"{store}/daily"))) == 1
    assert_same_rows(U.read_panel(spark, store), panel_jobs.HARMONISE_PANEL_SQL, sf001)


def _land(spark, sf001, path, parts=4):
    daily = spark.read.parquet(f"{sf001}/daily_reports.parquet")
    daily.repartitionByRange(parts, "last_updated").write.mode("overwrite").parquet(path)


def test_stream_rollup_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, sf001, landing)
    out = str(tmp_path / "rollup")
    S.stream_year_rollup(spark, landing, out, files_per_batch=1)
    # A restart with nothing new resumes from the checkpoint and counts nothing twice.
    again = S.stream_year_rollup(spark, landing, out, files_per_batch=1)
    assert_same_rows(again, daily_jobs.DAILY_YEAR_ROLLUP_SQL, sf001)


def test_stream_latest_revisions_equals_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, sf001, landing, parts=3)
    got = S.stream_latest_revisions(spark, landing, str(tmp_path / "current"), files_per_batch=1)
    assert_same_rows(got, daily_jobs.LATEST_DAILY_REVISIONS_SQL, sf001)


def test_stream_validation_and_late_reports(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, sf001, landing, parts=3)
    quarantine = S.stream_daily_validation(spark, landing, str(tmp_path / "checked"), files_per_batch=2)
    assert_same_rows(quarantine, daily_jobs.DAILY_FEED_VALIDATION_SQL, sf001)
    clean = spark.read.parquet(str(tmp_path / "checked" / "checked")).where("outcome = 'clean'")
    assert clean.count() + quarantine.count() == spark.read.parquet(landing).count()
    totals = S.stream_late_reports(spark, landing, str(tmp_path / "late"), files_per_batch=1)
    assert_same_rows(totals, LATE_SQL, sf001)


LATE_SQL = (
    "SELECT CAST(year(date_) AS INTEGER) AS Year, location, "
    "SUM(CASE WHEN isnan(new_deaths) THEN NULL ELSE new_deaths END) AS covid_death FROM daily_reports "
    "WHERE date_ IS NOT NULL AND epoch_us(last_updated) - epoch_us(CAST(date_ AS TIMESTAMP)) "
    "<= 30 * 86400000000 GROUP BY 1, 2"
)


def test_streams_resume_with_new_files_after_a_stop(spark, sf001, tmp_path):
    daily = spark.read.parquet(f"{sf001}/daily_reports.parquet")
    cut = daily.selectExpr("percentile_approx(last_updated, 0.5) AS t").first().t
    landing = str(tmp_path / "landing")
    daily.where(F.col("last_updated") <= F.lit(cut)).repartition(2).write.parquet(f"{landing}/part1")
    rollup, current = str(tmp_path / "rollup"), str(tmp_path / "current")
    source = f"{landing}/*"
    S.stream_year_rollup(spark, source, rollup)
    S.stream_latest_revisions(spark, source, current)
    # The rest of the feed lands while the jobs are stopped; restarting picks up only the new files.
    daily.where(F.col("last_updated") > F.lit(cut)).repartition(2).write.parquet(f"{landing}/part2")
    totals = S.stream_year_rollup(spark, source, rollup)
    latest = S.stream_latest_revisions(spark, source, current)
    assert_same_rows(totals, daily_jobs.DAILY_YEAR_ROLLUP_SQL, sf001)
    assert_same_rows(latest, daily_jobs.LATEST_DAILY_REVISIONS_SQL, sf001)
