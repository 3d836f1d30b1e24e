"""Texts and feeds that plain cases do not cover; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from panelspark.plans.daily import daily_feed_validation
from panelspark.sources.csv import csv_scan_inferred, csv_scan_strings, csv_sink
from panelspark.sources.tables import read_daily_reports


@pytest.mark.parametrize("inferred", [True, False])
def test_csv_files_read_back_equal(spark, tmp_path, inferred):
    names = ["a;b", 'say "hi"', "two\nlines", "back\\slash", "", None, " padded ", '"']
    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, name string")
    csv_sink(rows, str(tmp_path / "csv"), sep=";")
    read = (csv_scan_inferred(spark, str(tmp_path / "csv"), ";", rows.schema) if inferred
            else csv_scan_strings(spark, str(tmp_path / "csv"), ";"))
    assert {r["id"]: r["name"] for r in read.collect()} == {str(i): n for i, n in enumerate(names)}


def test_a_clean_feed_has_an_empty_quarantine(spark, sf0001, tmp_path):
    clean = read_daily_reports(spark, sf0001).where(
        F.col("date_").isNotNull() & (F.trim("location") == F.col("location")) & ~F.isnan(F.coalesce("new_deaths", F.lit(0.0)))
        & ~F.isnan(F.coalesce("total_deaths", F.lit(0.0)))
    )
    clean.write.parquet(str(tmp_path / "daily_reports.parquet"))
    assert daily_feed_validation(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
