"""The conformed panel, rolling rates, checks of map sources, and jobs that start from files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.plans import conformed, daily, map_sources
from panelspark.sources import csv as csv_files
from panelspark.sources.csv import csv_scan_strings, csv_sink
from panelspark.sources.tables import read_annual_causes, read_daily_reports, read_entity_list
from tests.oracle import assert_same_rows

CASES = [
    (conformed.conformed_panel, conformed.CONFORMED_PANEL_SQL),
    (conformed.cause_ranking, conformed.CAUSE_RANKING_SQL),
    (conformed.excess_deaths, conformed.EXCESS_DEATHS_SQL),
    (conformed.regional_death_rates, conformed.REGIONAL_DEATH_RATES_SQL),
    (daily.rolling_death_rates, daily.ROLLING_DEATH_RATES_SQL),
    (map_sources.map_source_validation, map_sources.MAP_SOURCE_VALIDATION_SQL),
    (map_sources.source_disagreements, map_sources.SOURCE_DISAGREEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_repeats_and_spellings_change_nothing_in_the_conformed_panel(spark, sf0001, tmp_path):
    listed = read_entity_list(spark, sf0001)
    for name, table in (("annual_causes", read_annual_causes(spark, sf0001)), ("daily_reports", read_daily_reports(spark, sf0001))):
        shouted = F.concat(F.lit(" "), F.upper("location"), F.lit("  "))
        again = table.join(listed, F.col("location") == F.col("Entity"), "left_semi").withColumn("location", shouted)
        table.union(table).union(again).write.parquet(str(tmp_path / f"{name}.parquet"))
    listed.write.parquet(str(tmp_path / "entity_list.parquet"))
    once, twice = conformed.conformed_panel(spark, sf0001), conformed.conformed_panel(spark, str(tmp_path))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_csv_files_may_differ_in_their_headers(spark, tmp_path):
    # Made-up exports: a later one has moved a column and added one.
    folder = tmp_path / "ex ports"
    folder.mkdir()
    (folder / "a.csv").write_text('location;year;malaria\n"A;b";2007;1\n"two\nlines";2008;2\n')
    (folder / "b.csv").write_text('year;location;"frost;bite";malaria\n2009;C;7;3\n')
    (folder / "c.csv").write_text("location;year;malaria\nD;2010;4\n")
    (folder / "d.csv").write_text("")
    rows = csv_scan_strings(spark, str(folder), ";")
    assert rows.columns == ["location", "year", "malaria", "frost;bite"]
    assert {tuple(r) for r in rows.collect()} == {
        ("A;b", "2007", "1", None), ("two\nlines", "2008", "2", None), ("C", "2009", "3", "7"), ("D", "2010", "4", None)}


def test_csv_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    csv_sink(spark.range(35).coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert csv_scan_strings(spark, str(tmp_path / "out")).count() == 35
