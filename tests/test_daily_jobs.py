"""Daily-feed and annual-check jobs against SQL statements and tolerance rules."""

from __future__ import annotations

import math

import pytest

from panelspark.plans import daily as J
from panelspark.session import open_files
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (J.daily_feed_validation, J.DAILY_FEED_VALIDATION_SQL),
    (J.latest_daily_revisions, J.LATEST_DAILY_REVISIONS_SQL),
    (J.daily_revision_history, J.DAILY_REVISION_HISTORY_SQL),
    (J.daily_monthly_series, J.DAILY_MONTHLY_SERIES_SQL),
    (J.death_waves, J.DEATH_WAVES_SQL),
    (J.daily_year_rollup, J.DAILY_YEAR_ROLLUP_SQL),
    (J.location_year_coverage, J.LOCATION_YEAR_COVERAGE_SQL),
    (J.location_spelling_variants, J.LOCATION_SPELLING_VARIANTS_SQL),
    (J.approx_heavy_locations, J.APPROX_HEAVY_LOCATIONS_SQL),
    (J.annual_panel_validation, J.ANNUAL_PANEL_VALIDATION_SQL),
    (J.parse_period, J.PARSE_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_distinct_locations_within_five_percent(spark, sf001):
    got = {r.Year: r.locations for r in J.approx_distinct_locations(spark, sf001).collect()}
    exact = duckdb_result("SELECT year(date_) AS y, COUNT(DISTINCT location) AS n FROM daily_reports "
                          "WHERE date_ IS NOT NULL GROUP BY 1", sf001)
    assert set(got) == set(int(y) for y in exact.y)
    for y, n in zip(exact.y, exact.n):
        assert abs(got[int(y)] - n) <= 0.05 * n


def _rank_ok(values: list[float], result: float, target: int, slack: float) -> bool:
    lo = sum(1 for v in values if v < result) + 1
    hi = sum(1 for v in values if v <= result)
    return result in values and (lo - slack <= target <= hi + slack)


def test_daily_quantiles_rank_error(spark, sf001):
    got = {r.Year: r for r in J.approx_daily_quantiles(spark, sf001).collect()}
    raw = duckdb_result("SELECT year(date_) AS y, new_deaths AS d FROM daily_reports WHERE date_ IS NOT NULL "
                        "AND new_deaths IS NOT NULL AND NOT isnan(new_deaths)", sf001)
    for y, grp in raw.groupby("y"):
        vals = sorted(grp.d.tolist())
        n = len(vals)
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            assert _rank_ok(vals, getattr(got[int(y)], name), math.ceil(q * n), 0.01 * n)


def test_cause_medians_rank_error(spark, sf001):
    from panelspark.plans.sql_parts import decimal_sql, period_sql, quoted
    from panelspark import vocabulary as V
    got = {(r.measure, r.year): r.median for r in J.approx_cause_medians(spark, sf001).collect()}
    union = " UNION ALL ".join(
        f"SELECT '{c}' AS measure, {period_sql('year')} AS year, {decimal_sql(quoted(c))} AS v FROM annual_causes"
        for c in V.CAUSES)
    raw = duckdb_result(f"SELECT * FROM ({union}) WHERE year IS NOT NULL AND v IS NOT NULL", sf001)
    groups = raw.groupby(["measure", "year"])
    assert len(got) == groups.ngroups
    for (m, y), grp in groups:
        vals = sorted(grp.v.tolist())
        n = len(vals)
        assert _rank_ok(vals, got[(m, int(y))], math.ceil(n / 2), 0.01 * n + 1)


def test_validation_writes_clean_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "daily_check")
    quarantine = J.daily_feed_validation(spark, sf001, out=out)
    clean = spark.read.parquet(f"{out}/checked/outcome=clean")
    total = spark.read.parquet(f"{sf001}/daily_reports.parquet").count()
    assert clean.count() + quarantine.count() == total
    counts = {r.rule: r.rows for r in spark.read.parquet(f"{out}/rule_counts").collect()}
    assert set(counts) <= {"null_date", "untrimmed_location", "nan_deaths"}
    assert sum(counts.values()) >= quarantine.count()


def test_rows_are_divided_without_sorting_them(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "id % 2 AS part")
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_files(spark, 2):
        rows.coalesce(1).write.partitionBy("part").parquet(str(tmp_path / "out"))
        assert spark.conf.get(name) == "2"
    assert spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "out")).where("part = 1").count() == 500
