"""Physical plans: filters reach the scans, native jobs stay in the JVM, windows are partitioned."""

from __future__ import annotations

import re

import pytest
from panelspark.plans import daily, geo, panel, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_daily_scan(spark, sf001):
    plan = _plan(panel.period_totals(spark, sf001, period=2021))
    scan = [line for line in plan.splitlines() if "daily_reports" in line and "FileScan" in line][0]
    assert "GreaterThanOrEqual(date_,2021-01-01)" in scan and "LessThanOrEqual(date_,2021-12-31)" in scan


def test_entity_filter_reaches_both_scans(spark, sf001):
    plan = _plan(panel.lookup(spark, sf001, entity="Cote d'Ivoire", period=2020))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("EqualTo(location,Cote d'Ivoire)" in s for s in scans)


def test_projection_is_pruned_at_the_scan(spark, sf001):
    plan = _plan(panel.row_total(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["hiv_aids", "location", "meningitis", "year"]


NATIVE = [
    panel.totals_by_period, panel.entity_period_totals, panel.all_entity_year_profiles,
    panel.panel_long_format, daily.latest_daily_revisions, daily.daily_monthly_series,
    daily.location_year_coverage, daily.approx_daily_quantiles, daily.approx_heavy_locations,
    geo.measure_peaks, geo.choropleth_all_layers, geo.unmatched_features,
    series.period_spine, series.series_status, series.acf, series.ljung_box,
]


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_have_no_python_stage(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_death_waves_look_ahead_a_bounded_number_of_days(spark, sf001):
    # A window from each row to the last one reads all later rows again for every row.
    assert "currentrow$(), unboundedfollowing$()" not in _plan(daily.death_waves(spark, sf001))


@pytest.mark.parametrize("job", [daily.latest_daily_revisions, daily.daily_revision_history])
def test_daily_rows_are_sorted_only_after_they_are_dealt_out(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_rolling_rates_sort_once_after_each_shuffle(spark, sf001):
    plan = _plan(daily.rolling_death_rates(spark, sf001))
    assert [part.count("Sort [") for part in plan.split("Exchange hashpartitioning")] == [1, 1, 0]
