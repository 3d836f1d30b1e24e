"""Jobs without a fixed output: shapes and internal consistency on the smallest tables."""

from __future__ import annotations

import math

from panelspark import vocabulary as V
from panelspark.plans import geo, series


def test_period_entity_matrix_has_a_column_per_entity(spark, sf0001):
    entities = {r.entity for r in geo.current_records(spark, sf0001).select("entity").distinct().collect()}
    m = geo.period_entity_matrix(spark, sf0001, entities=sorted(entities))
    assert set(m.columns) == {"period"} | entities
    periods = [r.period for r in m.select("period").collect()]
    assert periods == sorted(periods) and len(periods) == len(set(periods))


def test_trend_stationarity_report_one_row_per_measure(spark, sf0001):
    rows = series.trend_stationarity_report(spark, sf0001).collect()
    assert sorted(r.measure for r in rows) == sorted(V.MEASURES)
    for r in rows:
        if r.adf_stat is not None:
            assert 0 <= r.adf_pvalue <= 1 and r.adf_nobs == r.n - r.adf_used_lag - 1
        assert r.lb_stat_6 is None or r.lb_stat_12 >= r.lb_stat_6 - 1e-9
