"""Panel jobs against their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from panelspark.plans import panel as J
from tests.oracle import assert_same_rows

CASES = [
    (J.harmonise_panel, J.HARMONISE_PANEL_SQL, False),
    (J.merged_panel_csv_export, J.MERGED_PANEL_CSV_EXPORT_SQL, False),
    (J.distinct_entities, J.DISTINCT_ENTITIES_SQL, False),
    (J.distinct_periods, J.DISTINCT_PERIODS_SQL, True),
    (J.lookup, J.LOOKUP_SQL, False),
    (J.has_rows, J.HAS_ROWS_SQL, False),
    (J.entity_series, J.ENTITY_SERIES_SQL, False),
    (J.entity_year_profile, J.ENTITY_YEAR_PROFILE_SQL, False),
    (J.period_totals, J.PERIOD_TOTALS_SQL, False),
    (J.totals_by_period, J.TOTALS_BY_PERIOD_SQL, False),
    (J.entity_period_totals, J.ENTITY_PERIOD_TOTALS_SQL, False),
    (J.area_only_totals_by_period, J.AREA_ONLY_TOTALS_BY_PERIOD_SQL, False),
    (J.row_total, J.ROW_TOTAL_SQL, False),
    (J.measure_trends, J.MEASURE_TRENDS_SQL, False),
    (J.split_by_period, J.SPLIT_BY_PERIOD_SQL, False),
    (J.panel_long_format, J.PANEL_LONG_FORMAT_SQL, False),
    (J.entity_period_duplicates, J.ENTITY_PERIOD_DUPLICATES_SQL, False),
    (J.all_entity_year_profiles, J.ALL_ENTITY_YEAR_PROFILES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


def test_entity_series_is_ordered_by_period(spark, sf001):
    years = [r.year for r in J.entity_series(spark, sf001).collect()]
    keyed = [(-1 if y is None else y) for y in years]
    assert keyed == sorted(keyed)
