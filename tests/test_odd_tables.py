"""Every SQL-backed job on the odd tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import DATA_ROOT
from tests.oracle import assert_same_rows
from tests.test_conformed_and_files import CASES as CONFORMED
from tests.test_daily_jobs import CASES as DAILY
from tests.test_geo_jobs import CASES as GEO
from tests.test_panel_jobs import CASES as PANEL
from tests.test_series_jobs import CASES as SERIES

ODD = os.path.join(DATA_ROOT, "odd")
ALL = [(c[0], c[1]) for c in PANEL + CONFORMED + DAILY + GEO + SERIES]


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables beside the test data")
@pytest.mark.parametrize("job,sql", ALL, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in ALL])
def test_job_matches_sql_on_odd_tables(spark, job, sql):
    assert_same_rows(job(spark, ODD), sql, ODD)
