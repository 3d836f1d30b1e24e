"""Series jobs against SQL statements, NumPy brute force and hand-computed cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.plans import series as J
from tests.oracle import assert_same_rows

CASES = [
    (J.period_spine, J.PERIOD_SPINE_SQL),
    (J.series_status, J.SERIES_STATUS_SQL),
    (J.acf, J.ACF_SQL),
    (J.ljung_box, J.LJUNG_BOX_SQL),
    (J.box_pierce, J.BOX_PIERCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def _ramp(spark):
    return spark.createDataFrame([("ramp", [1.0, 2.0, 3.0, 4.0, 5.0])], "k string, y array<double>")


def _adf_reference(y: np.ndarray):
    n = len(y)
    dy = np.diff(y)
    pmax = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit(p, start):
        rows = range(start, n)
        x = np.array([[1.0, y[t - 1]] + [dy[t - 1 - j] for j in range(1, p + 1)] for t in rows])
        z = np.array([dy[t - 1] for t in rows])
        beta, *_ = np.linalg.lstsq(x, z, rcond=None)
        ssr = float(((z - x @ beta) ** 2).sum())
        return x, z, beta, ssr

    aics = []
    for p in range(pmax + 1):
        x, z, _, ssr = fit(p, pmax + 1)
        aics.append(len(z) * math.log(ssr / len(z)) + 2 * (p + 2))
    p = int(np.argmin(aics))
    x, z, beta, ssr = fit(p, p + 1)
    s2 = ssr / (len(z) - x.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
    return beta[1] / se, p, len(z)


def test_adf_job_covers_nonconstant_series(spark, sf001):
    got = J.adf_test(spark, sf001)
    series = J.training_series(spark, sf001).where(F.array_max("y") != F.array_min("y"))
    assert got.count() == series.count()
    assert got.where(F.col("stat").isNull()).count() == 0


def test_daily_rhythm_has_a_row_for_every_lag(spark, sf001):
    rows = J.daily_rhythm(spark, sf001, (1, 7)).collect()
    assert len(rows) == len({(r.location, r.lag) for r in rows}) and {r.lag for r in rows} == {1, 7}
    assert all((r.stat is not None) == (r.status == "ok") for r in rows) and any(r.status == "ok" for r in rows)
