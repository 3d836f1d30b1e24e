"""Properties on generated rows: totals preserved, bags added, order and partitioning irrelevant."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark import vocabulary as V
from panelspark.operators import daily as D
from panelspark.operators import panel as P

# Made-up locations and values for the generated feed rows.
LOCATIONS = ["Alpha", "Alpha ", "BETA", None]
deaths = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 50).map(float))
dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2024, 12, 31)))
row = st.tuples(st.sampled_from(LOCATIONS), dates, deaths,
                st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2025, 6, 1)))
SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _feed(spark, rows, partitions):
    data = [(None, None, loc, d, None, x, None, None, t) for loc, d, x, t in rows]
    return spark.createDataFrame(data, V.DAILY_SCHEMA).repartition(partitions)


def _key(r):
    return tuple((0, "") if v is None else (1, str(v)) for v in r)


@settings(**SETTINGS)
@given(st.lists(row, max_size=40), st.integers(1, 5))
def test_rollup_preserves_totals_and_ignores_partitioning(spark, rows, partitions):
    one = sorted(D.year_rollup(_feed(spark, rows, 1)).collect(), key=_key)
    many = sorted(D.year_rollup(_feed(spark, list(reversed(rows)), partitions)).collect(), key=_key)
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
    values = [x for _, _, x, _ in rows if x is not None and not math.isnan(x)]
    total = sum(r.covid_death for r in one if r.covid_death is not None)
    assert total == sum(values)
    groups = {(d.year if d else None, loc) for loc, d, _, _ in rows}
    assert len(one) == len(groups)


@settings(**SETTINGS)
@given(st.lists(row, max_size=40), st.integers(1, 5))
def test_current_revisions_one_row_per_dated_key(spark, rows, partitions):
    got = D.current_revisions(_feed(spark, rows, partitions)).collect()
    keys = {(loc, d) for loc, d, _, _ in rows if d is not None}
    assert len(got) == len(keys) == len({(r.location, r.date_) for r in got})
    for r in got:
        latest = max(t for loc, d, _, t in rows if (loc, d) == (r.location, r.date_))
        assert r.last_updated.replace(tzinfo=None) == latest or r.last_updated == latest


@settings(**SETTINGS)
@given(st.lists(row, max_size=30), st.lists(row, max_size=30))
def test_union_adds_row_counts(spark, a, b):
    left, right = _feed(spark, a, 2), _feed(spark, b, 3)
    assert P.union_by_name(left, right).count() == len(a) + len(b)
