"""Jobs over entity-cause series: spines, fitness checks, autocorrelation and unit-root tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.operators import panel as P
from panelspark.operators import series as S
from panelspark.operators import stationarity as ST
from panelspark.operators.daily import current_revisions
from panelspark.plans.panel import merged_panel
from panelspark.plans.sql_parts import ANNUAL_CAST_SQL, quoted
from panelspark.session import materialize
from panelspark.sources.tables import read_annual_causes, read_daily_reports

KEYS = [V.ENTITY, "measure"]


def training_series(spark: SparkSession, root: str) -> DataFrame:
    """Every entity-cause series of the training years 1990 to 2017 as a value array."""
    return S.yearly_arrays(read_annual_causes(spark, root), V.FIRST_YEAR, V.LAST_TRAIN_YEAR)


def period_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every entity-cause series at every year 1990 to 2022, gaps filled with 0."""
    return S.period_spine(read_annual_causes(spark, root))


def series_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each training series is fit for modelling, and why not."""
    return S.series_status(read_annual_causes(spark, root))


def acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation with its 95% band per training series and lag."""
    return ST.acf(training_series(spark, root), KEYS)


def ljung_box(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box test at lags 6 and 12 per training series."""
    return ST.portmanteau(training_series(spark, root), KEYS, (6, 12), "ljung_box").drop("acf")


def box_pierce(spark: SparkSession, root: str) -> DataFrame:
    """Box-Pierce test at lags 6 and 12 per training series."""
    return ST.portmanteau(training_series(spark, root), KEYS, (6, 12), "box_pierce").drop("acf")


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test, lag by AIC, per training series."""
    return ST.adf_test(training_series(spark, root), KEYS)


def daily_rhythm(spark: SparkSession, root: str, lags: Sequence[int] = (1, 7, 28, 365), unit_root_lag: int = 7) -> DataFrame:
    """Weekly and yearly rhythm and a unit root in the daily deaths of every location.

    One row per location and lag: autocorrelation, Ljung-Box test up to the lag, and the unit-root
    test of the location.  Series not fit for the tests have a status that says why, and nulls.
    """
    current = current_revisions(read_daily_reports(spark, root))
    series = materialize(S.daily_arrays(current.select("location", "date_", "new_deaths"), 2 * max(lags)))
    fit = series.where("status = 'ok'")
    tests = ST.portmanteau(fit, [V.ENTITY], lags)
    roots = ST.adf_test(fit, [V.ENTITY], unit_root_lag).select(
        V.ENTITY, F.col("stat").alias("adf_stat"), F.col("pvalue").alias("adf_pvalue"))
    return (series.select(V.ENTITY, F.explode(F.lit(list(lags))).alias("lag"), "n", "status")
            .join(tests, [V.ENTITY, "lag"], "left").join(roots, V.ENTITY, "left")
            .select(V.ENTITY, "lag", "n", "status", "acf", "stat",
                    F.when(F.col("pvalue") < 1e-12, 0.0).otherwise(F.col("pvalue")).alias("pvalue"),
                    "adf_stat", "adf_pvalue"))


def measure_trend_series(spark: SparkSession, root: str, last_train: int = V.LAST_TRAIN_YEAR) -> DataFrame:
    """(measure, first_year, last_year, y): each measure's yearly totals of the training years."""
    trends = P.measure_trends(merged_panel(spark, root)).where(F.col(V.PERIOD) <= last_train)
    ordered = F.array_sort(F.collect_list(F.struct(V.PERIOD, "value")))
    return (trends.groupBy("measure").agg(ordered.alias("_s"))
            .select("measure", F.col("_s")[0][V.PERIOD].alias("first_year"),
                    F.element_at("_s", -1)[V.PERIOD].alias("last_year"),
                    F.transform("_s", lambda e: e["value"]).alias("y")))


def trend_stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measure total series (training years): ADF, Ljung-Box and Box-Pierce at 6 and 12, ACF.

    One row per measure; a constant series has null test columns.
    """
    series = materialize(measure_trend_series(spark, root))
    keys = ["measure"]
    adf = ST.adf_test(series, keys)
    lb = ST.portmanteau(series, keys, (6, 12), "ljung_box")
    bp = ST.portmanteau(series, keys, (6, 12), "box_pierce")

    def wide(tests: DataFrame, prefix: str) -> DataFrame:
        return (tests.groupBy("measure").pivot("lag", [6, 12])
                .agg(F.first("stat").alias("stat"), F.first("pvalue").alias("pvalue"))
                .select("measure", *[F.col(f"{h}_{c}").alias(f"{prefix}_{c}_{h}")
                                     for h in (6, 12) for c in ("stat", "pvalue")]))

    acfs = (ST.acf(series, keys).groupBy("measure")
            .agg(F.array_sort(F.collect_list(F.struct("lag", "acf", "band"))).alias("acf")))
    return (series.select("measure", "first_year", "last_year", F.size("y").alias("n"))
            .join(adf.select("measure", *[F.col(c).alias(f"adf_{c}") for c in
                                          ("stat", "pvalue", "used_lag", "nobs", "crit_1", "crit_5", "crit_10")]),
                  "measure", "left")
            .join(wide(lb, "lb"), "measure", "left")
            .join(wide(bp, "bp"), "measure", "left")
            .join(acfs, "measure", "left"))


# ---------------------------------------------------------------- reference SQL

_LONG = " UNION ALL ".join(
    f"SELECT location, year, '{c}' AS measure, {quoted(c)} AS value FROM a WHERE location IS NOT NULL"
    for c in V.CAUSES)
_MEASURES = "SELECT unnest([" + ", ".join(f"'{c}'" for c in V.CAUSES) + "]) AS measure"


def _series_sql(first: int, last: int) -> str:
    return (
        f"WITH a AS ({ANNUAL_CAST_SQL}), long AS ({_LONG}), "
        "locs AS (SELECT DISTINCT location FROM a WHERE location IS NOT NULL), "
        f"m AS ({_MEASURES}), yrs AS (SELECT CAST(range AS INTEGER) AS year FROM range({first}, {last + 1})), "
        f"sums AS (SELECT location, measure, year, SUM(value) AS v FROM long WHERE year BETWEEN {first} AND {last} "
        "GROUP BY ALL), "
        "ser AS (SELECT l.location, m.measure, y.year, COALESCE(s.v, 0) AS v, s.v IS NULL AS filled "
        "FROM locs l CROSS JOIN m CROSS JOIN yrs y LEFT JOIN sums s ON s.location = l.location "
        "AND s.measure = m.measure AND s.year = y.year) "
    )


PERIOD_SPINE_SQL = (_series_sql(V.FIRST_YEAR, V.LAST_YEAR)
                    + "SELECT location, measure, year AS period, v AS value, filled FROM ser")
_TRAIN = _series_sql(V.FIRST_YEAR, V.LAST_TRAIN_YEAR)
_CENTRED = (
    ", st AS (SELECT location, measure, avg(v) AS mu, count(*) AS n, min(v) AS lo, max(v) AS hi FROM ser GROUP BY ALL), "
    "c AS (SELECT ser.location, ser.measure, ser.year, v - mu AS c, n FROM ser JOIN st ON "
    "st.location = ser.location AND st.measure = ser.measure WHERE lo <> hi), "
    "den AS (SELECT location, measure, SUM(c * c) AS den FROM c GROUP BY ALL), "
    "lags AS (SELECT CAST(range AS INTEGER) AS k FROM range(0, 16)), "
    "r AS (SELECT x.location, x.measure, lags.k, SUM(x.c * y.c) / ANY_VALUE(den.den) AS acf, ANY_VALUE(x.n) AS n "
    "FROM c x JOIN lags ON TRUE JOIN c y ON y.location = x.location AND y.measure = x.measure "
    "AND y.year = x.year - lags.k JOIN den ON den.location = x.location AND den.measure = x.measure "
    "GROUP BY x.location, x.measure, lags.k) "
)
ACF_SQL = (
    _TRAIN + _CENTRED
    + "SELECT location, measure, k AS lag, acf, CASE WHEN k > 0 THEN 1.959964 * sqrt((1 + 2 * COALESCE(SUM("
    "CASE WHEN k >= 1 THEN acf * acf ELSE 0 END) OVER (PARTITION BY location, measure ORDER BY k "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band FROM r"
)


def _portmanteau_sql(weighted: bool) -> str:
    term = "acf * acf / (n - k)" if weighted else "acf * acf"
    factor = "n * (n + 2)" if weighted else "n"
    tail = {h: " + ".join(f"pow(stat / 2, {j}) / {__import__('math').factorial(j)}" for j in range(h // 2))
            for h in (6, 12)}
    return (
        _TRAIN + _CENTRED
        + ", h AS (SELECT unnest([6, 12]) AS lag), "
        f"q AS (SELECT location, measure, h.lag, ANY_VALUE({factor}) * SUM({term}) AS stat FROM r JOIN h "
        "ON r.k BETWEEN 1 AND h.lag GROUP BY location, measure, h.lag) "
        f"SELECT location, measure, lag, stat, exp(-stat / 2) * (CASE WHEN lag = 6 THEN {tail[6]} "
        f"ELSE {tail[12]} END) AS pvalue FROM q"
    )


LJUNG_BOX_SQL = _portmanteau_sql(True)
BOX_PIERCE_SQL = _portmanteau_sql(False)
SERIES_STATUS_SQL = (
    f"WITH a AS ({ANNUAL_CAST_SQL}), long AS ({_LONG}), "
    "y AS (SELECT location, measure, year, COUNT(*) AS rows, COUNT(value) AS vals, MIN(value) AS lo, "
    "MAX(value) AS hi FROM long WHERE year BETWEEN 1990 AND 2017 GROUP BY ALL), "
    "s AS (SELECT location, measure, SUM(vals) AS n, MAX(rows) AS max_rows, "
    "MIN(year) FILTER (WHERE vals > 0) AS f, MAX(year) FILTER (WHERE vals > 0) AS l, "
    "COUNT(*) FILTER (WHERE vals > 0) AS vy, MIN(lo) AS lo, MAX(hi) AS hi FROM y GROUP BY ALL) "
    "SELECT location, measure, n, CASE WHEN max_rows >= 2 THEN 'repeated_period' "
    "WHEN vy < l - f + 1 THEN 'gapped' WHEN n < 12 THEN 'short' WHEN lo = hi THEN 'constant' "
    "ELSE 'ok' END AS status FROM s"
)
