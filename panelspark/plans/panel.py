"""Jobs over the merged panel: build, store, export, explore and total it.

The merged panel is the annual cause panel (text cells typed) stacked over the
daily feed rolled up to years.  The jobs build it lazily from the source
tables each time, so Catalyst prunes the 33 cause columns a job does not use
and pushes period filters into the daily scan as date ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.functions.parsing import parse_period
from panelspark.operators import panel as P
from panelspark.plans.sql_parts import (
    ANNUAL_CAST_SQL, MEASURE_LIST, PANEL_CTE, period_sql, sums, unpivot_sql,
)
from panelspark.session import run_dir
from panelspark.sources.csv import csv_scan_inferred, csv_sink
from panelspark.sources.tables import read_annual_causes, read_area_groups, read_daily_reports

# Default entity and period of the single-entity views: the world aggregate,
# in a year both sources cover.
DEFAULT_ENTITY = "Global Total"
DEFAULT_PERIOD = 2020


def _daily_in_year(daily: DataFrame, period: int) -> DataFrame:
    """Daily rows of one calendar year, as a date range the Parquet scan can prune."""
    return daily.where(F.col("date_").between(F.make_date(F.lit(period), F.lit(1), F.lit(1)),
                                              F.make_date(F.lit(period), F.lit(12), F.lit(31))))


def merged_panel(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    """The merged panel of a data folder, as a lazy plan."""
    return P.harmonise(read_annual_causes(spark, root), read_daily_reports(spark, root), with_source)


def merged_panel_for(spark: SparkSession, root: str, entity: str | None = None,
                     period: int | None = None) -> DataFrame:
    """The merged panel restricted to one entity and/or period, filtered at the scans."""
    annual, daily = read_annual_causes(spark, root), read_daily_reports(spark, root)
    if entity is not None:
        annual = annual.where(F.col(V.ENTITY) == F.lit(entity))
        daily = daily.where(F.col(V.ENTITY) == F.lit(entity))
    if period is not None:
        annual = annual.where(parse_period(V.PERIOD) == F.lit(int(period)))
        daily = _daily_in_year(daily, period)
    return P.harmonise(annual, daily)


# ---------------------------------------------------------------- build and store

def harmonise_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the merged panel and write it as a new Parquet table partitioned by year.

    Both inputs are read with declared schemas; year and causes are cast
    before stacking.  The write replaces the whole table, so a rerun after a
    stop gives the same table.  Returns the stored table.
    """
    out = out or f"{run_dir(spark, 'harmonise_panel')}/merged_panel"
    panel = merged_panel(spark, root)
    # Cluster rows by year before the partitioned write: each year's folder then
    # gets files from one task instead of a small file from every task.
    panel.hint("rebalance", V.PERIOD).write.partitionBy(V.PERIOD).parquet(out)
    return read_merged_panel(spark, out)


def read_merged_panel(spark: SparkSession, path: str) -> DataFrame:
    """A stored merged panel, columns in panel order (year is a partition column)."""
    stored = spark.read.schema(V.PANEL_SCHEMA).option("basePath", path).parquet(path)
    return stored.select(*[P.q(f.name) for f in V.PANEL_SCHEMA.fields])


def merged_panel_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the merged panel as `;`-separated CSV parts with a header, read back typed."""
    out = out or f"{run_dir(spark, 'merged_panel_csv_export')}/merged_panel_csv"
    csv_sink(merged_panel(spark, root), out, sep=";")
    return csv_scan_inferred(spark, out, sep=";", schema=V.PANEL_SCHEMA)


# ---------------------------------------------------------------- pickers and lookups

def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every entity name of the merged panel, for the entity picker."""
    return P.distinct_entities(merged_panel(spark, root))


def distinct_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period of the merged panel, ascending with null first, for the period picker."""
    return P.distinct_periods(merged_panel(spark, root))


def lookup(spark: SparkSession, root: str, entity: str = DEFAULT_ENTITY,
           period: int = DEFAULT_PERIOD) -> DataFrame:
    """The merged-panel rows of one entity and period, as stored."""
    return P.lookup(merged_panel_for(spark, root, entity, period), period, entity)


def has_rows(spark: SparkSession, root: str, entity: str = DEFAULT_ENTITY,
             period: int = DEFAULT_PERIOD) -> DataFrame:
    """Whether any source row exists for one entity and period, reading at most one row per source."""
    annual = (read_annual_causes(spark, root)
              .where((F.col(V.ENTITY) == F.lit(entity)) & (parse_period(V.PERIOD) == F.lit(int(period))))
              .select(F.lit(1).alias("hit")).limit(1))
    daily = (_daily_in_year(read_daily_reports(spark, root), period)
             .where(F.col(V.ENTITY) == F.lit(entity))
             .select(F.lit(1).alias("hit")).limit(1))
    return P.has_rows(annual.unionByName(daily))


def entity_series(spark: SparkSession, root: str, entity: str = DEFAULT_ENTITY) -> DataFrame:
    """One entity's merged-panel rows over time, ordered by period."""
    return P.entity_series(merged_panel_for(spark, root, entity=entity), entity)


def entity_year_profile(spark: SparkSession, root: str, entity: str = DEFAULT_ENTITY,
                        period: int = DEFAULT_PERIOD) -> DataFrame:
    """One entity-period as measure-value pairs, rows of both sources merged."""
    return P.measure_profile(merged_panel_for(spark, root, entity, period), entity, period)


# ---------------------------------------------------------------- totals and reshapes

def period_totals(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Totals of every measure for one period."""
    return P.period_totals(merged_panel_for(spark, root, period=period), period)


def totals_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every measure for every period, missing as 0."""
    return P.totals_by_period(merged_panel(spark, root))


def entity_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sums of every measure per entity and period."""
    return P.entity_period_totals(merged_panel(spark, root))


def area_only_totals_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Totals per period over areas only: aggregates and uncoded annual rows left out.

    Aggregates (world, regions, income groups) restate their areas' deaths,
    so totals that include them count deaths twice.
    """
    groups = read_area_groups(spark, root)
    annual = P.annual_part(read_annual_causes(spark, root).where(F.col(V.CODE).isNotNull()))
    daily = P.daily_part(read_daily_reports(spark, root))
    areas = P.exclude_entities(annual.unionByName(daily), groups)
    return P.totals_by_period(areas)


def row_total(spark: SparkSession, root: str, measures: Sequence[str] = ("meningitis", "hiv_aids")) -> DataFrame:
    """Chosen causes added within each annual row: location, year, total."""
    return P.row_total(P.cast_annual(read_annual_causes(spark, root), measures), list(measures))


def measure_trends(spark: SparkSession, root: str) -> DataFrame:
    """One yearly total series per measure."""
    return P.measure_trends(merged_panel(spark, root))


def split_by_period(spark: SparkSession, root: str, last_train: int = V.LAST_TRAIN_YEAR) -> DataFrame:
    """The yearly measure totals labelled `train` through `last_train` and `test` after."""
    return P.split_by_period(P.measure_trends(merged_panel(spark, root)), last_train)


def panel_long_format(spark: SparkSession, root: str) -> DataFrame:
    """The merged panel unpivoted: one row per panel row and measure."""
    return P.panel_long_format(merged_panel(spark, root))


def entity_period_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Entity-periods with several panel rows and the sources they came from."""
    return P.entity_period_duplicates(merged_panel(spark, root, with_source=True))


def all_entity_year_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The measure profile of every entity and period."""
    return P.all_entity_period_profiles(merged_panel(spark, root))


# ---------------------------------------------------------------- reference SQL

HARMONISE_PANEL_SQL = PANEL_CTE + "SELECT * FROM panel"
MERGED_PANEL_CSV_EXPORT_SQL = HARMONISE_PANEL_SQL
DISTINCT_ENTITIES_SQL = PANEL_CTE + "SELECT DISTINCT location FROM panel"
DISTINCT_PERIODS_SQL = PANEL_CTE + "SELECT DISTINCT year FROM panel ORDER BY year NULLS FIRST"


def _entity_literal(entity: str) -> str:
    return "'" + entity.replace("'", "''") + "'"


LOOKUP_SQL = (PANEL_CTE + f"SELECT * FROM panel WHERE location = {_entity_literal(DEFAULT_ENTITY)} "
              f"AND year = {DEFAULT_PERIOD}")
HAS_ROWS_SQL = (
    "SELECT (EXISTS (SELECT 1 FROM annual_causes WHERE location = "
    f"{_entity_literal(DEFAULT_ENTITY)} AND {period_sql('year')} = {DEFAULT_PERIOD}) OR EXISTS "
    f"(SELECT 1 FROM daily_reports WHERE location = {_entity_literal(DEFAULT_ENTITY)} "
    f"AND year(date_) = {DEFAULT_PERIOD})) AS found"
)
ENTITY_SERIES_SQL = (PANEL_CTE + f"SELECT year, {MEASURE_LIST} FROM panel WHERE location = "
                     f"{_entity_literal(DEFAULT_ENTITY)} ORDER BY year NULLS FIRST")
ENTITY_YEAR_PROFILE_SQL = (
    PANEL_CTE + f", g AS (SELECT {sums(False)} FROM panel WHERE location = "
    f"{_entity_literal(DEFAULT_ENTITY)} AND year = {DEFAULT_PERIOD} GROUP BY location, year) "
    + unpivot_sql("g", "1 AS one", "COALESCE(value, 0)").replace("SELECT 1 AS one, ", "SELECT ")
)
PERIOD_TOTALS_SQL = (PANEL_CTE + f"SELECT year, {sums(False)} FROM panel WHERE year = {DEFAULT_PERIOD} "
                     "GROUP BY year")
TOTALS_BY_PERIOD_SQL = (PANEL_CTE + f"SELECT year, {sums(True)} FROM panel WHERE year IS NOT NULL "
                        "GROUP BY year")
ENTITY_PERIOD_TOTALS_SQL = PANEL_CTE + f"SELECT location, year, {sums(False)} FROM panel GROUP BY location, year"
AREA_ONLY_TOTALS_BY_PERIOD_SQL = (
    PANEL_CTE + f"SELECT year, {sums(True)} FROM (SELECT * FROM annual WHERE code IS NOT NULL "
    "UNION ALL SELECT * FROM daily) p WHERE year IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM area_groups g WHERE g.Entity = p.location) GROUP BY year"
)
ROW_TOTAL_SQL = f"SELECT location, year, meningitis + hiv_aids AS total FROM ({ANNUAL_CAST_SQL})"
MEASURE_TRENDS_SQL = (PANEL_CTE + f", t AS (SELECT year, {sums(True)} FROM panel WHERE year IS NOT NULL "
                      "GROUP BY year) " + unpivot_sql("t", "year").replace("SELECT year, '", "SELECT '")
                      .replace("' AS measure, ", "' AS measure, year, "))
SPLIT_BY_PERIOD_SQL = (
    "SELECT measure, year, value, CASE WHEN year <= 2017 THEN 'train' ELSE 'test' END AS split FROM ("
    + MEASURE_TRENDS_SQL + ")"
)
PANEL_LONG_FORMAT_SQL = PANEL_CTE + unpivot_sql("panel", "location, code, year")
ENTITY_PERIOD_DUPLICATES_SQL = (
    f"WITH a AS ({ANNUAL_CAST_SQL}), p AS (SELECT location, year, 1 AS from_annual FROM a "
    "UNION ALL SELECT location, CAST(year(date_) AS INTEGER) AS year, 0 AS from_annual FROM daily_reports "
    "GROUP BY location, CAST(year(date_) AS INTEGER)) "
    "SELECT location, year, COUNT(*) AS rows, SUM(from_annual) AS annual_rows, "
    "COUNT(*) - SUM(from_annual) AS daily_rows FROM p GROUP BY location, year HAVING COUNT(*) >= 2"
)
ALL_ENTITY_YEAR_PROFILES_SQL = (
    PANEL_CTE + f", g AS (SELECT location, year, {sums(False)} FROM panel GROUP BY location, year) "
    + unpivot_sql("g", "location, year", "COALESCE(value, 0)")
)
