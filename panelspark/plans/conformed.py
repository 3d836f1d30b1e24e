"""Jobs over the conformed panel: build it, rank causes, and find excess deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark import vocabulary as V
from panelspark.operators import conformed as C
from panelspark.plans.sql_parts import decimal_sql, name_form_sql, period_sql, quoted, unpivot_sql
from panelspark.session import materialize
from panelspark.sources.tables import read_annual_causes, read_area_groups, read_daily_reports, read_entity_list


def _names(spark: SparkSession, root: str) -> DataFrame:
    """The entity that each spelling in either source means, stored because several steps join it."""
    spellings = read_daily_reports(spark, root).select(V.ENTITY).union(read_annual_causes(spark, root).select(V.ENTITY))
    return materialize(C.entity_names(spellings, read_entity_list(spark, root)))


def conformed_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity and year from both sources, spellings unified, every death counted once."""
    return C.conform(read_annual_causes(spark, root), read_daily_reports(spark, root), _names(spark, root))


def regional_death_rates(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per 100,000 inhabitants by cause for every region and the world, built from areas."""
    daily, names = read_daily_reports(spark, root), _names(spark, root)
    panel = C.conform(read_annual_causes(spark, root), daily, names)
    return C.regional_rates(panel, daily, names, read_area_groups(spark, root))


def cause_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The causes of every entity and year by rank, with their share and change of rank."""
    return C.cause_ranking(conformed_panel(spark, root))


def excess_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths of 2020 to 2022 against what the trend of 2015 to 2019 predicts."""
    return C.excess_deaths(conformed_panel(spark, root))


# ---------------------------------------------------------------- reference SQL

_PANEL = (
    "WITH spelt AS (SELECT location AS name, 1 AS unlisted FROM daily_reports UNION "
    "SELECT location, 1 FROM annual_causes UNION SELECT Entity, 0 FROM entity_list), "
    f"formed AS (SELECT *, {name_form_sql('name')} AS form FROM spelt WHERE name IS NOT NULL), "
    "called AS (SELECT form, coalesce(min(name) FILTER (WHERE unlisted = 0), min(name)) AS entity FROM formed GROUP BY 1), "
    "names AS (SELECT DISTINCT name, entity FROM formed JOIN called USING (form)), "
    "days AS (SELECT entity, date_, CASE WHEN NOT isnan(new_deaths) THEN new_deaths END AS deaths, last_updated "
    "FROM daily_reports JOIN names ON location = name WHERE date_ IS NOT NULL), "
    "covid AS (SELECT entity, CAST(year(date_) AS INTEGER) AS year, sum(deaths) AS covid_death FROM "
    "(SELECT *, row_number() OVER (PARTITION BY entity, date_ ORDER BY last_updated DESC NULLS LAST, "
    "deaths DESC NULLS LAST) AS rn FROM days) WHERE rn = 1 GROUP BY 1, 2), "
    f"causes AS (SELECT entity, {period_sql('year')} AS year, "
    + ", ".join(f"max({decimal_sql(quoted(c))}) AS {quoted(c)}" for c in V.CAUSES)
    + " FROM annual_causes JOIN names ON location = name GROUP BY 1, 2), "
    "conformed AS (SELECT * FROM (SELECT * FROM causes WHERE year IS NOT NULL) FULL JOIN covid USING (entity, year)) "
)
CONFORMED_PANEL_SQL = _PANEL + "SELECT * FROM conformed"
CAUSE_RANKING_SQL = (
    _PANEL + f", long AS ({unpivot_sql('conformed', 'entity, year')}), "
    "ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY entity, year ORDER BY value DESC) AS INTEGER) AS rank, "
    "sum(value) OVER (PARTITION BY entity, year) AS total FROM long WHERE value IS NOT NULL) "
    "SELECT r.entity, r.year, r.measure, r.value, r.rank, CASE WHEN r.total > 0 THEN r.value / r.total END AS share, "
    "p.rank AS previous_rank, p.rank - r.rank AS rank_change FROM ranked r "
    "LEFT JOIN ranked p ON p.entity = r.entity AND p.measure = r.measure AND p.year = r.year - 1"
)
EXCESS_DEATHS_SQL = (
    _PANEL + f", long AS ({unpivot_sql('conformed', 'entity, year')}), "
    "trend AS (SELECT entity, measure, regr_slope(value, year - 2015) AS slope, regr_intercept(value, year - 2015) AS level "
    "FROM long WHERE year BETWEEN 2015 AND 2019 AND value IS NOT NULL AND measure <> 'covid_death' "
    "GROUP BY 1, 2 HAVING count(*) >= 3), "
    "sums AS (SELECT entity, year, CAST(count(*) AS INTEGER) AS causes, sum(level + slope * (year - 2015)) AS expected, "
    "sum(value) AS seen FROM long JOIN trend USING (entity, measure) "
    "WHERE year BETWEEN 2020 AND 2022 AND value IS NOT NULL GROUP BY 1, 2), "
    "both_sides AS (SELECT s.*, c.covid_death, seen + coalesce(c.covid_death, 0) AS observed "
    "FROM sums s JOIN conformed c USING (entity, year)) "
    "SELECT entity, year, causes, expected, covid_death, observed, observed - expected AS excess, "
    "CASE WHEN expected > 0 THEN 100 * (observed - expected) / expected END AS excess_percent FROM both_sides"
)
REGIONAL_DEATH_RATES_SQL = (
    _PANEL + f", long AS ({unpivot_sql('conformed', 'entity, year')}), "
    "reports AS (SELECT entity, d.* FROM daily_reports d JOIN names ON location = name), "
    "regions AS (SELECT entity, first(continent ORDER BY last_updated DESC, continent) AS region FROM reports "
    "WHERE continent IS NOT NULL GROUP BY 1), "
    f"areas AS (SELECT * FROM regions WHERE {name_form_sql('entity')} NOT IN (SELECT {name_form_sql('Entity')} FROM area_groups)), "
    "people AS (SELECT entity, year(date_) AS year, max(population) AS population FROM reports "
    "WHERE population > 0 AND date_ IS NOT NULL GROUP BY 1, 2), "
    "cells AS (SELECT region, l.year, measure, value, population FROM long l JOIN areas USING (entity) "
    "JOIN people p ON p.entity = l.entity AND p.year = l.year WHERE value IS NOT NULL), "
    "twice AS (SELECT * FROM cells UNION ALL SELECT 'World', year, measure, value, population FROM cells) "
    "SELECT region, year, measure, count(*) AS areas, sum(value) AS deaths, CAST(sum(population) AS BIGINT) AS population, "
    "100000 * sum(value) / sum(population) AS rate FROM twice GROUP BY 1, 2, 3"
)
