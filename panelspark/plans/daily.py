"""Jobs over the daily feed and the annual text panel: checks, revisions, roll-ups, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import vocabulary as V
from panelspark.functions.parsing import clean_double
from panelspark.functions.parsing import parse_period as parse_period_of
from panelspark.functions.text import name_normal_form, title_case as title_case_of
from panelspark.operators import approx as A
from panelspark.operators import daily as D
from panelspark.operators import panel as P
from panelspark.operators import validation as Q
from panelspark.plans.sql_parts import decimal_sql, name_form_sql, period_sql, quoted, trimmed
from panelspark.session import open_files, run_dir
from panelspark.sources.tables import read_annual_causes, read_daily_reports, read_entity_list

QUARANTINE_SCHEMA = T.StructType(V.DAILY_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


# ---------------------------------------------------------------- checks

def daily_feed_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the daily feed into clean and quarantined rows in one pass.

    Writes `checked/outcome=clean` and `checked/outcome=quarantine` with a
    single scan of the feed, and `rule_counts` with failing rows per rule.
    Returns the quarantined rows with their reasons.
    """
    out = out or run_dir(spark, "daily_feed_validation")
    checked = D.validate_daily(read_daily_reports(spark, root))
    outcome = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    with open_files(spark, 2):
        checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{out}/checked")
    # Read by the partition column: a feed without failing rows has no quarantine folder.
    schema = T.StructType([*QUARANTINE_SCHEMA, T.StructField("outcome", T.StringType())])
    written = spark.read.schema(schema).parquet(f"{out}/checked")
    quarantine = written.where("outcome = 'quarantine'").drop("outcome")
    Q.rule_counts(quarantine).write.parquet(f"{out}/rule_counts")
    return quarantine


def annual_panel_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the annual text panel into a typed clean table and a quarantine table.

    Writes `clean` (passing rows, cast), `quarantine` (location, code and year
    as stored, with reasons) and `rule_counts`.  Returns the quarantined rows.
    """
    out = out or run_dir(spark, "annual_panel_validation")
    checked = Q.validate_annual(read_annual_causes(spark, root))
    failing = F.size("reasons") > 0
    P.cast_annual(checked.where(~failing)).write.parquet(f"{out}/clean")
    (checked.where(failing).select(V.ENTITY, V.CODE, V.PERIOD, "reasons")
     .write.parquet(f"{out}/quarantine"))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    Q.rule_counts(quarantine).write.parquet(f"{out}/rule_counts")
    return quarantine


def parse_period(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct year text of the annual panel with the period it reads as."""
    texts = read_annual_causes(spark, root).select(F.col(V.PERIOD).alias("year_text")).distinct()
    return texts.select("year_text", parse_period_of("year_text").alias("period"))



def title_case(spark: SparkSession, root: str) -> DataFrame:
    """Every listed entity name with its title-case form."""
    return read_entity_list(spark, root).select("Entity", title_case_of("Entity").alias("title"))


# ---------------------------------------------------------------- revisions and roll-ups

def latest_daily_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The current published row of every (location, day)."""
    return D.current_revisions(read_daily_reports(spark, root))


def daily_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Location-days re-published with other numbers: how the deaths changed and how late."""
    return D.revision_history(read_daily_reports(spark, root))


def daily_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly death series per location from the current rows, 2020 to 2024."""
    return D.monthly_series(D.current_revisions(read_daily_reports(spark, root)))


def rolling_death_rates(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day average of deaths and its rate per million for every location and day, without gaps."""
    return D.rolling_rates(read_daily_reports(spark, root))


def death_waves(spark: SparkSession, root: str) -> DataFrame:
    """Waves of deaths in every location: when each began, peaked and ended, and how many people died."""
    return D.death_waves(D.rolling_rates(read_daily_reports(spark, root)))


def daily_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Yearly death totals per location over every published row."""
    return D.year_rollup(read_daily_reports(spark, root))


def location_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct days and repeated days per location and year."""
    return D.year_coverage(read_daily_reports(spark, root))


def location_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Feed names that match a listed entity only after normalising case, spaces and Unicode form.

    The feed is reduced to distinct names with row counts first (partial
    aggregation), so the normal form runs once per name, not once per row.
    """
    names = (read_daily_reports(spark, root).groupBy("location")
             .agg(F.count(F.lit(1)).alias("rows")))
    entities = read_entity_list(spark, root)
    unlisted = names.join(entities, names["location"] == entities["Entity"], "left_anti")
    by_form = (entities.select(name_normal_form("Entity").alias("form"), "Entity")
               .groupBy("form").agg(F.min("Entity").alias("entity")))
    return (unlisted.select("location", "rows", name_normal_form("location").alias("form"))
            .join(by_form, "form")
            .select("location", "entity", F.col("rows").cast("long").alias("rows")))


# ---------------------------------------------------------------- sketches

def _dated(spark: SparkSession, root: str) -> DataFrame:
    daily = read_daily_reports(spark, root).where(F.col("date_").isNotNull())
    return daily.withColumn("Year", F.year("date_").cast("int"))


def approx_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting locations per year (HyperLogLog++, 1% rsd)."""
    return A.approx_distinct_per_group(_dated(spark, root), ["Year"], "location", "locations")


def approx_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of daily deaths per year."""
    dated = _dated(spark, root).withColumn("d", clean_double("new_deaths")).where(F.col("d").isNotNull())
    return A.approx_quantiles_per_group(dated, ["Year"], "d", {"q50": 0.5, "q90": 0.9, "q99": 0.99})


def approx_heavy_locations(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least 1% of all feed rows, with their share."""
    return A.heavy_hitters(read_daily_reports(spark, root), "location", min_share)


def approx_cause_medians(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median of each cause across annual rows, per year."""
    cast = P.cast_annual(read_annual_causes(spark, root)).where(F.col(V.PERIOD).isNotNull())
    long = (P.unpivot_measures(cast, [V.PERIOD], V.CAUSES)
            .where(F.col("value").isNotNull()))
    return (A.approx_quantiles_per_group(long, ["measure", V.PERIOD], "value", {"median": 0.5})
            .select("measure", V.PERIOD, "median"))


# ---------------------------------------------------------------- reference SQL

_DAILY_COLS = ", ".join(f.name for f in V.DAILY_SCHEMA.fields)
_REASONS = ("list_filter([CASE WHEN date_ IS NULL THEN 'null_date' END, "
            "CASE WHEN regexp_matches(location, '^\\s|\\s$') THEN 'untrimmed_location' END, "
            "CASE WHEN isnan(new_deaths) THEN 'nan_deaths' END], lambda x: x IS NOT NULL)")
DAILY_FEED_VALIDATION_SQL = (f"SELECT * FROM (SELECT {_DAILY_COLS}, {_REASONS} AS reasons "
                             "FROM daily_reports) WHERE len(reasons) > 0")
_HAS = "(new_deaths IS NOT NULL AND NOT isnan(new_deaths))"
LATEST_DAILY_REVISIONS_SQL = (
    f"SELECT {_DAILY_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY location, date_ ORDER BY "
    f"last_updated DESC, {_HAS} DESC, CASE WHEN {_HAS} THEN new_deaths END DESC NULLS LAST, "
    "iso_code DESC NULLS LAST, continent DESC NULLS LAST, new_cases DESC NULLS LAST, "
    "total_deaths DESC NULLS LAST, population DESC NULLS LAST) AS rn "
    "FROM daily_reports WHERE date_ IS NOT NULL) WHERE rn = 1"
)
DAILY_MONTHLY_SERIES_SQL = (
    f"WITH cur AS ({LATEST_DAILY_REVISIONS_SQL}), "
    "s AS (SELECT location, CAST(year(date_) * 12 + month(date_) - 1 AS INTEGER) AS period, "
    "SUM(COALESCE(CASE WHEN isnan(new_deaths) THEN NULL ELSE new_deaths END, 0)) AS deaths "
    "FROM cur GROUP BY 1, 2), "
    "spine AS (SELECT l.location, CAST(p.period AS INTEGER) AS period FROM (SELECT DISTINCT location FROM cur) l, "
    "generate_series(24240, 24299) p(period)) "
    "SELECT spine.location, spine.period, COALESCE(s.deaths, 0) AS deaths FROM spine "
    "LEFT JOIN s ON s.location = spine.location AND s.period = spine.period"
)
DAILY_REVISION_HISTORY_SQL = (
    "WITH t AS (SELECT location, date_, last_updated, "
    f"max(CASE WHEN {_HAS} THEN new_deaths END) AS hi, bool_or({_HAS}) AS has_hi, "
    f"CASE WHEN bool_and({_HAS}) THEN min(CASE WHEN {_HAS} THEN new_deaths END) END AS lo "
    "FROM daily_reports WHERE date_ IS NOT NULL GROUP BY 1, 2, 3), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY location, date_ ORDER BY last_updated) AS rf, "
    "row_number() OVER (PARTITION BY location, date_ ORDER BY last_updated DESC) AS rc, "
    "COUNT(*) OVER (PARTITION BY location, date_) AS n FROM t) "
    "SELECT a.location, a.date_, a.n AS publications, a.lo AS first_deaths, b.hi AS current_deaths, "
    "b.hi - a.lo AS change, a.last_updated AS first_published, b.last_updated AS current_published, "
    "(epoch_us(b.last_updated) - epoch_us(a.last_updated)) / 86400000000 AS revision_days "
    "FROM f a JOIN f b ON a.location = b.location AND a.date_ = b.date_ AND a.rf = 1 AND b.rc = 1 "
    "WHERE a.n >= 2"
)
ROLLING_DEATH_RATES_SQL = (
    f"WITH cur AS ({LATEST_DAILY_REVISIONS_SQL}), "
    "span AS (SELECT location, unnest(generate_series(min(date_), max(date_), INTERVAL 1 DAY))::DATE AS date_ "
    "FROM cur GROUP BY location), "
    "pop AS (SELECT location, date_, max(population) AS population FROM daily_reports GROUP BY 1, 2), "
    "days AS (SELECT s.location, s.date_, CASE WHEN NOT isnan(c.new_deaths) THEN c.new_deaths END AS deaths, "
    "p.population AS known FROM span s LEFT JOIN cur c USING (location, date_) LEFT JOIN pop p USING (location, date_)), "
    "rated AS (SELECT location, date_, deaths, coalesce(sum(deaths) OVER (PARTITION BY location ORDER BY date_ "
    "ROWS 6 PRECEDING), 0) / 7 AS average, last_value(known IGNORE NULLS) OVER (PARTITION BY location ORDER BY date_ "
    "ROWS UNBOUNDED PRECEDING) AS population FROM days) "
    "SELECT *, CASE WHEN population > 0 THEN average * 1000000 / population END AS per_million FROM rated"
)
DEATH_WAVES_SQL = (
    f"WITH r AS ({ROLLING_DEATH_RATES_SQL}), "
    "high AS (SELECT location, date_, date_ - lag(date_) OVER (PARTITION BY location ORDER BY date_) AS apart "
    "FROM r WHERE per_million >= 1), "
    "runs AS (SELECT *, sum(CASE WHEN apart <= 14 THEN 0 ELSE 1 END) OVER (PARTITION BY location ORDER BY date_) AS run FROM high), "
    "waves AS (SELECT location, min(date_) AS start_date, max(date_) AS end_date FROM runs GROUP BY location, run "
    "HAVING max(date_) - min(date_) + 1 >= 14), "
    "ends AS (SELECT location, max(date_) AS last_row FROM r GROUP BY 1) "
    "SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY start_date) AS INTEGER) AS wave, start_date, "
    "end_date, CAST(end_date - start_date + 1 AS INTEGER) AS days, first(date_ ORDER BY per_million DESC NULLS LAST, date_) AS peak_date, "
    "max(per_million) AS peak, coalesce(sum(deaths), 0) AS deaths, any_value(last_row) - end_date <= 14 AS ongoing "
    "FROM waves JOIN r USING (location) JOIN ends USING (location) WHERE date_ BETWEEN start_date AND end_date "
    "GROUP BY location, start_date, end_date"
)
DAILY_YEAR_ROLLUP_SQL = (
    "SELECT CAST(year(date_) AS INTEGER) AS Year, location, "
    "SUM(CASE WHEN isnan(new_deaths) THEN NULL ELSE new_deaths END) AS covid_death "
    "FROM daily_reports GROUP BY 1, 2"
)
LOCATION_YEAR_COVERAGE_SQL = (
    "SELECT Year, location, SUM(n) AS rows, COUNT(*) AS days, COUNT(*) FILTER (WHERE n >= 2) AS repeated_days "
    "FROM (SELECT CAST(year(date_) AS INTEGER) AS Year, location, date_, COUNT(*) AS n FROM daily_reports "
    "WHERE date_ IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2"
)
LOCATION_SPELLING_VARIANTS_SQL = (
    "WITH n AS (SELECT location, COUNT(*) AS rows FROM daily_reports GROUP BY location), "
    f"e AS (SELECT {name_form_sql('Entity')} AS form, MIN(Entity) AS entity FROM entity_list GROUP BY 1) "
    f"SELECT n.location, e.entity, n.rows FROM n JOIN e ON {name_form_sql('n.location')} = e.form "
    "WHERE NOT EXISTS (SELECT 1 FROM entity_list x WHERE x.Entity = n.location)"
)
APPROX_HEAVY_LOCATIONS_SQL = (
    "SELECT location, COUNT(*) / (SELECT COUNT(*) FROM daily_reports) AS share FROM daily_reports "
    "GROUP BY location HAVING COUNT(*) / (SELECT COUNT(*) FROM daily_reports) >= 0.01"
)
_BAD_VALUE = " OR ".join(
    f"({quoted(c)} IS NOT NULL AND {trimmed(quoted(c))} <> '' AND {decimal_sql(quoted(c))} IS NULL)"
    for c in V.CAUSES
)
ANNUAL_PANEL_VALIDATION_SQL = (
    "SELECT * FROM (SELECT location, code, year, list_filter(["
    f"CASE WHEN ({period_sql('year')}) IS NULL THEN 'bad_year' END, "
    "CASE WHEN location IS NULL THEN 'null_location' END, "
    f"CASE WHEN {_BAD_VALUE} THEN 'bad_value' END], lambda x: x IS NOT NULL) AS reasons FROM annual_causes) "
    "WHERE len(reasons) > 0"
)
PARSE_PERIOD_SQL = f"SELECT year_text, {period_sql('year_text')} AS period FROM (SELECT DISTINCT year AS year_text FROM annual_causes)"
