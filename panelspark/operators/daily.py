"""Operators over the daily feed: validation, current revisions, coverage, series.

The feed is landed as published: exact repeats, re-publications of a day with
other numbers, late rows, NaN deaths and variant spellings of names.  Rows are
grouped by location and day or year, so a location holding a large share of the
rows is shared by many tasks.  Totals and counts are added up in each task before
the shuffle; the choice of a day's row is made after it (see `by_location_and_day`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.functions.parsing import clean_double

DAILY_COLUMNS = [f.name for f in V.DAILY_SCHEMA.fields]

# Validation rules of the daily feed, in report order.
DAILY_RULES = ("null_date", "untrimmed_location", "nan_deaths")


def daily_rule_checks() -> list[tuple[str, Column]]:
    """(rule, failing-condition) pairs; negative deaths are corrections and pass."""
    return [
        ("null_date", F.col("date_").isNull()),
        ("untrimmed_location", F.col("location").rlike(r"^\s|\s$")),
        ("nan_deaths", F.isnan(F.col("new_deaths"))),
    ]


def failed_rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of failed rules, in rule order; empty when all pass."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def validate_daily(daily: DataFrame) -> DataFrame:
    """Every row with `reasons`, the rules it fails (empty when clean)."""
    return daily.withColumn("reasons", failed_rules(daily_rule_checks()))


def by_location_and_day(daily: DataFrame) -> DataFrame:
    """Dated rows, with all of a location and day in one partition.

    The greatest struct of a group is found by sorting.  Without this shuffle, each task
    would first sort all the rows that it reads, and hold them in memory, though few of
    them share a day; after it, only the rows of a partition are sorted.
    """
    return daily.where(F.col("date_").isNotNull()).repartition("location", "date_")


def current_revisions(daily: DataFrame) -> DataFrame:
    """The current row of every (location, day): greatest `last_updated` wins.

    Rows tied on `last_updated` are resolved by the larger `new_deaths`, null
    and NaN counting lowest; identical ties collapse to one row.  Rows with
    no date are left out.
    """
    has_value = F.col("new_deaths").isNotNull() & ~F.isnan(F.col("new_deaths"))
    rest = [c for c in DAILY_COLUMNS if c not in ("location", "date_", "last_updated")]
    rank = F.struct(
        F.col("last_updated").alias("_t"), has_value.alias("_has"),
        F.when(has_value, F.col("new_deaths")).alias("_d"),
        *[F.col(c) for c in rest],
    )
    best = (by_location_and_day(daily)
            .groupBy("location", "date_")
            .agg(F.max(rank).alias("_best")))
    return best.select(*[
        F.col(c) if c in ("location", "date_") else
        (F.col("_best._t").alias(c) if c == "last_updated" else F.col(f"_best.{c}").alias(c))
        for c in DAILY_COLUMNS
    ])


def monthly_series(current: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Gap-free monthly death totals per location: (location, period, deaths).

    period = year * 12 + month - 1.  Null and NaN deaths count 0 and a month
    without rows is 0.  The month spine comes from a per-location `sequence`
    (a generator, not a cross join), left-joined to the monthly sums.
    """
    first, last = first_year * 12, last_year * 12 + 11
    sums = (current
            .select("location", (F.year("date_") * 12 + F.month("date_") - 1).alias("period"),
                    F.coalesce(clean_double("new_deaths"), F.lit(0.0)).alias("d"))
            .groupBy("location", "period").agg(F.sum("d").alias("deaths")))
    spine = (current.select("location").distinct()
             .select("location", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("period")))
    return (spine.join(sums, ["location", "period"], "left")
            .select("location", F.col("period").cast("int").alias("period"),
                    F.coalesce("deaths", F.lit(0.0)).alias("deaths")))


def rolling_rates(daily: DataFrame, days: int = 7) -> DataFrame:
    """Average deaths over the last `days` days, and per million, for each location and day.

    Days without a report get a row too, from the first to the last day of a location, and
    count 0 in the average.  The population is the one reported last.  Rows are reduced to
    one per location and day before the windows, which share one shuffle by location and
    one sort; days without a report are laid out only after them.
    """
    columns = daily.select("location", "date_", "last_updated", clean_double("new_deaths").alias("deaths"), "population")
    reported = (by_location_and_day(columns).groupBy("location", "date_")
                .agg(F.max(F.struct("last_updated", "deaths"))["deaths"].alias("reported"),
                     F.max("population").alias("known")))
    by_day = Window.partitionBy("location").orderBy("date_")
    seen = reported.select(
        "location", F.col("date_").alias("seen"), "reported",
        F.coalesce(F.date_sub(F.lead("date_").over(by_day), 1), F.col("date_")).alias("until"),
        F.collect_list(F.struct("date_", "reported")).over(by_day.rowsBetween(1 - days, 0)).alias("recent"),
        F.last("known", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("population"))
    every_day = seen.select("*", F.explode(F.sequence("seen", "until")).alias("date_"))
    recent = F.filter("recent", lambda r: r["date_"] > F.date_sub("date_", days))
    total = F.aggregate(recent, F.lit(0.0), lambda t, r: t + F.coalesce(r["reported"], F.lit(0.0)))
    return every_day.select(
        "location", "date_", F.when(F.col("date_") == F.col("seen"), F.col("reported")).alias("deaths"),
        (total / days).alias("average"), "population",
    ).withColumn("per_million", F.when(F.col("population") > 0, F.col("average") * 1_000_000 / F.col("population")))


def death_waves(rates: DataFrame, least: float = 1.0, gap: int = 14) -> DataFrame:
    """Waves of deaths in the rows of `rolling_rates`: when each began, peaked and ended.

    Days of at least `least` deaths per million that are at most `gap` days apart are one
    wave; waves of fewer than `gap` days are left out.  A wave is `ongoing` when the last
    row of its location is at most `gap` days later.  Every day between two such days
    counts in `deaths`.  All windows and groups share one shuffle by location.
    """
    place = Window.partitionBy("location")
    by_day = place.orderBy("date_")
    high = F.when(F.col("per_million") >= least, F.col("date_"))
    before, until_now, from_now = (
        by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(Window.unboundedPreceding, 0),
        by_day.rowsBetween(0, gap))  # a row is a day, and a day further off ends the wave
    days = (rates.withColumn("high", high)
            .withColumn("previous", F.last("high", ignorenulls=True).over(before))
            .withColumn("next", F.first("high", ignorenulls=True).over(from_now))
            .withColumn("last_row", F.max("date_").over(place)))
    starts = F.col("high").isNotNull() & F.coalesce(F.date_diff("high", "previous") > gap, F.lit(True))
    inside = F.col("high").isNotNull() | (F.date_diff("next", "previous") <= gap)
    waves = (days.withColumn("run", F.count(F.when(starts, 1)).over(until_now)).where(inside)
             .groupBy("location", "run")
             .agg(F.min("date_").alias("start_date"), F.max("date_").alias("end_date"),
                  F.max(F.struct("per_million", (-F.unix_date("date_")).alias("day"))).alias("top"),
                  F.coalesce(F.sum("deaths"), F.lit(0.0)).alias("deaths"), F.max("last_row").alias("last_row"))
             .withColumn("days", F.date_diff("end_date", "start_date") + 1).where(F.col("days") >= gap))
    return waves.select(
        "location", F.row_number().over(place.orderBy("start_date")).alias("wave"), "start_date", "end_date", "days",
        F.date_from_unix_date(-F.col("top.day")).alias("peak_date"), F.col("top.per_million").alias("peak"), "deaths",
        (F.date_diff("last_row", "end_date") <= gap).alias("ongoing"))


def year_rollup(daily: DataFrame) -> DataFrame:
    """Yearly death totals per location: (Year, location, covid_death)."""
    return (daily
            .select(F.year("date_").cast("int").alias("Year"), "location",
                    clean_double("new_deaths").alias("d"))
            .groupBy("Year", "location").agg(F.sum("d").alias(V.COVID_DEATH)))


def year_coverage(daily: DataFrame) -> DataFrame:
    """Per (Year, location): rows, distinct days and days reported more than once."""
    per_day = (daily.where(F.col("date_").isNotNull())
               .groupBy(F.year("date_").cast("int").alias("Year"), "location", "date_")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("Year", "location")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.count(F.when(F.col("n") >= 2, 1)).cast("long").alias("repeated_days")))


def late_rows(daily: DataFrame, max_delay_days: int = 30) -> Column:
    """True when a row was published more than `max_delay_days` after its day began (UTC)."""
    delay = F.unix_micros(F.col("last_updated")) - F.unix_date(F.col("date_")).cast("long") * 86_400_000_000
    return delay > F.lit(max_delay_days * 86_400_000_000)


def revision_history(daily: DataFrame) -> DataFrame:
    """Location-days published more than once: first and current deaths and the delay between.

    publications counts distinct publication times (exact repeats share
    one); the first version is the earliest publication (ties: smaller
    deaths, NaN and null lowest) and the current one follows the current-row
    rule.  Both are struct extremes of one grouped aggregate.
    """
    has_value = F.col("new_deaths").isNotNull() & ~F.isnan(F.col("new_deaths"))
    d = F.when(has_value, F.col("new_deaths"))
    per_time = (by_location_and_day(daily)
                .groupBy("location", "date_", "last_updated")
                .agg(F.max(F.struct(has_value.alias("_has"), d.alias("_d"))).alias("_hi"),
                     F.min(F.struct(has_value.alias("_has"), d.alias("_d"))).alias("_lo")))
    per_day = (per_time.groupBy("location", "date_")
               .agg(F.count(F.lit(1)).alias("publications"),
                    F.min(F.struct("last_updated", "_lo")).alias("_first"),
                    F.max(F.struct("last_updated", "_hi")).alias("_current")))
    first_t, cur_t = F.col("_first.last_updated"), F.col("_current.last_updated")
    return (per_day.where(F.col("publications") >= 2)
            .select("location", "date_", F.col("publications").cast("long").alias("publications"),
                    F.col("_first._lo._d").alias("first_deaths"),
                    F.col("_current._hi._d").alias("current_deaths"),
                    (F.col("_current._hi._d") - F.col("_first._lo._d")).alias("change"),
                    first_t.alias("first_published"), cur_t.alias("current_published"),
                    ((F.unix_micros(cur_t) - F.unix_micros(first_t)) / 86_400_000_000).alias("revision_days")))
