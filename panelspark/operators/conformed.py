"""The conformed panel: one row per entity and year, and what can be read from it.

The merged panel keeps every spelling and every repeated row, so its sums count some
deaths twice.  Here spellings of one name become one entity, a day counts once with its
current figure, and a repeated annual figure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.functions.parsing import clean_double
from panelspark.functions.text import name_normal_form
from panelspark.operators.panel import cast_annual, q


def entity_names(spellings: DataFrame, listed: DataFrame) -> DataFrame:
    """(location, entity): the entity that each spelling means.

    Spellings with one normal form are one entity, called as the list of entities has
    it, or by the smallest spelling when the list lacks it.
    """
    names = (spellings.select(F.col(V.ENTITY), F.lit(True).alias("unlisted"))
             .union(listed.select("Entity", F.lit(False)))
             .where(F.col(V.ENTITY).isNotNull())
             .groupBy(V.ENTITY).agg(F.min("unlisted").alias("unlisted")))
    same = Window.partitionBy("form")
    return names.withColumn("form", name_normal_form(V.ENTITY)).select(
        V.ENTITY, F.min(F.struct("unlisted", V.ENTITY)).over(same)[V.ENTITY].alias("entity"))


def conform(annual_text: DataFrame, daily: DataFrame, names: DataFrame) -> DataFrame:
    """One row per entity and year of both sources, with the 33 causes and `covid_death`.

    A day counts with the figure published last (the larger of ties), a cause with its
    largest value of the year.  Both sources are reduced by their own spelling before the
    names are joined, so a location with very many rows is small by then.
    """
    current = F.max(F.struct("last_updated", clean_double("new_deaths").alias("deaths"))).alias("current")
    later = F.max("current").alias("current")
    by_day = (daily.where(F.col("date_").isNotNull()).groupBy(V.ENTITY, "date_").agg(current)
              .join(names, V.ENTITY).groupBy("entity", "date_").agg(later))
    covid = (by_day.groupBy("entity", F.year("date_").alias(V.PERIOD))
             .agg(F.sum("current.deaths").alias(V.COVID_DEATH)))
    causes = (cast_annual(annual_text).where(F.col(V.PERIOD).isNotNull())
              .groupBy(V.ENTITY, V.PERIOD).agg(*[F.max(q(c)).alias(c) for c in V.CAUSES])
              .join(names, V.ENTITY).drop(V.ENTITY))
    return (causes.unionByName(covid, allowMissingColumns=True)
            .groupBy("entity", V.PERIOD).agg(*[F.max(q(m)).alias(m) for m in V.MEASURES]))


def cause_ranking(panel: DataFrame) -> DataFrame:
    """Rank the measures of every entity and year, with their share and change of rank.

    The ranks of a row are found within it, and the row of the year before is its
    neighbour in a window, so only the wide rows are shuffled.
    """
    cells = F.filter(F.array(*[F.struct(F.lit(m).alias("measure"), q(m).alias("value")) for m in V.MEASURES]),
                     lambda c: c["value"].isNotNull())
    rows = panel.select("entity", V.PERIOD, cells.alias("cells")).select(
        "*", F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["value"]).alias("total"),
        F.transform("cells", lambda c: F.struct(
            c["measure"].alias("measure"),
            (F.size(F.filter("cells", lambda other: other["value"] > c["value"])) + 1).alias("rank"))).alias("ranks"))
    by_year = Window.partitionBy("entity").orderBy(V.PERIOD)
    before = F.when(F.lag(V.PERIOD).over(by_year) == F.col(V.PERIOD) - 1, F.lag("ranks").over(by_year))
    return (rows.withColumn("before", F.map_from_entries(before))
            .select("entity", V.PERIOD, "total", "before", F.inline(F.arrays_zip("cells", "ranks")))
            .select("entity", V.PERIOD, "cells.measure", "cells.value", "ranks.rank",
                    F.when(F.col("total") > 0, F.col("cells.value") / F.col("total")).alias("share"),
                    F.try_element_at("before", F.col("cells.measure")).alias("previous_rank"))
            .withColumn("rank_change", F.col("previous_rank") - F.col("rank")))


def excess_deaths(panel: DataFrame, base: tuple[int, int] = (2015, 2019), years: tuple[int, int] = (2020, 2022),
                  least: int = 3) -> DataFrame:
    """Deaths of each entity and year against the straight-line trend of the base years.

    A cause is compared when it has a value in the year and in `least` base years, so a
    gap in the figures does not look like fewer deaths.  The wide rows are brought
    together by entity once; all later grouping happens where they then are.
    """
    period, value = F.col(V.PERIOD), F.col("value")
    x, y = (period - base[0]).cast("double"), F.when(period <= base[1], value)
    trends = (
        panel.where(period.between(base[0], years[1])).repartition("entity")
        .unpivot(["entity", V.PERIOD], list(V.MEASURES), "measure", "value")
        .groupBy("entity", "measure")
        .agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("level"), F.count(y).alias("known"),
             F.collect_list(F.when(period >= years[0], F.struct(V.PERIOD, "value"))).alias("seen"))
        .select("*", F.inline("seen"))
    )
    covid = F.col("measure") == V.COVID_DEATH
    compared = ~covid & value.isNotNull() & (F.col("known") >= least)
    expected = F.col("level") + F.col("slope") * (period - base[0])
    return (
        trends.groupBy("entity", V.PERIOD)
        .agg(F.count(F.when(compared, 1)).cast("int").alias("causes"), F.sum(F.when(compared, expected)).alias("expected"),
             F.max(F.when(covid, value)).alias(V.COVID_DEATH), F.sum(F.when(compared, value)).alias("seen"))
        .where("causes > 0")
        .withColumn("observed", F.col("seen") + F.coalesce(V.COVID_DEATH, F.lit(0.0)))
        .withColumn("excess", F.col("observed") - F.col("expected"))
        .withColumn("excess_percent", F.when(F.col("expected") > 0, 100 * F.col("excess") / F.col("expected")))
        .drop("seen")
    )


def regional_rates(panel: DataFrame, daily: DataFrame, names: DataFrame, groups: DataFrame) -> DataFrame:
    """Deaths per 100,000 inhabitants by region, year and measure, and for the `World`.

    Built from areas alone: what `groups` lists (regions, income groups) would count people
    twice.  An area belongs to the continent published last for it.  It counts for a measure
    when it has a value and a population in that year, so both sums cover the same people.
    """
    known = (daily.groupBy(V.ENTITY, F.year("date_").alias(V.PERIOD))
             .agg(F.max(F.when(F.col("population") > 0, F.col("population"))).alias("population"),
                  F.min(F.when(F.col("continent").isNotNull(), F.struct(
                      (-F.unix_micros("last_updated")).alias("age"), "continent"))).alias("latest"))
             .join(names, V.ENTITY))
    regions = known.groupBy("entity").agg(F.min("latest")["continent"].alias("region")).where("region IS NOT NULL")
    areas = regions.withColumn("form", name_normal_form("entity")).join(
        groups.select(name_normal_form("Entity").alias("form")), "form", "left_anti").drop("form")
    people = (known.groupBy("entity", V.PERIOD).agg(F.max("population").alias("population"))
              .where("population IS NOT NULL").join(areas, "entity"))
    sums = (panel.join(people, ["entity", V.PERIOD]).groupBy("region", V.PERIOD).agg(*[
        F.struct(F.count(q(m)).alias("areas"), F.sum(q(m)).alias("deaths"),
                 F.sum(F.when(q(m).isNotNull(), F.col("population"))).alias("population")).alias(m) for m in V.MEASURES]))
    cells = sums.select("region", V.PERIOD, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), q(m).alias("sums")) for m in V.MEASURES]))).where("sums.areas > 0")
    return (cells.withColumn("region", F.explode(F.array("region", F.lit("World"))))
            .groupBy("region", V.PERIOD, "measure")
            .agg(*[F.sum(f"sums.{c}").alias(c) for c in ("areas", "deaths", "population")])
            .withColumn("rate", 100_000 * F.col("deaths") / F.col("population")))
