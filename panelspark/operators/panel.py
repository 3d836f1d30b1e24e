"""The merged panel and the operators that explore it.

The merged panel stacks two grains of the same facts: the annual wide panel
(one row per entity and year, one column per cause) and the daily feed rolled
up to years (one `covid_death` total per entity and year).  Stacking is a bag
union, so an entity-year found in both sources has two or more rows; the
operators below either keep those rows (lookups, series) or merge them
(totals, profiles).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import vocabulary as V
from panelspark.functions.parsing import clean_double, parse_decimal, parse_period


def q(name: str) -> Column:
    """Column by exact name, safe for names holding `/`, `-`, `.` or spaces."""
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- projection

def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project by exact names, including names with `/`, `-` or a space."""
    return df.select(*[q(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns where present."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)


def measure_names(df: DataFrame, id_cols: Sequence[str] = (V.ENTITY, V.CODE, V.PERIOD)) -> list[str]:
    """The columns of a panel, typed or text, that do not identify its rows."""
    return [c for c in df.columns if c not in id_cols]


def select_measures(df: DataFrame, id_cols: Sequence[str] = (V.ENTITY, V.CODE, V.PERIOD)) -> DataFrame:
    """The measures of a panel alone."""
    return select_columns(df, measure_names(df, id_cols))


def pad_null_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project `df` onto `schema`: its own columns cast, the others typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (q(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side is null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- harmonise

def cast_annual(annual_text: DataFrame, measures: Sequence[str] = V.CAUSES) -> DataFrame:
    """Type the text panel: year as int, each cause as double, bad text as null."""
    return annual_text.select(
        q(V.ENTITY), q(V.CODE), parse_period(q(V.PERIOD)).alias(V.PERIOD),
        *[parse_decimal(q(m)).alias(m) for m in measures],
    )


def rollup_to_period(daily: DataFrame, date: str = "date_", entity: str = V.ENTITY,
                     measure: str = "new_deaths", name: str = V.COVID_DEATH,
                     period: str = V.PERIOD) -> DataFrame:
    """Sum a daily measure per calendar year and entity.

    Every row counts: exact repeats, revisions and negative corrections.
    NaN counts as null; a group with no value totals null.  Null dates and
    null entities form groups of their own.  The aggregate is partial on the
    map side, so an entity holding a large share of the rows (a world total
    reported many times a day) is pre-summed before the shuffle.
    """
    return (daily
            .select(F.year(q(date)).cast("int").alias(period), q(entity).alias(entity),
                    clean_double(q(measure)).alias(name))
            .groupBy(period, entity)
            .agg(F.sum(name).alias(name)))


def annual_part(annual_text: DataFrame) -> DataFrame:
    """The annual rows of the merged panel, in panel schema."""
    return pad_null_columns(cast_annual(annual_text), V.PANEL_SCHEMA)


def daily_part(daily: DataFrame) -> DataFrame:
    """The daily rows of the merged panel: one per (year, location), in panel schema."""
    return pad_null_columns(rollup_to_period(daily), V.PANEL_SCHEMA)


def harmonise(annual_text: DataFrame, daily: DataFrame, with_source: bool = False) -> DataFrame:
    """Merged panel: typed annual rows stacked over the yearly daily roll-up.

    With `with_source`, a `source` column says which input (`annual` or
    `daily`) each row came from.
    """
    a, d = annual_part(annual_text), daily_part(daily)
    if with_source:
        a = a.withColumn("source", F.lit("annual"))
        d = d.withColumn("source", F.lit("daily"))
    return a.unionByName(d)


# ---------------------------------------------------------------- filters

def filter_period(df: DataFrame, period: int, column: str = V.PERIOD) -> DataFrame:
    """Rows of one period; the value is a literal, never spliced into SQL text."""
    return df.where(q(column) == F.lit(int(period)))


def filter_entity(df: DataFrame, name: str, column: str = V.ENTITY) -> DataFrame:
    """Rows of one entity, matched exactly and case-sensitively."""
    return df.where(q(column) == F.lit(name))


def lookup(df: DataFrame, period: int, name: str) -> DataFrame:
    """All rows of one entity and period, as stored, repeats kept."""
    return filter_entity(filter_period(df, period), name)


def split_by_period(df: DataFrame, last_train: int = V.LAST_TRAIN_YEAR,
                    column: str = V.PERIOD) -> DataFrame:
    """Label rows `train` through `last_train` inclusive and `test` after it."""
    p = q(column)
    return df.withColumn("split", F.when(p <= last_train, F.lit("train"))
                         .when(p > last_train, F.lit("test")))


def has_rows(df: DataFrame) -> DataFrame:
    """One row, `found`: whether `df` has any row.  Reads at most one row."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("found"))


# ---------------------------------------------------------------- aggregates

def _sums(measures: Sequence[str], zero: bool = False) -> list[Column]:
    if zero:
        return [F.coalesce(F.sum(q(m)), F.lit(0.0)).alias(m) for m in measures]
    return [F.sum(q(m)).alias(m) for m in measures]


def period_totals(panel: DataFrame, period: int, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """Totals of every measure for one period; an all-null total stays null.

    No row when the period is absent.
    """
    return (filter_period(panel, period)
            .groupBy(V.PERIOD).agg(*_sums(measures)))


def totals_by_period(panel: DataFrame, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """Totals of every measure for every non-null period; an all-null total is 0."""
    return (panel.where(q(V.PERIOD).isNotNull())
            .groupBy(V.PERIOD).agg(*_sums(measures, zero=True)))


def entity_period_totals(panel: DataFrame, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """Sum of every measure per (entity, period), merging stacked rows; all-null stays null."""
    return panel.groupBy(V.ENTITY, V.PERIOD).agg(*_sums(measures))


def distinct_entities(panel: DataFrame) -> DataFrame:
    """Every entity name present, exact spelling, unordered."""
    return panel.select(V.ENTITY).distinct()


def distinct_periods(panel: DataFrame) -> DataFrame:
    """Every period present, ascending with null first."""
    return panel.select(V.PERIOD).distinct().orderBy(F.col(V.PERIOD).asc_nulls_first())


def row_total(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Entity, period and the sum of the chosen measures within each row.

    The total is null when any chosen cell is null; zero-fill first to skip nulls.
    """
    total = q(measures[0])
    for m in measures[1:]:
        total = total + q(m)
    return df.select(q(V.ENTITY), q(V.PERIOD), total.cast("double").alias("total"))


# ---------------------------------------------------------------- reshaping

def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str] = V.MEASURES,
                     name: str = "measure", value: str = "value") -> DataFrame:
    """One row per input row and measure; null cells are kept."""
    return df.unpivot(list(ids), list(measures), name, value)


def measure_profile(panel: DataFrame, name: str, period: int,
                    measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """One entity-period as (measure, value) pairs, stacked rows merged, null as 0.

    Empty when the entity has no row in that period.
    """
    merged = entity_period_totals(lookup(panel, period, name), measures)
    return (unpivot_measures(merged, [V.ENTITY, V.PERIOD], measures)
            .select("measure", F.coalesce("value", F.lit(0.0)).alias("value")))


def all_entity_period_profiles(panel: DataFrame, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """The measure profile of every (entity, period) at once, null totals as 0."""
    return (unpivot_measures(entity_period_totals(panel, measures), [V.ENTITY, V.PERIOD], measures)
            .select(V.ENTITY, V.PERIOD, "measure", F.coalesce("value", F.lit(0.0)).alias("value")))


def entity_series(panel: DataFrame, name: str) -> DataFrame:
    """One entity's rows over time, unaggregated, without identifiers, by period."""
    return (drop_columns(filter_entity(panel, name), [V.ENTITY, V.CODE])
            .orderBy(F.col(V.PERIOD).asc_nulls_first()))


def measure_trends(panel: DataFrame, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """One yearly total series per measure: (measure, year, value), missing as 0."""
    return (unpivot_measures(totals_by_period(panel, measures), [V.PERIOD], measures)
            .select("measure", V.PERIOD, "value"))


def panel_long_format(panel: DataFrame, measures: Sequence[str] = V.MEASURES) -> DataFrame:
    """Every panel row as one row per measure, repeats and nulls kept."""
    return unpivot_measures(panel, [V.ENTITY, V.CODE, V.PERIOD], measures)


def entity_period_duplicates(panel_with_source: DataFrame) -> DataFrame:
    """Entity-periods with two or more panel rows and how many each source gave."""
    src = F.col("source")
    return (panel_with_source
            .groupBy(V.ENTITY, V.PERIOD)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(src == "annual", 1)).alias("annual_rows"),
                 F.count(F.when(src == "daily", 1)).alias("daily_rows"))
            .where(F.col("rows") >= 2))


def exclude_entities(df: DataFrame, names: DataFrame, column: str = V.ENTITY,
                     names_column: str = "Entity") -> DataFrame:
    """Drop rows whose entity equals a listed name exactly; null entities stay.

    A left anti join: Spark broadcasts the list when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    listed = names.select(F.col(names_column).alias("_listed")).distinct()
    return df.join(listed, q(column) == F.col("_listed"), "left_anti")
