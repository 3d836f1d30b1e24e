"""Keep the stored merged panel current as daily reports arrive in batches.

The panel is stored as two tables: the annual rows, written once and never
touched again, and the yearly sums of each batch of daily reports.  Reading
adds the sums up.  Batches may come in any order, and replaying one, after a
stop at any point, changes nothing (see `panelspark.sources.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.operators import panel as P
from panelspark.session import run_dir
from panelspark.sources.batches import add_batch, read_batches
from panelspark.sources.tables import read_annual_causes, read_daily_reports

DAILY_TABLE, ANNUAL_TABLE = "daily", "annual"


def start_panel(spark: SparkSession, annual_text: DataFrame, store: str) -> None:
    """Write the annual rows of the panel; the daily part starts empty."""
    P.annual_part(annual_text).write.partitionBy(V.PERIOD).parquet(f"{store}/{ANNUAL_TABLE}")


def _add_up(sums: DataFrame) -> DataFrame:
    """One total per year and location; null where no report has a value."""
    return sums.groupBy(V.PERIOD, V.ENTITY).agg(F.sum(V.COVID_DEATH).alias(V.COVID_DEATH))


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Add one batch of daily reports to the stored panel; False when already applied."""
    return add_batch(P.rollup_to_period(batch), f"{store}/{DAILY_TABLE}", batch_id, _add_up)


def read_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel: annual rows stacked over the daily roll-up, in panel columns."""
    cols = [P.q(f.name).cast(f.dataType).alias(f.name) for f in V.PANEL_SCHEMA.fields]
    annual = spark.read.parquet(f"{store}/{ANNUAL_TABLE}").select(*cols)
    daily = read_batches(spark, f"{store}/{DAILY_TABLE}", _add_up)
    return annual if daily is None else annual.unionByName(P.pad_null_columns(daily, V.PANEL_SCHEMA))


def batch_bounds(daily: DataFrame, batches: int) -> list:
    """Publication-time boundaries splitting the feed into `batches` parts of similar size."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    row = daily.select(F.percentile_approx(F.unix_micros("last_updated"), probs, 10_000).alias("q")).first()
    return sorted(set(row.q))


def merged_panel_upsert(spark: SparkSession, root: str, batches: int = 4, out: str | None = None) -> DataFrame:
    """Build the panel from the annual rows, then apply the daily feed in publication-time batches.

    Each batch is applied twice, the second time as a replay, which must
    change nothing.  `out` must name a new store; by default each run gets
    its own under the checkpoint folder.  Returns the stored panel, equal to the merged panel of
    the whole input.
    """
    store = out or f"{run_dir(spark, 'merged_panel_upsert')}/store"
    start_panel(spark, read_annual_causes(spark, root), store)
    daily = read_daily_reports(spark, root)
    t = F.col("last_updated")
    bounds = batch_bounds(daily, batches)
    edges = [None] + bounds + [None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (t <= F.timestamp_micros(F.lit(hi)))
        part = daily.where(cond)
        apply_batch(spark, store, part, i)
        apply_batch(spark, store, part, i)
    return read_panel(spark, store)
