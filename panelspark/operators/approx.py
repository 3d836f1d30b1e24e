"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

Each estimate is a mergeable aggregate (HyperLogLog++, Greenwald-Khanna), so
it is computed partially in every task and merged after the shuffle; no
group's values are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (16k registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, keys: Sequence[str], column: str,
                              name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles_per_group(df: DataFrame, keys: Sequence[str], column: str,
                               probabilities: dict[str, float],
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(column, list(probabilities.values()), accuracy)
    return (df.groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(probabilities)]))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least `min_share` of all rows, with their share.

    Counts are exact (partial per task, then merged); the grand total is a
    scalar subquery evaluated once and broadcast as a constant.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.select(column, (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))
