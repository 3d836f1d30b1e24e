"""Labelled rows for fitting classifiers, and the rows kept apart to judge them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_column: Column) -> Column:
    """A third of the ids, by CRC-32 of the id as text; models never see their labels."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def permitted_labels(labels: DataFrame, column: str) -> DataFrame:
    """All rows (`doc_id`, `label`) that models may learn from."""
    return labels.select("doc_id", F.col(column).cast("int").alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    )


def training_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """At most `most` rows (`doc_id`, `label`) that models may learn from, evenly drawn by hash."""
    return permitted_labels(labels, column).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
