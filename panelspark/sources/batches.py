"""A keyed table that is fed in batches and loses none of them.

Each batch is written to a new folder, and a ledger then names the folder and its batch.
Nothing that is stored is ever replaced, so a stop at any step loses nothing: a folder
that the ledger does not name does not count, and a batch that it names is not added
again.  Batches may arrive in any order.

A reader combines the folders by key with the table's own `combine`, which must give the
same whatever the order and the grouping of its rows, as sums and maxima do.  When many
folders have gathered, one more is written that stands for all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

LEDGER_SCHEMA = "folder string, batches array<long>"
#: Folders that gather before they are combined into one.
MANY_FOLDERS = 50

Combine = Callable[[DataFrame], DataFrame]


def _ledger(spark: SparkSession, table: str) -> list[Row]:
    """A short row for each batch and each combined folder."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/ledger").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # no batch was added yet


def _counting(ledger: list[Row]) -> list[Row]:
    """The rows that count: each batch once, in the folder that stands for most batches."""
    rows, seen = [], set()
    for row in sorted(ledger, key=lambda r: (-len(r.batches), r.folder)):
        if seen.isdisjoint(row.batches):
            rows.append(row)
            seen.update(row.batches)
    return rows


def _add_folder(rows: DataFrame, table: str, batches: list[int]) -> None:
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{table}/rows/{folder}")
    entry = rows.sparkSession.createDataFrame([(folder, batches)], LEDGER_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/ledger")


def _read(spark: SparkSession, table: str, ledger: list[Row]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/rows/{row.folder}" for row in ledger])


def add_batch(rows: DataFrame, table: str, batch_id: int, combine: Combine) -> bool:
    """Add the rows of a batch, combined by key; False when the batch was added before."""
    spark = rows.sparkSession
    ledger = _ledger(spark, table)
    if any(batch_id in row.batches for row in ledger):
        return False
    _add_folder(combine(rows), table, [batch_id])
    if len(_counting(ledger)) + 1 >= MANY_FOLDERS:
        compact(spark, table, combine)
    return True


def compact(spark: SparkSession, table: str, combine: Combine) -> None:
    """Write one folder that stands for all that count now."""
    counting = _counting(_ledger(spark, table))
    if len(counting) > 1:
        _add_folder(combine(_read(spark, table, counting)), table, sorted(b for row in counting for b in row.batches))


def read_batches(spark: SparkSession, table: str, combine: Combine) -> DataFrame | None:
    """The rows of all batches, combined by key; None before the first batch."""
    counting = _counting(_ledger(spark, table))
    return combine(_read(spark, table, counting)) if counting else None
