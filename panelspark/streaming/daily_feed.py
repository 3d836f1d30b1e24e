"""The daily feed as a stream: roll-ups, current revisions, late rows and validation.

The feed lands as Parquet files in a folder.  Each job reads it with
`readStream` under the declared schema, processes it in micro-batches of a
bounded number of files, and keeps its progress in a checkpoint folder, so a
restarted job resumes where it stopped: Spark replays an unfinished batch
with the same files and the sinks below accept a replay without counting it
twice.

* Yearly totals and current rows are combined within each micro-batch and added
  to a table of batches, which counts each of them once; reading the table
  combines them by key.  No state is held between micro-batches.
* The validation uses the Parquet file sink, whose commit log makes it exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import vocabulary as V
from panelspark.operators import daily as D
from panelspark.session import open_files
from panelspark.sources.batches import add_batch, read_batches

QUARANTINE_COLUMNS = [f.name for f in V.DAILY_SCHEMA.fields] + ["reasons"]


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest files first."""
    return (spark.readStream.schema(V.DAILY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(writer, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- yearly totals

def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("Year", "location").agg(F.sum(V.COVID_DEATH).alias(V.COVID_DEATH))


def stream_year_rollup(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain yearly death totals per location while the feed streams in.

    Every micro-batch adds its own totals to the table of batches `totals`.
    Returns the table, added up.
    """
    table = f"{out}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(D.year_rollup(batch), table, batch_id, _add_up)

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add), f"{out}/_checkpoint")
    return read_batches(spark, table, _add_up)


def stream_late_reports(spark: SparkSession, landing: str, out: str, max_delay_days: int = 30,
                        files_per_batch: int = 1) -> DataFrame:
    """Yearly totals of on-time rows; late and undated rows go to a quarantine table.

    One stream feeds both tables of batches, `totals` and `quarantine`.
    Returns the totals, added up.
    """
    undated = F.col("date_").isNull()
    table = f"{out}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        late = D.late_rows(batch, max_delay_days)
        quarantine = batch.where(undated | late).withColumn(
            "reason", F.when(undated, F.lit("undated")).otherwise(F.lit("late")))
        add_batch(quarantine, f"{out}/quarantine", batch_id, as_they_are)
        add_batch(D.year_rollup(batch.where(~undated & ~late)), table, batch_id, _add_up)

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add), f"{out}/_checkpoint")
    return read_batches(spark, table, _add_up)


def as_they_are(rows: DataFrame) -> DataFrame:
    """Combine nothing: every quarantined row stays."""
    return rows


# ---------------------------------------------------------------- validation

def stream_daily_validation(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Validate the feed as it streams, with clean and quarantined rows in folders of their own.

    One stream writes the table `checked`, divided by `outcome`.  Returns the quarantine.
    """
    checked = D.validate_daily(read_feed_stream(spark, landing, files_per_batch))
    outcome = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    checked = checked.withColumn("outcome", outcome)
    with open_files(spark, 2):
        _run(checked.writeStream.format("parquet").partitionBy("outcome")
             .option("path", f"{out}/checked").outputMode("append"), f"{out}/_checkpoint")
    written = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    return written.where("outcome = 'quarantine'").select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- current revisions

def stream_latest_revisions(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the current row per (location, day) while the feed streams in.

    Every micro-batch adds its own current rows to the table of batches
    `current`.  Returns the table, reduced to the current row of each key.
    """
    table = f"{out}/current"

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, table, batch_id, D.current_revisions)

    _run(read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add), f"{out}/_checkpoint")
    return read_batches(spark, table, D.current_revisions).select(*[f.name for f in V.DAILY_SCHEMA.fields])
