"""What the corpus operators share: reading documents and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import run_dir
from panelspark.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """A text table of a data folder, with the columns its files have."""
    return spark.read.parquet(table_path(root, name))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns `doc_id` and `text` alone; a null text becomes empty.

    Operators work on these two, so further columns cannot clash with theirs.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not the
    steps before.  Parquet also lets later steps read only the columns they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_listed(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Join a table of texts with the short rows that list what is wanted of it.

    Both are shuffled, however short the list is, so that the plan is the same at every
    size.  Only the list is held in memory, a partition at a time; texts are not sorted.
    """
    return table.join(listed.hint("shuffle_hash"), key)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is.

    `lower` also changes letters beyond ASCII, so it serves only texts that have
    none; those take a much faster path through it.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
