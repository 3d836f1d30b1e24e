"""Exact duplicates by sorting the corpus by content.

Sampled splitters range-partition the texts, an external sort puts equal texts
next to each other, and neighbours are compared in full.  The splitters hold a
short head and a hash of a text, so the sample stays small however long the
texts are; the comparison is on whole normalised texts.

A text with very many copies would fill one partition.  Such texts are found
first, by counting hashes, and their copies are dealt over several parts that
are sorted apart.  The parts' results are then united by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.corpus import ascii_lower, id_and_text, read_corpus, stored

HEAD_CHARS = 24
#: A text is split when it has over this many copies and over this share of all rows,
#: so that at most MOST_SPLIT texts are.
SPLIT_ROWS = 1000
MOST_SPLIT = 65536


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    Returns for every row `doc_id`, `keep_id` (the largest id of its group, whose
    row stays), `group_size`, `kept` and `text_sha256` of the normalised text.

    A null text counts as empty.  Ids are expected to be unique; rows that repeat
    an id and a text are kept or dropped together.  A null id is below every other
    id.  An empty table gives an empty result.
    """
    keyed = id_and_text(docs, id_col, text_col).select(
        "*",
        F.lower(F.substring("text", 1, HEAD_CHARS)).alias("head"),
        F.xxhash64(F.lower("text")).alias("fold"),
    )
    share = max(SPLIT_ROWS, docs.count() // MOST_SPLIT)
    frequent = stored(
        keyed.groupBy("fold").count().where(F.col("count") > share)
        .select("fold", F.ceil(F.col("count") / share).alias("parts")),
        "exact_dedup",
    )
    any_split = not frequent.isEmpty()
    place = ["head", "fold"]
    if any_split:
        place.append("part")  # null for the texts that are not split
        keyed = (
            keyed.join(F.broadcast(frequent), "fold", "left")  # MOST_SPLIT rows at most
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).drop("parts")
        )

    # The window needs no further exchange: range partitions keep equal keys together.
    equal = Window.partitionBy(*place, "content")
    runs = (
        keyed.repartitionByRange(*place)
        .select("doc_id", *place, ascii_lower(F.col("text")).alias("content"))
        .withColumn("keep_id", F.max("doc_id").over(equal))
        .withColumn("group_size", F.count(F.lit(1)).over(equal))
        .withColumn("text_sha256", F.sha2("content", 256))
        .drop("head", "fold", "content")
    )
    if any_split:
        runs = _unite_parts(stored(runs, "exact_dedup"))
    return runs.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def _unite_parts(runs: DataFrame) -> DataFrame:
    """Give the rows of split groups the largest id and the size of the whole group."""
    whole = (
        runs.where("part is not null")
        .groupBy("text_sha256", "part").agg(F.max("keep_id").alias("keep"), F.max("group_size").alias("size"))
        .groupBy("text_sha256").agg(F.max("keep").alias("keep"), F.sum("size").alias("size"))
    )
    return runs.join(F.broadcast(whole), "text_sha256", "left").select(  # a row for each split text
        "doc_id", F.coalesce("keep", "keep_id").alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"), "text_sha256",
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, with the row that stays for each."""
    return exact_duplicates(read_corpus(spark, root))


#: The same result by plain grouping.
DOCUMENT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content)
"""
