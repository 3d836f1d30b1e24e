"""Lines that repeat across documents, equal or within one edit.

One edit leaves one of two halves of a line intact, and half of the other one too.  So a
line is looked up by what stands before and after each of its quarters: an edited copy
has one of these four in common with it.  Both sides name the length of the shorter
line, and a longer line is cut as if it had lost the character that the other lacks.

Lines that meet so differ in one quarter only.  Where fewer lines meet than the quarter
has characters, each is paired with each.  Where more do, as with lines that follow one
template, they are looked up once more, by the quarter without each of its characters,
and paired with one line that they then share it with.  So there are never more pairs
than characters.  Pairs are compared by edit distance, which stops at the threshold.
All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.corpus import id_and_text, join_listed, read_corpus, stored

QUARTERS = 4


def _cut(size: Column, i: int | Column) -> Column:
    """Where quarter `i` of `size` characters starts."""
    return F.floor(size * i / QUARTERS).cast("int")


def _places(line: Column) -> Column:
    """What to look a line up by: each quarter's number, its length and a hash of the rest.

    Each comes twice: for the line as it is, and for the line with a character `lost`.
    """
    places = []
    for lost in (0, 1):
        size = F.length(line) - lost
        for i in range(QUARTERS):
            start, end = _cut(size, i), _cut(size, i + 1)
            rest = F.substring(line, F.lit(1), start), F.substring(line, end + 1 + lost, size)
            places.append(F.struct(
                F.when(size > 0, F.xxhash64(size, F.lit(i), *rest)).alias("key"),
                F.lit(lost).alias("lost"), F.lit(i).alias("quarter"), (end - start).alias("room"),
            ))
    return F.array(*places)


def _paired(members: DataFrame) -> DataFrame:
    """All pairs of lines with a common key of which one at least has lost nothing."""
    one, other = members.select("key", "lost", F.col("line_id").alias("a")), members.select(
        "key", F.col("lost").alias("other_lost"), F.col("line_id").alias("b"))
    return one.join(other, "key").where("lost = 0 and (other_lost = 1 or a < b)").select("a", "b")


def _centred(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that join the lines with a common key which are within one edit.

    Lines that are equal but for the character at one place are paired with the first of
    them, and longer lines with the one that they become by losing a character.
    """
    start = _cut(F.length("line") - F.col("lost"), F.col("quarter"))
    length = F.col("room") + F.col("lost")
    without = F.transform(F.sequence(F.lit(0), length), lambda i: F.xxhash64(
        "key", F.when(F.col("lost") == 0, i).otherwise(0),
        F.concat(F.substring("piece", F.lit(1), i - 1), F.substring("piece", i + 1, length)),
    ))
    spots = stored(
        members.join(texts, "line_id").withColumn("piece", F.substring("line", start + 1, length))
        .select("line_id", "lost", F.explode(F.array_distinct(without)).alias("spot")), "line_dedup",
    )
    centres = (
        spots.groupBy("spot").agg(F.min(F.struct("lost", "line_id")).alias("centre"), F.count("spot").alias("n"))
        .where("n > 1 and centre.lost = 0").select("spot", F.col("centre.line_id").alias("a"))
    )
    return spots.join(centres, "spot").where("a != line_id").select("a", F.col("line_id").alias("b"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line that is not blank, with the class of lines it belongs to.

    Returns `doc_id`, `line_no` (from 0), `line_id` (a hash of the line), `class_id` (the
    smallest line id that edits of one character lead to) and `kept`, true for the first
    line of its class in the order of the documents.  Null and empty texts have no lines.
    Rows that repeat an id keep the same lines.
    """
    lines = (
        id_and_text(docs, id_col, text_col)
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.trim("line") != "").withColumn("line_id", F.xxhash64("line"))
    )
    places = stored(lines.select("doc_id", "line_no", "line_id"), "line_dedup")

    keys = lines.select("line_id", F.inline(_places(F.col("line")))).where("key is not null")
    shared = (
        keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.min("lost").alias("lost"))
        .where("low < high and lost = 0").select("key")
    )
    members = stored(keys.join(shared, "key").distinct(), "line_dedup")
    wanted = stored(members.select("line_id").distinct(), "line_dedup")
    texts = stored(
        join_listed(lines.select("line_id", "line"), wanted, "line_id").groupBy("line_id").agg(F.first("line").alias("line")),
        "line_dedup",
    )
    crowded = stored(
        members.groupBy("key").agg(F.count("key").alias("n"), F.max("room").alias("room")).where("n > room").select("key"),
        "line_dedup",
    )
    pairs = stored(
        _paired(members.join(crowded, "key", "left_anti"))
        .union(_centred(members.join(crowded, "key", "left_semi"), texts)).distinct(), "line_dedup",
    )
    links = (
        pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("one")), "a")
        .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("other")), "b")
        .where(F.levenshtein("one", "other", 1) >= 0).select("a", "b")
    )
    classes = connected_components(links).select(F.col("node").alias("line_id"), "component")
    classed = places.join(classes, "line_id", "left").withColumn("class_id", F.coalesce("component", "line_id"))
    first = classed.groupBy("class_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return classed.join(first, "class_id").select(
        "doc_id", "line_no", "line_id", "class_id",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Classes of equal and nearly equal lines over all documents."""
    return repeated_lines(read_corpus(spark, root))
