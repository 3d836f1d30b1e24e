"""Document fingerprints from closed syncmers.

A syncmer is a run of K words whose smallest inner run of S words, by hash, lies at one
of its edges.  Whether a run is chosen depends on its own words alone.  So two documents
choose the same anchors in every passage they share, wherever it stands and whatever
surrounds it, while most other runs are left out.

A fingerprint holds every anchor of a text with its place, so a shared passage can be
found and placed however long the texts are.  Likeness is the share of the anchors of two
texts that both have.  All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.corpus import id_and_text, read_corpus

K, S = 4, 2
#: What separates words, as the pattern `\s` has it.
BLANKS = " \t\n\v\f\r"
#: Documents in a block when looking for the next one, and blocks at most.
BLOCK_ROWS, MOST_BLOCKS = 2000, 50_000


def _runs(hashes: Column, size: int) -> Column:
    """Every run of `size` neighbours, as structs with fields "0", "1" and so on."""
    return F.arrays_zip(*(F.slice(hashes, i + 1, F.greatest(F.size(hashes) - size + 1, F.lit(0))) for i in range(size)))


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def syncmers(text: Column) -> Column:
    """All closed syncmers of a text in its order: `position`, the first word's number from 0, and `hash`.

    A text without a syncmer, such as one of fewer than K words, is one anchor as a whole.
    """
    inner = K - S + 1

    def chosen(words: Column) -> Column:
        # Hashes of the inner runs, then the runs of K words as neighbours among these.
        hashes = F.transform(_runs(words, S), lambda r: F.xxhash64(*(r[str(i)] for i in range(S))))

        def at_an_edge(r: Column) -> Column:
            smallest = F.least(*(r[str(i)] for i in range(inner)))
            return (r["0"] == smallest) | (r[str(inner - 1)] == smallest)

        def anchor(position: Column, value: Column) -> Column:
            return F.struct(position.alias("position"), value.alias("hash"))

        anchors = _let(hashes, lambda h: F.array_compact(F.transform(_runs(h, inner), lambda r, at: F.when(
            at_an_edge(r), anchor(at, F.xxhash64(*(r[str(i)] for i in range(inner))))
        ))))
        return _let(anchors, lambda a: F.when(F.size(a) > 0, a).otherwise(
            F.array(anchor(F.lit(0), F.xxhash64(F.array_join(words, " "))))
        ))

    return _let(F.split(F.trim(text, F.lit(BLANKS)), r"\s+"), chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have, from 0 to 1."""
    return F.size(F.array_intersect(a["hash"], b["hash"])) / F.size(F.array_union(a["hash"], b["hash"]))


def as_text(fingerprint: Column) -> Column:
    """The hashes of a fingerprint as hexadecimal numbers joined by blanks."""
    return F.array_join(F.transform(fingerprint["hash"], F.hex), " ")


def with_next_text(rows: DataFrame) -> DataFrame:
    """Add `next_text`, the text of the next larger id, and of the smallest for the largest.

    `rows` has `doc_id`, whole numbers without repeats or nulls, and `text`.  The range of
    the ids is cut into blocks, and a window reads each in order.  The first document of a
    block also goes to the end of the block before, so no window spans more than a block.
    """
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    blocks = min(MOST_BLOCKS, max(1, -(-count // BLOCK_ROWS)))
    width = max(1, -(-((high or 0) - (low or 0) + 1) // blocks))
    block = F.floor((F.col("doc_id") - F.lit(low or 0)) / width)
    order = Window.orderBy("block")  # over a row per block
    firsts = rows.groupBy(block.alias("block")).agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("also"),
    )
    placed = rows.join(F.broadcast(firsts), "doc_id", "left").select(  # MOST_BLOCKS rows at most
        "doc_id", "text", F.posexplode(F.array_compact(F.array(block, "also"))).alias("guest", "block")
    )
    following = F.lead("text").over(Window.partitionBy("block").orderBy("guest", "doc_id"))
    return placed.withColumn("next_text", following).where("guest = 0").select("doc_id", "text", "next_text")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and the next document.

    The edited copy has the last quarter replaced by as many characters from the start of
    the next document, in the order of the ids.  Returns `doc_id`, `n_chars`, `edited`,
    `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next`.  Null and empty
    texts equal each other.  Rows without an id are left out, and ids must not repeat.
    """
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        with_next_text(id_and_text(docs, id_col, text_col).where("doc_id is not null"))
        .select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"),
                syncmers(F.col("text")).alias("fingerprint"), syncmers(edited).alias("edited_fingerprint"),
                syncmers(F.col("next_text")).alias("next_fingerprint"))
        .select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document.

    `positions` and `edited_positions` have the word at which each anchor begins.
    """
    return compare_with_next(read_corpus(spark, root)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
        F.col("fingerprint.position").alias("positions"), F.col("edited_fingerprint.position").alias("edited_positions"),
    )
