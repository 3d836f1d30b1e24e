"""Join documents whose sets of word shingles are alike, by parity sketches.

A parity sketch flips one bit per shingle.  Two sketches differ in at most as many bits
as the sets differ in shingles, so sketches far apart rule a pair out.

To find pairs without comparing all, a sketch is cut into chunks, more of them than the
sets of a linked pair can differ in.  Some chunks of a linked pair are then equal.  A
chunk is kept as the exclusive-or of its shingles' hashes, which tells more than a few
bits.  Not every chunk need be looked up: when a document can differ from a partner in d
shingles, its d + 1 fullest chunks are enough.  For the equal chunks are at least m - d
of m; leaving out fewer than that many of the emptiest can't leave out the fullest equal
one, in either document.  The number of chunks depends on the size of a set, so sizes
fall into bands, and a document near the upper end of its band is also looked up in the
next.

Documents with a chunk in common meet at the one with the smallest id.  There, sketches
rule out most pairs and the shingles decide the rest.  Documents that are linked already
are not compared again, and only the links that join them are returned.  The groups
around a document are divided into blocks when they are large, so no task holds more
than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.corpus import id_and_text, join_listed, read_corpus, stored
from panelspark.llm.shingles import mix, shingle_sets

#: Texts shingled at once, and members of a group that are compared at once.
TEXTS, BLOCK = 64, 1500
SKETCH_BITS = 2048
BAND_RATIO = 1.5


class Threshold:
    """A least Jaccard similarity of `part` / `whole`, in whole numbers."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole

    def most_apart(self, n: int) -> int:
        """Shingles that a set of size n and a linked one differ in at most."""
        return n * (self.whole - self.part) // self.part

    def band(self, n: int) -> tuple[int, int]:
        """Number and upper end of the band of sizes that n is in."""
        number, end = 0, 2
        while n >= end:
            number, end = number + 1, int(end * BAND_RATIO) + 1
        return number, end

    def bands(self, n: int) -> list[tuple[int, int]]:
        """Bands in which a set of size n can have a partner: each with its number of chunks."""
        number, end = self.band(n)
        found = [(number, end)]
        if n * self.whole // self.part >= end:
            found.append(self.band(end))
        return [(number, (self.most_apart(end) + 1) * 7 // 5 + 1) for number, end in found]

    def chunk_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of the fullest chunks; linked sets have one in common."""
        needed, keys = self.most_apart(len(shingles)) + 1, []
        for number, chunks in self.bands(len(shingles)):
            chunk = shingles % np.uint64(chunks)
            order = np.argsort(chunk, kind="stable")
            used, first = np.unique(chunk[order], return_index=True)
            content = np.bitwise_xor.reduceat(shingles[order], first)
            full = np.diff(first, append=len(chunk))
            if len(used) < needed:
                empty = np.setdiff1d(np.arange(chunks, dtype="u8"), used)
                used, content = np.append(used, empty), np.append(content, np.zeros(len(empty), "u8"))
                full = np.append(full, np.zeros(len(empty), int))
            key = mix(content ^ mix(used + np.uint64(number << 32)))
            keys.append(key[np.lexsort((key, -full))[:needed]])
        return np.concatenate(keys)

    def links(self, ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Links that join all sets which linked pairs connect."""
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        bits = np.zeros(len(sets) * SKETCH_BITS, "u1")
        np.bitwise_xor.at(bits, row * SKETCH_BITS + (np.concatenate(sets) % np.uint64(SKETCH_BITS)).astype(int), 1)
        sketches = np.packbits(bits.reshape(len(sets), -1), axis=1).view("u8")
        group = np.arange(len(sets))
        for i in range(len(sets) - 1):
            rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1, dtype=int)
            near = apart * (self.whole + self.part) <= (sizes[rest] + sizes[i]) * (self.whole - self.part)
            for j in rest[near].tolist():
                if group[j] != group[i]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if self.whole * common >= self.part * (sizes[i] + sizes[j] - common):
                        group[group == group[j]] = group[i]
                        yield int(ids[i]), int(ids[j])


def _shingled(rows: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Size, two hashes and the chunk keys of every document's set."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                sets = shingle_sets(part["text"].to_pylist(), width)
                keys = [threshold.chunk_keys(s).view("i8") if len(s) else np.zeros(0, "i8") for s in sets]
                sums = [np.array([f(mix(s + np.uint64(k))) for s in sets], "u8").view("i8")
                        for k, f in ((1, np.sum), (2, np.bitwise_xor.reduce))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                     pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "keys"],
                )

    return rows.mapInArrow(
        shingle, "doc_id long, n_shingles long, set_sum long, set_xor long, keys array<long>"
    )


def _meetings(keys: DataFrame) -> DataFrame:
    """Who meets where: `at`, the smallest id with a common key, `block` and `doc_id`.

    `keys` has `doc_id` and `key`.  Large groups are cut into blocks, and every two
    blocks meet, so each pair of the group does.
    """
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("at"), F.count("key").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key").select("at", "doc_id").distinct(), "jaccard_join")
    blocks = members.groupBy("at").agg(F.ceil(F.count("doc_id") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return members.join(blocks, "at").select("at", "doc_id", own.alias("own"), other).select(
        "at", "doc_id", F.concat_ws(":", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    )


def near_duplicates(docs: DataFrame, width: int = 5, part: int = 80, whole: int = 100,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents that are linked by a Jaccard similarity of part / whole.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id that links lead
    to.  Words are separated by white space and compared with A to Z in lower case; a
    text of fewer than `width` words is one shingle.  Null and empty texts have none and
    stay alone.  Ids are whole numbers without repeats or nulls.
    """
    threshold = Threshold(part, whole)
    rows = id_and_text(docs, id_col, text_col)
    shingled = stored(_shingled(rows, width, threshold), "jaccard_join")
    # Documents with equal sets count as one, the first of them.
    equal = shingled.where("n_shingles > 0").groupBy("set_sum", "set_xor").agg(F.min("doc_id").alias("first"))
    equal = stored(equal, "jaccard_join")
    keys = (
        shingled.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("keys").alias("key"))
    )

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        found = list(threshold.links(group["doc_id"].to_numpy(), shingle_sets(group["text"].to_pylist(), width)))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    meetings = stored(_meetings(keys), "jaccard_join")
    links = join_listed(rows, meetings, "doc_id").groupBy("at", "block").applyInArrow(verify, "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "first")
    classes = equal.join(joined, "first", "left").select(
        "set_sum", "set_xor", F.coalesce("component", "first").alias("component")
    )
    return shingled.select("doc_id", "n_shingles", "set_sum", "set_xor").join(
        classes, ["set_sum", "set_xor"], "left"
    ).select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all documents, on four words and a similarity of 0.85."""
    return near_duplicates(read_corpus(spark, root), width=4, part=85, whole=100)
