"""Mine hard negatives: rows of another label that score almost as well as a true match.

Vectors are compared through one-bit codes.  A vector is turned by some random rotations,
and only the signs of its components are kept.  Beside the signs lies how well the vector
they stand for aligns with the true one.  Popcounts of the signs against the bits of an
anchor estimate the score.  What the code misses is at a right angle to it, so by Cauchy
and Schwarz its share of the score has a bound.  Only rows whose interval reaches the best
ones found are scored, in whole numbers, so results are exact.

Rows are dealt into blocks of bounded size, and the anchors pass each block in a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.corpus import stored

#: Rows in a block: at most, and at least while there are few blocks.
BLOCK_ROWS, LEAST_ROWS, FEW_BLOCKS = 262_144, 2_048, 24
#: Rotations whose signs make a code, and bits of an anchor's components.
ROTATIONS, PLANES = 4, 6
#: Below this length of both vectors, 32-bit floats hold every sum of products exactly.
EXACT_LENGTH = 4096

Found = tuple[np.ndarray, np.ndarray]  # places in the block, scores


@lru_cache(maxsize=4)
def rotations(width: int) -> np.ndarray:
    """Random rotations side by side, for vectors of a width, in multiples of 64 dimensions."""
    size = -(-width // 64) * 64
    random = np.random.default_rng(width)
    turned = [np.linalg.qr(random.normal(size=(size, size)))[0][:width] for _ in range(ROTATIONS)]
    return np.hstack(turned).astype("f4")


def _bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=-1).view("u8")


class Block:
    """Rows in ascending order of id, with their codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.width = ids, labels, vectors.shape[1]
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        small = self.lengths.max(initial=0) < EXACT_LENGTH
        self.vectors = vectors.astype("f4" if small else "i8")
        turn = rotations(self.width)
        codes, self.code_lengths, self.aligned = [], np.empty(len(ids)), np.empty(len(ids))
        for at in range(0, len(ids), 8192):
            part = slice(at, at + 8192)
            signs = vectors[part] @ turn > 0
            meant = np.where(signs, np.float32(1), np.float32(-1)) @ turn.T
            self.code_lengths[part] = np.maximum(np.linalg.norm(meant, axis=1), 1e-9)
            scale = np.maximum(self.lengths[part], 1e-9) * self.code_lengths[part]
            self.aligned[part] = np.clip((meant * vectors[part]).sum(axis=1) / scale, -1, 1)
            codes.append(_bits(signs))
        self.codes = np.ascontiguousarray(np.vstack(codes).T)
        self.ones = np.bitwise_count(self.codes).sum(axis=0, dtype="i8")
        self.missed = np.sqrt(1 - self.aligned**2)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of all rows with an anchor, and how far each can be off."""
        turned = anchor @ rotations(self.width)
        low = turned.min()
        step = max((turned.max() - low) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((turned - low) / step).astype("u1")
        off = np.linalg.norm(turned - (low + step * levels)) * np.sqrt(len(turned)) / self.code_lengths

        weighted = np.zeros(len(self.ids), "i8")
        for plane in range(PLANES):
            bits = _bits(levels >> plane & 1)
            for word, code in zip(bits, self.codes):
                weighted += np.bitwise_count(code & word).astype("i8") << plane
        signed = 2 * (low * self.ones + step * weighted) - (low * len(levels) + step * levels.sum(dtype="i8"))
        along = signed / self.code_lengths

        length = np.linalg.norm(anchor)
        across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        rounding = 1 + 1e-4 * length * self.lengths
        return self.lengths * self.aligned * along, self.lengths * (self.missed * across + np.abs(self.aligned) * off) + rounding

    def scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products in whole numbers."""
        kind = self.vectors.dtype if np.linalg.norm(anchor) < EXACT_LENGTH else np.dtype("i8")
        return (self.vectors[places].astype(kind, copy=False) @ anchor.astype(kind)).astype("i8")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[Found]:
        """For each window of scores, the allowed rows that score highest in it; ties by id."""
        estimate, off = self.intervals(anchor)
        lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
        places = np.flatnonzero(allowed & (estimate + off >= lowest) & (estimate - off <= highest))
        tried = 16 * count
        if len(places) > tried:  # some promising rows tell what the others must reach
            hopeful = np.where(estimate[places] <= highest, estimate[places], -np.inf)
            first = self.scores(places[np.argpartition(-hopeful, tried)[:tried]], anchor)
            reached = []
            for low, high in windows:
                inside = np.sort(first[(first >= low) & (first <= high)])
                reached.append(inside[-count] if len(inside) >= count else low)
            places = places[(estimate + off)[places] >= min(reached)]
        scores, found = self.scores(places, anchor), []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > count:
                least = np.partition(scores[inside], -count)[-count]
                inside = inside[scores[inside] >= least]
            inside = inside[np.argsort(-scores[inside], kind="stable")][:count]
            found.append((places[inside], scores[inside]))
        return found


def _whole_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors in whole numbers, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = max(int(lengths.max(initial=0)), 1)
    whole = np.zeros((len(column), width))
    whole[np.arange(width) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype("f8"))
    return whole


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors cut or filled up to a width; what is cut meets only zeros."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, count: int, scale: int,
            least: int, most: int) -> DataFrame:
    """The best rows of every block for every anchor and target: `anchor_id`, `target`, `id`, `score`.

    An anchor without `targets` looks for its own label, any other for the other labels,
    between the given percentages of each target's score.
    """
    dealt = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "vector",
        F.lit(None).cast("array<bigint>").alias("targets"),
    ).unionByName(anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "label", "vector", "targets",
    ))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = block = previous = None

        def built() -> Block | None:
            if not held:
                return None
            table = pa.Table.from_batches(held).combine_chunks()
            ids, first = np.unique(table["id"].to_numpy(), return_index=True)
            table = table.take(pa.array(first))
            vectors = _whole_vectors(table["vector"].combine_chunks(), scale)
            return Block(ids, table["label"].to_numpy(), vectors)

        for batch in batches:
            starts = np.asarray(batch["block"]) * 2 + np.asarray(batch["asks"].cast(pa.int32()))
            edges = [0, *(np.flatnonzero(np.diff(starts)) + 1), len(starts)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if part["block"][0].as_py() != number:
                    number, held, block, previous = part["block"][0].as_py(), [], None, None
                if not part["asks"][0].as_py():
                    held.append(part)
                    continue
                if held:
                    block, held = built(), []
                if block is None:
                    continue
                found = []
                vectors = _fitted(_whole_vectors(part["vector"], scale), block.width)
                for anchor_id, label, vector, targets in zip(
                    part["id"].to_pylist(), part["label"].to_pylist(), vectors, part["targets"].to_pylist()
                ):
                    if anchor_id == previous:
                        continue
                    previous, same = anchor_id, block.labels == label
                    if targets is None:
                        allowed, windows = same & (block.ids != anchor_id), [(-np.inf, np.inf)]
                    else:
                        allowed, windows = ~same, [(-(-least * t // 100), most * t // 100) for t in targets]
                    for target, (places, scores) in enumerate(block.best(vector, allowed, windows, count)):
                        found.append((np.full(len(places), anchor_id), np.full(len(places), target, "i4"), block.ids[places], scores))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor_id", "target", "id", "score"]
                    )

    ordered = dealt.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks", "id", "label", "vector")
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return (
        ordered.mapInArrow(search, "anchor_id long, target int, id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    )


def mine_hard_negatives(table: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and each of its best positives.

    The score of two rows is the inner product of their vectors, whose components are
    multiplied by `scale` and rounded down.  An anchor's positives are the other rows of its
    label that score highest.  Its negatives for one of them are the rows of other labels
    that score highest between `least` and `most` percent of the positive.  Equal scores
    are ordered by id.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`.  Ids and labels are whole numbers.  Rows without an id, a label or a
    vector, or with a component that is null or not finite, take no part.  Of rows that
    repeat an id the first by label and vector counts.  A shorter vector is filled up with
    zeros.  Scores must fit a long.  An empty table gives no rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"),
    )
    size = table.count()
    blocks = max(1, -(-size // BLOCK_ROWS), min(size // LEAST_ROWS, FEW_BLOCKS))
    anchors = rows.where("is_anchor")
    limits = blocks, positives, scale, least, most
    matches = (
        _search(rows, anchors.withColumn("targets", F.lit(None).cast("array<bigint>")), *limits)
        .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("matches"))
    )
    matches = stored(matches, "positives")
    asked = anchors.join(matches, F.col("id") == F.col("anchor_id")).withColumn("targets", F.col("matches.score"))
    found = _search(rows, asked, blocks, negatives, scale, least, most)
    match = F.col("matches")[F.col("target")]
    return found.join(matches, "anchor_id").select(
        "anchor_id", match["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        match["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
