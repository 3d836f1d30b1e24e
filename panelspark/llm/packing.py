"""Pack documents into training sequences of several lengths.

Each document is cut into whole windows of the longest length.  What is left of it
goes to a tier by its size: the shortest length that holds it.  The tiers are packed
from the longest down.  The gap beside a long remainder is filled from the shorter
tiers, with whole remainders while they fit and a cut one at the end, so sequences
come out full.  The few tokens left at the end of a block are cut at powers of two.

Sequences of one length form step groups with equal numbers of tokens, so that every
training step has one shape and the same amount of work.

Blocks are packed where they are read.  Nothing is shuffled, and memory depends on
the size of a block alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.bpe import parse_ranks
from panelspark.llm.corpus import id_and_text, read_corpus
from panelspark.llm.words import SPLIT_PATTERN, WordMemo

#: Sequence lengths, each a power of two.
TIERS = (1024, 512, 256, 128, 64)
#: Tokens in a step group.
STEP_TOKENS = 32768
#: A block is packed once it holds this many bytes of ids.
BLOCK_BYTES = 16 << 20
#: The id that ends every document.
END = (0).to_bytes(4, "little")

Piece = tuple[int, int, int]  # document, its ids before the piece, length


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> Iterator[list[Piece]]:
    """Cut documents of the given lengths into sequences, none of which needs padding."""
    longest = tiers[0]
    shelves: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def shelve(doc: int, start: int, length: int) -> None:
        shelves[min(t for t in tiers if t >= length)].append((doc, start, length))

    for doc, length in enumerate(lengths):
        windows = length - length % longest
        for start in range(0, windows, longest):
            yield [(doc, start, longest)]
        if length > windows:
            shelve(doc, windows, length - windows)

    for tier in tiers:
        while shelves[tier]:
            sequence = [shelves[tier].pop()]
            room = tier - sequence[0][2]
            while room:
                whole = next((t for t in tiers if t <= room and shelves[t]), None)
                source = whole or next((t for t in reversed(tiers) if shelves[t]), None)
                if source is None:
                    break
                doc, start, length = shelves[source].pop()
                taken = min(length, room)
                sequence.append((doc, start, taken))
                if taken < length:
                    shelve(doc, start + taken, length - taken)
                room -= taken
            yield from _cut_at_powers(sequence) if room else [sequence]


def _cut_at_powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Divide pieces into sequences whose lengths are the powers of two in their sum."""
    left = sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            taken = min(length, room)
            sequence.append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            room -= taken
        yield sequence


@lru_cache(maxsize=2)
def _worker_memo(ranks: bytes) -> WordMemo:
    """An encoder with its memo, kept by a worker process from task to task."""
    encoding = tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={}
    )
    return WordMemo(encoding.encode_ordinary)


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode all documents and pack them into sequences.

    Returns a row per piece: `doc_id`, `start` (ids of the document before the piece),
    `length`, `ids` (packed little-endian 32-bit numbers), `doc_tokens`, `sequence_id`,
    `offset` (where the piece begins in its sequence), `sequence_tokens` and
    `step_group`.  Each document ends with the id 0, so a null or empty text is one id
    long.  An empty table gives no rows; rows that repeat an id are packed each.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    rows = id_and_text(docs, id_col, text_col)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_group"]
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "long", "long", "binary", *["long"] * 5]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _worker_memo(ranks)
        base = TaskContext.get().partitionId() << 32
        sequences, groups, filled = base, base, {}

        def packed(ids: list, encoded: list[bytes]) -> pa.RecordBatch:
            nonlocal sequences, groups
            columns: list[list] = [[] for _ in range(9)]
            for sequence in pack_lengths([len(e) // 4 for e in encoded]):
                size = sum(length for _, _, length in sequence)
                group, tokens = filled.get(size, (None, STEP_TOKENS))
                if tokens + size > STEP_TOKENS:
                    group, tokens, groups = groups, 0, groups + 1
                filled[size] = group, tokens + size
                offset = 0
                for doc, start, length in sequence:
                    part = encoded[doc][4 * start : 4 * (start + length)]
                    row = (ids[doc], start, length, part, len(encoded[doc]) // 4, sequences, offset, size, group)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequences += 1
            types = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        ids, encoded, size, id_type = [], [], 0, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                encoded.append(memo.pack(text.as_py()) + END)
                size += len(encoded[-1])
                if size >= BLOCK_BYTES:
                    yield packed(ids, encoded)
                    ids, encoded, size = [], [], 0
        if ids:
            yield packed(ids, encoded)

    return rows.mapInArrow(pack, schema)


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in their training sequences, with a checksum of their ids.

    `tokenizers` is the folder of vocabulary files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_corpus(spark, root), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step_group",
    )
