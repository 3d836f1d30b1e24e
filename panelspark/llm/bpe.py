"""Byte-level BPE encoding in linear time, and decoding.

Merging pairs step by step takes quadratic time on long pieces.  The encoder here
goes over a piece from left to right instead.  At each place it takes the longest
token that fits, and steps back to a shorter one where the choice cannot be part
of the merged result.  A row of tokens is that result exactly if every two
neighbours are compatible, that is, if merging the bytes of the two gives back the
two.  Compatibility is remembered, and a place from which no way leads on is not
tried again, so the time is linear in the length.

The tokens are found by an automaton over texts, not bytes, so each byte stands as
the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.corpus import id_and_text, read_corpus
from panelspark.llm.words import SPLIT_PATTERN, WordMemo

#: Neighbours whose compatibility is remembered before the memo starts afresh.
MEMO_PAIRS = 500_000
#: Documents encoded before their ids are handed on, which bounds a worker's memory.
BLOCK_DOCS = 256


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BytePairEncoder:
    """Encode and decode by a table of ranks; a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.tokens = ahocorasick.Automaton()
        # A token that merging never produces can only be a whole piece, which encode() looks up.
        merged = {token for token in self.ids if self._merge(token) == [token]}
        for token in merged:
            self.tokens.add_word(token, (len(token) - 1, token))
        self.tokens.make_automaton()
        self.shorter = {
            token: next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in merged), "")
            for token in merged
        }

    def _merge(self, piece: str) -> list[str]:
        """Merge the adjacent pair of lowest rank until no pair is a token."""
        parts, none = list(piece), len(self.ids)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens stay apart when their bytes are merged together."""
        if len(self.compatible) >= MEMO_PAIRS:
            self.compatible.clear()
        fit = self.compatible[pair] = self._merge(pair[0] + pair[1]) == [*pair]
        return fit

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece of text, as repeated merging gives them."""
        text = piece.decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        size, shorter, known = len(text), self.shorter, self.compatible
        untried = [""] * size + ["end"]  # at each place, the longest token not yet tried
        for end, (back, token) in self.tokens.iter(text):
            untried[end - back] = token
        row: list[str] = []
        at, before = 0, ""
        while at < size:
            token = untried[at]
            while token:
                if untried[at + len(token)]:
                    pair = before, token
                    fit = not before or known.get(pair)
                    if fit or fit is None and self._fit(pair):
                        break
                token = shorter[token]
            if token:
                untried[at] = shorter[token]
                row.append(token)
                at += len(token)
                before = token
            else:
                untried[at] = ""
                at -= len(row.pop())
                before = row[-1] if row else ""
        return [self.ids[token] for token in row]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _worker_encoder(ranks: bytes) -> tuple[BytePairEncoder, WordMemo]:
    """An encoder and its memo, kept by a worker process from task to task."""
    encoder = BytePairEncoder(parse_ranks(ranks))
    pieces = regex.compile(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        return [i for piece in pieces.findall(text) for i in encoder.encode(piece.encode())]

    return encoder, WordMemo(encode)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns `doc_id`, `ids` (array of int) and `decoded`, the bytes that the ids stand
    for.  A null or empty text has no ids.  Special tokens are ordinary text.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memo = _worker_encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                block = batch.slice(at, BLOCK_DOCS)
                packed = [memo.pack(text) for text in block["text"].to_pylist()]
                ids = np.frombuffer(b"".join(packed), "<i4")
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype("i4")
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes.

    `tokenizers` is the folder of vocabulary files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_corpus(spark, root), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
