"""Count the tokens of texts without encoding their frequent words again and again.

The tokenizer drops white space, and no token reaches across it, so the count of a
text is the sum over its words.  Most words of a corpus are a few thousand different
ones.  Their counts are looked up in a table that every task gets; any other word is
encoded once by the worker that meets it, which then remembers its count.  Words are
never shuffled.

The table only saves time: counts are the same whatever words it holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.corpus import id_and_text, read_corpus

#: Words in the table that all tasks get, and the most characters that such a word has.
TABLE_WORDS, TABLE_CHARS = 10_000, 32
#: Words that a task's sketch of frequencies tells apart, and groups in which sketches are merged first.
SKETCH_WORDS, SKETCH_GROUPS = 16_384, 256
#: Other words that a worker remembers before it starts afresh, and the most characters of each.
MEMO_WORDS, MEMO_CHARS = 1_000_000, 64

#: Characters that Python takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")


def split_words(text: str) -> list[str]:
    """The parts of a text between white space."""
    if any(map(text.__contains__, _SEPARATORS)):
        return [word for word in _SPACE.split(text) if word]
    return text.split()


def frequent_words(texts: DataFrame) -> list[str]:
    """About the most frequent words of all texts, found by merging sketches of bounded size."""
    words = texts.select(
        (F.spark_partition_id() % SKETCH_GROUPS).alias("sketch_group"), F.explode(F.split("text", " ")).alias("word")
    ).where(F.length("word").between(1, TABLE_CHARS))
    top = (
        words.groupBy("sketch_group")
        .agg(F.expr(f"approx_top_k_accumulate(word, {SKETCH_WORDS})").alias("sketch"))
        .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_WORDS})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {TABLE_WORDS})")).alias("top"))
    )
    return [row.item for row in top.select("top.item").collect()]


class WordCounts(dict):
    """Token counts of words: a fixed table first, then a memo of bounded size."""

    def __init__(self, tokenizer: Tokenizer, table: dict[str, int]):
        super().__init__(table)
        self.tokenizer, self.table = tokenizer, table

    def __missing__(self, word: str) -> int:
        count = len(self.tokenizer.encode(word, add_special_tokens=False))
        if len(word) <= MEMO_CHARS:
            if len(self) >= len(self.table) + MEMO_WORDS:
                self.clear()
                self.update(self.table)
            self[word] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, split_words(text)))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its file, set to return every token of a text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _worker_counts(definition: str, words: str, lengths: bytes) -> WordCounts:
    """The counts that a worker process keeps from task to task."""
    table = dict(zip(words.split(" "), np.frombuffer(lengths, "u1").tolist())) if words else {}
    return WordCounts(load_tokenizer(definition), table)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: `doc_id`, `n_bytes` and `n_tokens`.

    The tokenizer must split texts at white space and drop it.  Special tokens written
    out in a text count as the tokenizer takes them.  A null or empty text has no bytes
    and no tokens; a row without an id is counted like any other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    texts = id_and_text(docs, id_col, text_col)
    tokenizer, words = load_tokenizer(definition), frequent_words(texts)
    lengths = bytes(len(e) for e in tokenizer.encode_batch(words, add_special_tokens=False))
    shared = docs.sparkSession.sparkContext.broadcast((definition, " ".join(words), lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _worker_counts(*shared.value)
        for batch in batches:
            n_tokens = pa.array([counts.of(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of all documents, and whether the tokens exceed a model's context.

    `tokenizers` is the folder of vocabulary files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_corpus(spark, root), os.path.join(folder, "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
