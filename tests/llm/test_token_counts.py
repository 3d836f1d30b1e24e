"""Token counts against the tokenizer's own.  All texts are made up for the tests."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from panelspark.llm import token_counts


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", " \n", "The same words, the SAME words.", "<|endoftext|> a<|endoftext|>b", "É\x1cé\x85x　y z", "x" * 5000, "word " * 30_000, "don't 12,5 \U0001f600"]
    table = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(None, "No id", "kept")], "doc_id long, text string, n_bytes string")
    found = {row["doc_id"]: (row["n_bytes"], row["n_tokens"]) for row in token_counts.count_tokens(table, path).collect()}
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert found == expected | {None: (5, len(library.encode("No id", add_special_tokens=False)))}
    assert token_counts.count_tokens(table.where("false"), path).count() == 0
