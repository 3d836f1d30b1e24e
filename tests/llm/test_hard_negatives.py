"""Hard negatives against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import hard_negatives
from panelspark.llm.hard_negatives import Block, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows):
    whole = {}
    for i, vector, label in rows:
        if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = [math.floor(256 * float(np.float32(x))) for x in vector], label
    found = set()
    for a, (anchor, label) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (v, other) in whole.items() if i != a)
        for s, p, _ in [row for row in scored if row[2] == label][:5]:
            fit = [(n, t) for t, n, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            found |= {(a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(fit[:10], 1)}
    return found


@pytest.mark.parametrize("width, size", [(64, 0.1), (5, 1), (70, 900)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width, size):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 150)
    random = np.random.default_rng(width)
    rows = [(i, (random.normal(size=width) * size).tolist(), int(random.integers(3))) for i in range(600)]
    rows[20:60] = [(i, rows[20][1], i % 3) for i in range(20, 60)]  # one vector many times
    rows[3:9] = [(3, None, 1), (4, [None] * width, 1), (5, [math.nan] * width, 1), (6, [math.inf] * width, 1), (7, [0.0] * width, 1), (8, rows[8][1], None)]
    rows[100] = (100, [0.5], 1)
    table = spark.createDataFrame([(*row, "kept") for row in rows + rows[:30]], SCHEMA)
    found = [tuple(row) for row in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_intervals_hold_every_score():
    random = np.random.default_rng(1)
    vectors = np.floor(random.normal(size=(3000, 64)) * 32)
    vectors[:5] = 0
    block = Block(np.arange(3000), np.zeros(3000), vectors)
    for anchor in vectors[::100]:
        estimate, off = block.intervals(anchor)
        assert (np.abs(vectors @ anchor - estimate) <= off).all()


def test_no_embeddings_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
