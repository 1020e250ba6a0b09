"""Hard negatives equal those found by comparing every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import hard_negatives as module
from vigia.llm.hard_negatives import hard_negatives, product

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank int"


def brute_force(rows):
    kept = {}
    for vec, embedding, label, *_ in rows:
        if vec is not None and label is not None and embedding is not None and all(x is not None and math.isfinite(x) for x in embedding):
            row = (label, [math.floor(float(np.float32(x)) * 256) for x in embedding])
            kept[vec] = min(kept.get(vec, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1], strict=False))
    found = []
    for anchor in (v for v in kept if v % 10 == 0):
        others = sorted((-score(anchor, v), v) for v in kept if v != anchor)
        for up, positive in [x for x in others if kept[x[1]][0] == kept[anchor][0]][:5]:
            hard = [(s, v) for s, v in others if kept[v][0] != kept[anchor][0] and 80 * -up <= 100 * -s <= 100 * -up][:5]
            found += [(anchor, positive, rank, v, -up, -s) for rank, (s, v) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 95), (100, 65, 257), (64, 1, 64)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(2)
    m, k, n = shape
    for largest in (2**8, 2**28):
        a, b = rng.integers(-largest, largest, (m, k)), rng.integers(-largest, largest, (k, n))
        assert (product(a, b) == a @ b).all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 13)
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(9)] for _ in range(4)]
    rows = []
    for vec in range(600):
        label = rng.choice([0, 0, 0, 1, 2, 9])
        around = centres[rng.randrange(4)] if rng.random() < 0.5 else centres[label % 4]
        rows.append((vec, [round(x + rng.uniform(-0.2, 0.2), 1) for x in around], label, "x", vec))  # rounded, so that many scores tie
    nan, inf = float("nan"), float("inf")
    rows += [(None, rows[0][1], 1, "x", 0), (1000, None, 1, "x", 0), (1010, rows[3][1], None, "x", 0), (1020, [nan] * 9, 1, "x", 0), (1030, [inf] * 9, 1, "x", 0),
             (1040, [None] * 9, 1, "x", 0), (1050, [], 1, "x", 0), (1060, rows[5][1][:4], 0, "x", 0), (1070, rows[5][1], 77, "x", 0), (20, rows[8][1], 1, "x", 0), *rows[:30]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in found) == expected
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
