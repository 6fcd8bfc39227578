"""Mining in blocks against a plain search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.llm import hard_negatives as module
from marketpulse.llm.hard_negatives import hard_negatives, product


def plain_negatives(rows, is_anchor):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 129), (33, 64, 200), (0, 5, 3), (40, 0, 40), (128, 128, 128)])
def test_product(shape):
    m, k, n = shape
    rng = np.random.default_rng(1)
    for size in (5, 1 << 20, 1 << 40):  # sums of the largest wrap around, as they do in numpy
        a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
        assert (product(a, b) == a @ b).all()


@pytest.mark.parametrize("blocks", [(4096, 65536), (7, 7)])
def test_table(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "BLOCK_ROWS", blocks)
    monkeypatch.setattr(module, "TILE", (5, 30))
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(3)]
    rows = [(i, [round(x + rng.gauss(0, 0.2), 1) for x in centres[i % 3]], rng.choice((i % 3, 0))) for i in range(240)]
    rows += [(i + 1000, *rows[30][1:]) for i in range(60)]  # many equal rows, so many ties
    rows += [(2000, None, 1), (2010, [0.1, None, 0.2], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 0), (2040, [0.3] * 6, None),
             (2050, [], 1), (2060, [0.9, 0.4], 2), (2070, [0.5] * 9, 0)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<float>, label int, anchor_block int")
    got = [tuple(r) for r in hard_negatives(df, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame([(1, [0.5], 1), (10, [1e30], 1)], "id long, vector array<double>, label int")
    assert hard_negatives(df.where("id < 0"), F.col("id") % 10 == 0).collect() == []
    assert hard_negatives(df, F.col("id") % 10 == 0).collect() == []
