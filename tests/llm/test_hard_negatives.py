"""Hard negatives against plain Python, on made-up vectors with equal scores, gaps and odd parts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row string, anchor string, slice string"


def vectors():
    """Made-up vectors around a few centres: copies, negative and zero scores, missing and undefined parts."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        vector = [x + rng.uniform(-0.4, 0.4) for x in rng.choice(centres)]
        rows.append((i, vector, rng.choice([0, 1, 2, None] if i % 9 == 0 else [0, 1, 2])))
    rows += [(400 + i, rows[20][1], i % 3) for i in range(40)] + [(450 + i, [0.0] * 6, 1) for i in range(5)]
    rows += [(500, None, 1), (501, [None] * 6, 1), (502, [math.nan] * 6, 1), (503, [math.inf] * 6, 1), (504, [], 2),
             (505, [0.5, 0.5], 0), (None, [1.0] * 6, 0), rows[7], rows[10]]
    return rows


def expected(rows, every):
    known = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for anchor in (i for i in known if i % every == 0):
        label, own = known[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, (l, v) in known.items() if i != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and 50 * -high <= 100 * -s[0] <= 95 * -high][:3]
            found += [(anchor, positive, rank, i, -high, -score) for rank, (score, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 50])
def test_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "ROW_SLICE", block)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", block)
    rows = vectors()
    df = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert got and sorted(map(tuple, got)) == expected(rows, 10)
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-90_000, 90_000, (20, 64)), rng.integers(-90_000, 90_000, (30, 64))
    primes = mining.prime_moduli(64, 64 * 90_000 ** 2)
    got = mining.exact_products(mining.residues(left, primes), mining.residues(right, primes), primes)
    assert len(primes) > 3 and np.array_equal(got, left @ right.T)
