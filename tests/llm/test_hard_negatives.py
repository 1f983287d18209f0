"""Hard negatives against all pairs; all vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ergolab.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>"


def brute_force(rows):
    out = []
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, k) for i, k, y in rows if i != a and len(y) == len(x))
        positives = [(i, -s) for s, i, k in scored if k == label][:5]
        for positive, p in positives:
            hard = [(i, -s) for s, i, k in scored if k != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, rank, i, int(p), int(s)) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.RandomState(1)
    centres = rng.randint(-9, 10, (4, 7))
    vectors = centres[rng.randint(0, 4, 400)] + rng.randint(-3, 4, (400, 7))
    out = [(i, int(k), v.astype(float).tolist()) for i, (k, v) in enumerate(zip(rng.randint(0, 5, 400), vectors))]
    # Ties, vectors without direction and vectors of other lengths.
    out += [(i, i % 3, [4.0] * 7) for i in range(500, 560)] + [(600 + i, i % 2, [0.0] * 7) for i in range(11)]
    return out + [(700 + i, i % 2, [float(i)] * 3) for i in range(21)] + [(800, 1, []), (801, 0, [])]


@pytest.mark.parametrize("row_block", [4096, 16])
def test_negatives_equal_all_pairs(spark, monkeypatch, rows, row_block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", row_block)
    monkeypatch.setattr(hard_negatives, "FIRST_SHARE", 3)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_unusable_rows_take_no_part(spark):
    odd = [(None, 1, [1.0]), (1, None, [1.0]), (2, 1, None), (3, 1, [None]), (4, 1, [float("nan")]), (5, 1, [float("inf")])]
    df = spark.createDataFrame([*odd, (6, 1, [2.0]), (6, 1, [2.0])], SCHEMA)
    assert [tuple(r) for r in hard_negatives.usable_points(df).collect()] == [(6, 1, [2.0])]
    assert hard_negatives.mine(df.limit(0), F.col("id") > 0).count() == 0
