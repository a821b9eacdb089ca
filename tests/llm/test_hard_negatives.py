"""Hard negatives against plain search over made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from invigil.llm import hard_negatives
from invigil.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, is_anchor, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for p, j, other in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(i, j, n, k, -p, -s) for n, (s, k, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(7)
    centres = r.normal(0, 0.12, (6, 70))
    rows = [(i, (centres[i % 6] + r.normal(0, 0.1, 70)).tolist(), i // 6 % 4, "r") for i in range(1500)]
    rows += [(2000 + i, rows[0][1], i % 2, "r") for i in range(200)]  # one vector very often
    rows += [(3000, None, 1, "r"), (3010, rows[1][1], None, "r"), (3020, [None, 0.1], 1, "r"), (3030, [float("nan")], 1, "r"),
             (3040, [float("-inf")], 1, "r"), (3050, [], 1, "r"), (3060, [0.5], 1, "r"), (3070, [-0.5] * 70, 9, "r"), (3080, [0.3] * 5, 1, None)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("at_once", [1 << 14, 40])
def test_hard_negatives_equal_a_plain_search(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_intervals_hold_the_product(rows):
    r = np.random.default_rng(5)
    vectors = r.integers(-300, 300, (50, 128))
    codes, bounds = hard_negatives._encode(vectors)
    anchors = hard_negatives.Anchors(np.arange(50), np.zeros(50), vectors)
    anchors.prepare()
    low, high = anchors.intervals(slice(0, 50), codes.view(np.uint64), bounds)
    products = vectors @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    assert (high - low).mean() < 0.5 * np.diag(products).mean()


def test_too_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    pair = [(0, [1.0, 0.0], 1, None), (1, [1.0, 0.0], 1, None), (2, [0.5, 0.0], 2, None)]
    found = mine_hard_negatives(spark.createDataFrame(pair, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(f) for f in found] == [(0, 1, 1, 2, 65536, 32768)]
