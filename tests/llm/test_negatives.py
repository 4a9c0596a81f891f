"""Hard negatives against a plain reading of their definition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, score string, id long"


def plain(rows, is_anchor):
    kept = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in kept.items()}
    out = []
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in whole.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(n, i) for n, i, own in ranked if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 22, 40])
def test_hard_negatives(spark, block):
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(3, 6))
    rows = [(i, int(rng.integers(3)), (middle[i % 3] + rng.normal(size=6) / 4).tolist(), "clash", -i) for i in range(90)]
    rows += [(100 + i, i % 3, middle[0].tolist(), "clash", 0) for i in range(30)]  # equal vectors, hence ties
    rows += [(200, 1, None, "", 0), (201, None, [1.0], "", 0), (202, 1, [math.nan, 1.0], "", 0), (203, 1, [None], "", 0),
             (None, 1, [1.0], "", 0), (204, 1, [math.inf], "", 0), (205, 1, [], "", 0), (206, 2, [1.0, 2.0], "", 0), rows[3],
             (3, 2, middle[1].tolist(), "", 0)]
    table = spark.createDataFrame(rows, ROWS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, block=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == want


def test_tables_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 5 == 0).collect() == []
    one = spark.createDataFrame([(5, 1, [1.0], "", 0), (6, 1, [1.0], "", 0)], ROWS)
    assert hard_negatives.hard_negatives(one, F.lit(False)).collect() == []
    assert hard_negatives.hard_negatives(one, F.lit(True)).collect() == []


@pytest.mark.parametrize("size", [1, 300, 1 << 22, 1 << 40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-size, size + 1, (7, 20)), rng.integers(-size, size + 1, (33, 20))
    a, b = (x.astype(object) if size > 1 << 24 else x for x in (a, b))
    want = [[max(-hard_negatives.HIGHEST, min(hard_negatives.HIGHEST, sum(int(x) * int(y) for x, y in zip(p, q)))) for q in b]
            for p in a]
    assert hard_negatives.inner_products(a, b).tolist() == want
