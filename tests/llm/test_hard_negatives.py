"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm import hard_negatives


def plain_search(rows, anchors, scale, positives=5, negatives=10):
    rows = [(i, label, np.floor(np.array(v) * scale).astype(int)) for i, label, v in rows
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(v[:len(vector)] @ vector[:len(v)]), i, other == label) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            held = [(-n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(held, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with many ties, one very common vector, repeated ids and unusable rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 3), [float(x) for x in np.round(centres[i % 4] + rng.normal(size=6) / 3, 1)]) for i in range(300)]
    rows += [(1000 + i, i % 2, [1.0, 0.5, 0.0, 0.0, 0.0, 0.25]) for i in range(200)]
    rows += [(7, 0, rows[7][2]), (7, 1, rows[8][2]), (2000, 1, [0.0] * 6), (2001, 9, [1.0] * 6), (2002, 1, [1.0, 2.0])]
    return rows + [(3000, None, [1.0] * 6), (3001, 1, None), (3002, 1, [float("nan")] * 6), (3003, 1, [None] * 6),
                   (None, 1, [1.0] * 6)]


@pytest.mark.parametrize(("block", "group"), [(hard_negatives.BLOCK_VECTORS, hard_negatives.ANCHOR_GROUP), (40, 3)])
def test_negatives_equal_a_plain_search(spark, vectors, monkeypatch, block, group):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_GROUP", group)
    anchors = {0, 10, 11, 12, 13, 1000, 1001, 2000, 2001, 2002, 3000}
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id").isin(*anchors), scale=10)
    assert sorted(map(tuple, found.collect())) == plain_search(vectors, anchors, 10)


def test_empty_table_and_table_without_anchors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).count() == 0
