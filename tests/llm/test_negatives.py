import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import negatives

SCHEMA = "vec_id long, label int, vector array<long>"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, is_anchor):
    """All scores of all pairs, sorted."""
    found = []
    for i, label, x in rows:
        if is_anchor(i):
            scores = sorted((-int(np.dot(x, y)), j, other) for j, other, y in rows if j != i)
            for p, positive in [(-s, j) for s, j, other in scores if other == label][:5]:
                fits = [(j, -s) for s, j, other in scores if other != label and 50 * p <= -100 * s <= 95 * p][:3]
                found += [(i, positive, r + 1, j, p, s) for r, (j, s) in enumerate(fits)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert got.columns == COLUMNS
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("scale", [60, 2**27])
def test_equals_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "BLOCK", 300)
    monkeypatch.setattr(negatives, "ANCHORS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    rows = [(i, i % 3, [int(v) for v in np.floor(scale * (centres[i % 4] + rng.normal(size=12) / 3))]) for i in range(240)]
    rows += [(i, i % 2, rows[0][2]) for i in range(240, 300)]  # many equal vectors: ties go to the smaller id
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(want) > 300 and mined(spark, rows) == want


def test_odd_rows(spark):
    rows = [(0, 1, [4, 4]), (1, 1, [4, 3]), (2, 2, [3, 3]), (2, 2, [3, 3])]
    odd = [(3, None, [3, 3]), (4, 2, None), (6, 2, [3, None]), (7, 2, []), (8, 2, [3, 3, 3])]
    assert mined(spark, rows + odd) == [(0, 1, 1, 2, 28, 24)]
    assert mined(spark, []) == [] and mined(spark, rows[:1]) == []
    assert mined(spark, [(0, 1, [1, 1]), (1, 1, [-1, -1]), (2, 2, [-1, 0])]) == []  # negative scores have no share
