"""Mined hard negatives equal a search of every row for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def every_row(rows: list[tuple], anchor_ids: set, positives: int = 5, negatives: int = 10) -> list[tuple]:
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = label, [math.floor(256 * x) for x in v]
    out = []
    for a in sorted(anchor_ids & set(usable)):
        label, anchor = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in usable.items() if i != a and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(i, n) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(hard, 1)]
    return sorted(out)


def mined(df, **settings):
    return sorted(map(tuple, H.hard_negatives(df, F.col("vec_id") % 7 == 0, **settings).collect()))


@pytest.mark.parametrize("factor", [1.0, 100_000.0])
def test_equals_search_of_every_row(spark, monkeypatch, factor):
    """Also with several blocks of anchors, and with components whose products need all 64 bits."""
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(H, "ROWS_AT_ONCE", 50)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((5, 8))
    rows = [(i, [float(x) * factor for x in centres[i % 5] + 0.3 * draw.standard_normal(8)], int(draw.integers(3)), "clash") for i in range(400)]
    rows += [(500 + i, rows[7][1], 1, None) for i in range(30)]  # ties
    rows += [(700, None, 1, ""), (707, [], 1, ""), (714, [float("inf")] * 8, 1, ""), (721, rows[0][1], None, ""), (728, [None] * 8, 1, "")]
    rows += [(735, [1.0, 2.0], 1, ""), (736, [1.0, 1.0], 1, ""), (737, [1.0, 0.5], 2, ""), (None, rows[0][1], 1, ""), rows[7], rows[7]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = every_row(rows, {i for i, *_ in rows if i is not None and i % 7 == 0})
    assert len(want) > 1000 and mined(df) == want


def test_bounds_spare_far_rows(spark):
    """Rows far below an open range are passed over: only near the tree's root is every row scored."""
    points = np.array([[0.0, 0.0], [0.0, 10.0], [1.0, 10.0], [0.0, 12.0]])
    parent, length, order = H.spanning_tree(points)
    assert parent.tolist() == [-1, 0, 1, 1] and length.tolist() == [0, 10, 1, 2] and order[:2] == [0, 1]
    best = H.BestRows([(10, 20), (50, 60)], 1)
    least, most = np.array([0.0, 0.0, 21.0, 61.0]), np.array([9.0, 10.0, 49.0, 70.0])
    assert best.open_to(least, most).tolist() == [False, True, False, False]
    best.add(np.array([5, 4]), np.array([15, 15]))
    assert best.found[0][0].tolist() == [4] and not best.open_to(np.array([0.0]), np.array([14.0]))[0]


def test_no_anchor_or_row(spark):
    df = spark.createDataFrame([(1, [1.0], 1, ""), (7, [1.0], 1, ""), (8, [0.5], 2, "")], SCHEMA)
    assert mined(df) == [(7, 1, 1, 8, 65536, 32768)]
    assert mined(df.where("vec_id != 7")) == [] and mined(df.limit(0)) == []
