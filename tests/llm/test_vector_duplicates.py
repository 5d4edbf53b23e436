"""Near-duplicate vectors equal an all-pairs comparison on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscope.llm import vector_duplicates as D

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def all_pairs(rows: list[tuple], similarity: float) -> list[tuple]:
    """Links and components by comparing every row with every other."""

    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    ids = [r[0] for r in rows]
    partners = [[] for _ in rows]
    for i, (_, v, label, _) in enumerate(rows):
        for j, (_, w, other, _) in enumerate(rows):
            if i != j and usable(v, label) and usable(w, other) and label == other and len(v) == len(w):
                a, b = np.array(v) / max(map(abs, v)), np.array(w) / max(map(abs, w))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= similarity:
                    partners[i].append(j)
    component, changed = list(ids), True
    while changed:
        changed = False
        for i, js in enumerate(partners):
            least = min([component[i], *(component[j] for j in js)])
            changed |= least != component[i]
            component[i] = least
    return sorted((ids[i], len(partners[i]), component[i], component[i] == ids[i]) for i in range(len(rows)))


@pytest.mark.parametrize("tile", [1024, 7])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(D, "TILE", tile)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 16))
    rows = []
    for i in range(160):
        near = centres[i % 6] + draw.standard_normal(16) * (0.07 if i % 4 else 0.7)
        rows.append((i, [float(x) for x in near], i % 2, "clash"))
    rows += [(200 + i, rows[3][1], 1, None) for i in range(20)]  # equal vectors
    rows += [(300, [3 * x for x in rows[3][1]], 1, None), (301, rows[3][1], 0, None), (302, rows[3][1], None, None)]
    rows += [(310, None, 1, ""), (311, [], 1, ""), (312, [0.0] * 16, 1, ""), (313, [float("nan")] * 16, 1, ""), (314, [None] * 16, 1, "")]
    rows += [(320, [1e300, 1e300], 1, ""), (321, [1e-300, 1e-300], 1, ""), (322, [1.0, -1.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in D.near_duplicate_vectors(df, tables=48, projections=8).collect())
    assert got == all_pairs(rows, 0.98)


def test_recall_at_the_bound(spark):
    """Of pairs with a cosine just above the bound, the default tables find at least 97 in 100."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        a, b = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist(), 1, ""), (2 * i + 1, (0.9801 * a + np.sqrt(1 - 0.9801**2) * b).tolist(), 1, "")]
    got = D.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").collect()
    assert all(r.component_id == r.vec_id // 2 * 2 and r.n_links == 1 for r in got)
    assert len(got) >= 0.97 * len(rows)


def test_odd_ids_and_empty_table(spark):
    rows = [(None, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, D.near_duplicate_vectors(df).collect()), key=repr)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert D.near_duplicate_vectors(df.limit(0)).collect() == []
