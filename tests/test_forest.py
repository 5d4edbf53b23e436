"""Forests learn rules, grow without bound on the driver and are stored with their pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from shelfscope.operators.forest import Forest, _flag_purity, _purity, grow_tree


@pytest.mark.parametrize("classes", [3, 0])
def test_tree_separates_all_rows(classes):
    draw = np.random.default_rng(1)
    x = np.hstack([draw.normal(size=(500, 1)), draw.integers(0, 2, (500, 3))]).astype(np.float32)
    y = draw.integers(0, 3, 500)
    tree = grow_tree(x, y if classes else y.astype(float), np.ones(500), classes, 4, 400, draw)
    node = np.zeros(500, dtype=int)
    for _ in range(400):
        node = np.where(tree["child"][node] > 0, tree["child"][node] + (x[np.arange(500), tree["feature"][node]] > tree["threshold"][node]), node)
    assert (tree["value"][node] == y).all()


def test_flags_need_no_order():
    """A split by a flag is as pure as one found by sorting each node's rows; a flag that all rows of a node share splits nothing."""
    draw = np.random.default_rng(3)
    node, y, w, flag = np.sort(draw.integers(0, 5, 400)), draw.integers(0, 3, 400), draw.random(400) + 0.1, draw.random(400) < 0.4
    flag[node == 2] = True
    sums = np.bincount(node * 3 + y, weights=w, minlength=15).reshape(5, 3)
    order = np.lexsort((flag, node))
    behind = np.flatnonzero((node[order][1:] == node[order][:-1]) & (flag[order][1:] != flag[order][:-1]))
    found = _flag_purity(node, y, w, flag, sums)
    assert found[2] == -1
    np.testing.assert_allclose(np.delete(found, 2), _purity(node[order], y[order], w[order], 3)[behind])


@pytest.mark.parametrize("classes", [True, False])
def test_forest_learns_and_is_stored(spark, tmp_path, classes):
    rows = [(float(i % 17), float(i % 2), float(i % 17 > 8)) for i in range(600)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    forest = Forest("y", classes=classes, trees=9, depth=30, tree_rows=200)
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), forest]).fit(df)
    found = [r.prediction for r in model.transform(df).collect()]
    assert all(abs(p - y) < 0.5 for p, (*_, y) in zip(found, rows, strict=True))
    model.save(f"{tmp_path}/forest")
    assert [r.prediction for r in PipelineModel.load(f"{tmp_path}/forest").transform(df).collect()] == found
