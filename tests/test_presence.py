"""Presence models of many columns share their rows, splits and passes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfscope.operators import logistic
from shelfscope.operators import models as M
from shelfscope.operators.logistic import fit_logistic
from shelfscope.operators.prep import stratified_split
from shelfscope.sources.tables import read_table


def test_columns_share_one_row_per_unit_and_keep_their_splits(spark, small_root):
    units, columns = M.survey_rows(read_table(spark, small_root, "outlet_survey")), ["coca_cola", "pepsi", "fanta"]
    rows = M.presence_rows(units.unionByName(units.limit(50)), columns)
    assert rows.count() == units.select("sn").distinct().count()
    listed = rows.select("sn", F.inline("of"))
    for i, column in enumerate(columns):
        own = M.unit_rows(units, column).select("sn", F.col(column).alias("label"))
        want = stratified_split(own).select("sn", "label", (F.col("split") == "test").alias("test"))
        assert sorted(listed.where(F.col("place") == i).select("sn", "label", "test").collect()) == sorted(want.collect())


def test_only_rows_that_share_their_sn_are_ranked(spark, small_root, monkeypatch):
    units, ranked, cut = M.survey_rows(read_table(spark, small_root, "outlet_survey")), [], M.cut_lineage

    def written(df):
        done = cut(df)
        if "_sn" in done.columns:
            ranked.extend(r[0] for r in done.collect())
        return done

    monkeypatch.setattr(M, "cut_lineage", written)
    alone = units.where("sn IS NOT NULL").dropDuplicates(["sn"])
    again = alone.orderBy("sn").limit(3)
    assert M.presence_rows(alone.unionByName(again), ["pepsi"]).count() == alone.where("pepsi IS NOT NULL").count()
    assert sorted(ranked) == [r.sn for r in again.orderBy("sn").collect()]


def test_many_repeated_numbers_give_the_same_rows(spark, small_root, monkeypatch):
    units = M.survey_rows(read_table(spark, small_root, "outlet_survey"))
    units, found = units.unionByName(units.limit(50)), []
    for most in (M.SHARED_NUMBERS, 1):
        monkeypatch.setattr(M, "SHARED_NUMBERS", most)
        rows, known = M.split_flags(units, ["pepsi"])
        found.append((sorted(map(str, rows.collect())), known))
    assert found[0] == found[1]


def test_few_passes_read_all_rows(spark, monkeypatch):
    passes, sums = [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *a: passes.append(1) or sums(*a))
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(400, 2)), 3)
    rows = [(r.tolist(), [int(r[0] + noise > 0)]) for r, noise in zip(x, draw.normal(size=400) / 5)]
    fit_logistic(spark.createDataFrame(rows, "features array<double>, labels array<int>"), np.array([[True, True]]), np.array([True, True]), [0.0, 0.0])
    assert len(passes) <= 4


def test_fit_reaches_the_optimum(spark):
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(size=(300, 2)), 3)
    y = (x[:, 0] + draw.normal(size=300) > 0.5).astype(int)
    train = spark.createDataFrame([(r.tolist(), [int(label)]) for r, label in zip(x, y)], "features array<double>, labels array<int>")
    fit = fit_logistic(train, np.array([[True, True]]), np.array([True, True]), [0.0, 0.0])
    z, p = (x - x.mean(axis=0)) / x.std(axis=0), fit.probabilities(x)[:, 0]
    weight = np.where(y == 1, 150 / y.sum(), 150 / (300 - y.sum()))
    assert np.abs(z.T @ (weight * (p - y)) + fit.coefficient[0]).max() < 1e-2 and abs((weight * (p - y)).sum()) < 1e-2
