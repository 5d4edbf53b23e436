"""Model preparation agrees with its SQL statements; splits are reproducible and balanced weights even out."""

from __future__ import annotations

import hashlib
import math

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shelfscope.operators import prep
from shelfscope.plans import prep as P

PAIRS = [
    (P.training_frame, P.TRAINING_FRAME_SQL),
    (P.one_hot_outlet_type, P.ONE_HOT_OUTLET_TYPE_SQL),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL),
    (P.encode_stock_labels, P.ENCODE_STOCK_LABELS_SQL),
    (P.stratified_split, P.STRATIFIED_SPLIT_SQL),
    (P.balanced_weights, P.BALANCED_WEIGHTS_SQL),
    (P.classification_report, P.CLASSIFICATION_REPORT_SQL),
    (P.regression_report, P.REGRESSION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_split_ignores_partitioning(spark):
    units = spark.range(0, 5000).select(F.col("id").alias("sn"), (F.col("id") % 3).cast("string").alias("label"))
    a = {tuple(r) for r in prep.stratified_split(units).collect()}
    b = {tuple(r) for r in prep.stratified_split(units.repartition(7)).collect()}
    assert a == b
    tests = [r for r in a if r[2] == "test"]
    assert abs(len(tests) - 1250) <= 3
    assert {r[3] for r in a if r[2] == "train"} == {0, 1, 2}


def test_single_unit_class_trains(spark):
    units = spark.createDataFrame([(1, "rare"), (2, "x"), (3, "x"), (4, "x"), (5, "x")], "sn long, label string")
    got = {r.sn: r.split for r in prep.stratified_split(units).collect()}
    assert got[1] == "train" and sum(v == "test" for v in got.values()) == 1


def test_split_keeps_repeated_and_missing_ids_in_their_places(spark):
    """Repeated ids take one place each; a missing id takes the first place of its class without a row, and a missing class has no rows."""
    rows = [(i % 30, "x") for i in range(50)] + [(i, "y") for i in range(21)] + [(None, "y"), (None, None), (7, None)]
    order = lambda r: ("", 0) if r[0] is None else (hashlib.md5(f"42:{r[0]}".encode()).hexdigest(), r[0])
    want = []
    for label in ("x", "y"):
        units = sorted((r for r in rows if r[1] == label), key=order)
        n_test = math.floor(len(units) * 0.25 + 0.5)
        want += [(*r, "test", None) if k < n_test else (*r, "train", (k - n_test) % 3) for k, r in enumerate(units) if r[0] is not None]
    got = prep.stratified_split(spark.createDataFrame(rows, "sn long, label string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert prep.stratified_split(spark.createDataFrame([], "sn long, label string")).count() == 0


def test_split_reads_the_survey_once_and_only_for_labels(spark, root):
    survey = spark.read.parquet(f"{root}/outlet_survey.parquet")
    assert not any("outlet_survey" in f for f in prep.stock_split(survey).inputFiles())
    labels = prep.stock_units(survey).select("sn", "label")
    assert "struct" not in labels._jdf.queryExecution().optimizedPlan().toString()


def test_weighted_totals_are_equal(spark, root):
    rows = P.balanced_weights(spark, root).collect()
    totals = {round(r.n_train * r.weight, 6) for r in rows}
    assert len(totals) == 1


def test_report_zero_division(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "a")], "label string, prediction string")
    got = {r.name: r for r in prep.classification_report(pred).collect()}
    assert got["a"].precision == 0.5 and got["b"].f1 == 0.0 and got["accuracy"].support == 3
    only = spark.createDataFrame([("a", "c")], "label string, prediction string")
    got = {r.name: r for r in prep.classification_report(only).collect()}
    assert got["c"].precision == 0.0 and got["c"].support == 0


def test_regression_report_reads_predictions_once(spark):
    """Nothing is read before the report itself is, and equal scores give no R-squared, however they are spread."""
    unread = spark.range(3).select(F.raise_error(F.lit("read")).cast("double").alias("actual"), F.lit(1.0).alias("prediction"))
    assert prep.regression_report(unread).columns == ["n_test", "r2", "mae"]
    equal = spark.range(0, 147, 1, 3).select(F.lit(5.1).alias("actual"), F.lit(4.1).alias("prediction"))
    (row,) = prep.regression_report(equal).collect()
    assert row.n_test == 147 and row.r2 is None and abs(row.mae - 1) < 1e-9
    some = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (5.0, 5.0), (None, 1.0)], "actual double, prediction double")
    (row,) = prep.regression_report(some).collect()
    assert row.n_test == 4 and abs(row.r2 - 0.75) < 1e-12 and abs(row.mae - 2 / 3) < 1e-12
    (row,) = prep.regression_report(some.limit(0)).collect()
    assert tuple(row) == (0, None, None)


def test_footfall_scores_come_without_the_features(spark, root):
    """A repeated outlet has its smallest score, or none where one of its rows lacks a flag."""
    survey = spark.read.parquet(f"{root}/outlet_survey.parquet")
    scores = prep.footfall_units(survey).select("sn", "footfall_score")
    assert scores._jdf.queryExecution().optimizedPlan().toString().count("min(") == 1
    one = survey.limit(1).withColumns({"sn": F.lit(1), "coca_cola": F.lit(1)})
    fewer, unknown = one.withColumn("coca_cola", F.lit(0)), one.withColumn("coca_cola", F.lit(None).cast("int"))
    score = lambda rows: prep.footfall_units(rows).first().footfall_score
    assert score(one.unionByName(fewer)) == score(one) - 1
    assert score(one.unionByName(unknown)) is None
