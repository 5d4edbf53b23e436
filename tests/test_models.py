"""Model jobs obey their quality laws on a small survey; grid search, storage and scoring behave."""

from __future__ import annotations

import json

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfscope.operators import models as M
from shelfscope.plans import models as P
from shelfscope.sources.tables import read_table


def _macro_recall(rows):
    labels = {r.label for r in rows}
    recalls = []
    for lab in labels:
        mine = [r for r in rows if r.label == lab]
        recalls.append(sum(r.prediction == lab for r in mine) / len(mine))
    return sum(recalls) / len(recalls)


def test_stock_forest_predicts_training_labels(spark, small_root):
    rows = P.stock_condition_forest(spark, small_root).collect()
    survey = spark.read.parquet(f"{small_root}/outlet_survey.parquet")
    labels = {r[0] for r in survey.where("stock_condition IS NOT NULL").select("stock_condition").distinct().collect()}
    assert rows and {r.prediction for r in rows} <= labels


def test_forest_finds_every_label_and_stays_small(spark, small_root):
    units = M.survey_units(read_table(spark, small_root, "outlet_survey"), with_stock=True)
    # Invented conditions that follow from the number of brands, so that a forest can learn them.
    clear = units.withColumn("stock_condition", F.when(F.col("num_brands_present") > 3, "Well stocked").otherwise("Low"))
    t = M.stock_condition_forest(clear, trees=10)
    assert _macro_recall(t.predictions.collect()) > 0.9
    nodes = lambda trained: trained.model.stages[-2].totalNumNodes
    few = M.stock_condition_forest(units, trees=10, tree_rows=40)
    assert nodes(few) < 10 * 2 * 80 and nodes(few) < nodes(M.stock_condition_forest(units, trees=10))


def test_multi_brand_accuracy(spark, small_root):
    rows = P.multi_brand_classifier(spark, small_root).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert sum(r.label == r.prediction for r in rows) / len(rows) >= 0.9


def _auc(spark, rows):
    df = spark.createDataFrame([(float(r.label), float(r.probability)) for r in rows], "label double, p double")
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(df)


def test_package_presence_auc(spark, small_root):
    rows = P.package_presence_logistic(spark, small_root).collect()
    for pkg in {r.package for r in rows}:
        mine = [r for r in rows if r.package == pkg]
        if len({r.label for r in mine}) == 2:
            assert _auc(spark, mine) >= 0.8, pkg


def test_footfall_forest_r2(spark, small_root):
    rows = P.footfall_forest(spark, small_root).collect()
    mean = sum(r.actual for r in rows) / len(rows)
    sse = sum((r.actual - r.prediction) ** 2 for r in rows)
    sst = sum((r.actual - mean) ** 2 for r in rows)
    assert 1 - sse / sst >= 0.5


def test_segments_are_converged(spark, small_root):
    survey = spark.read.parquet(f"{small_root}/outlet_survey.parquet")
    t = M.segment_outlets(survey)
    feats = list(M.SEGMENT_FEATURES)
    pts = M.segment_points(survey)
    z = M.standardize(pts, M.population_stats(pts, list(M.SEGMENT_FEATURES.values())), M.SEGMENT_FEATURES)
    z = z.groupBy("sn").agg(*[F.first(f).alias(f) for f in feats], F.count(F.lit(1)).alias("w"))
    labels = t.predictions.groupBy("sn").agg(F.first("cluster").alias("cluster"))
    rows = z.join(labels, "sn").collect()
    assert sum(r.w for r in rows) == t.predictions.count() == pts.count()
    centres = {}
    for c in {r.cluster for r in rows}:
        mine = [r for r in rows if r.cluster == c]
        total = sum(r.w for r in mine)
        centres[c] = [sum(r[f] * r.w for r in mine) / total for f in feats]
    assert len(centres) == 5
    for r in rows:
        d = {c: sum((r[f] - v[j]) ** 2 for j, f in enumerate(feats)) for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_grid_search_picks_and_stores_a_point(spark, small_root, tmp_path):
    units = M.survey_units(read_table(spark, small_root, "outlet_survey"), with_stock=True)
    grid = {"trees": [5, 10], "depth": [2], "rate": [0.1, 0.3]}
    t = M.boosted_grid_search(units, grid, "tiny", coded=["type_of_outlet"], weighted=True)
    assert t.info["grid_size"] == 4 and t.info["best_point"] in M.grid_points(grid)
    rows = sorted(t.predictions.collect())
    assert rows and {r.prediction for r in rows} <= set(t.labels)
    M.save_models([t], str(tmp_path))
    loaded = M.load_models(spark, str(tmp_path), ["tiny"])["tiny"]
    again = loaded.transform(units.withColumnRenamed("stock_condition", "label").join(t.predictions.select("sn"), "sn"))
    assert sorted(again.select("sn", "label", "predicted_label").collect()) == rows


def test_boosted_presence_obeys_its_law(spark, small_root):
    trained = M.boosted_presence(M.survey_rows(read_table(spark, small_root, "outlet_survey")), ["coca_cola", "pepsi"])
    for t in trained:
        assert _auc(spark, t.predictions.collect()) >= 0.8, t.target


def test_app_scoring_laws(spark, small_root):
    rows = P.score_stock_condition(spark, small_root).collect()
    by_key = {}
    for r in rows:
        assert r.prediction is not None
        by_key.setdefault((r.type_code, r.n_brands), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_key.values())
    probs = P.score_brand_availability(spark, small_root).collect()
    assert all(r.probability is None or 0.0 <= r.probability <= 1.0 for r in probs)


def test_save_and_load_round_trip(spark, small_root, tmp_path):
    survey = spark.read.parquet(f"{small_root}/outlet_survey.parquet")
    units = M.survey_units(survey, with_stock=False)
    t = M.multi_brand_classifier(units)
    M.save_models([t], str(tmp_path))
    loaded = M.load_models(spark, str(tmp_path), [t.target, "never_stored"])
    assert loaded["never_stored"] is None and loaded[t.target] is not None
    segments = M.segment_outlets(survey)
    M.save_models([segments], str(tmp_path))
    assert json.loads(M.model_record(spark, str(tmp_path), t.target).labels) == t.labels
    record = M.model_record(spark, str(tmp_path), "segment_outlets")
    assert len(json.loads(record.info)["centres"]) == 5
    assert sum(r["n"] for r in json.loads(record.report)) == segments.predictions.count()


def test_stopped_suite_continues(spark, small_root):
    survey, fitted = read_table(spark, small_root, "outlet_survey"), []

    def segments():
        fitted.append("segments")
        return [M.segment_outlets(survey)]

    def broken():
        fitted.append("broken")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        P.train_model_suite(spark, small_root, {"segments": segments, "lookup": broken})
    reports = P.train_model_suite(spark, small_root, {"segments": segments, "lookup": lambda: [M.stock_condition_lookup_model(survey)]})
    assert [tuple(r)[:2] for r in reports.collect()] == [("segments", "segment_outlets"), ("lookup", "app_stock_condition")]
    assert fitted == ["segments", "broken"]
    loaded = M.load_models(spark, f"{P.model_dir(spark)}/suite", ["segment_outlets", "app_stock_condition", "never_stored"])
    assert loaded["segment_outlets"] and loaded["app_stock_condition"] and loaded["never_stored"] is None


def test_stored_segments_and_stock_lookup_predict_as_their_jobs(spark, small_root, tmp_path):
    survey, outlets, links, brands = (read_table(spark, small_root, n) for n in ("outlet_survey", "outlets", "outlet_brands", "brands"))
    segments = M.segment_outlets(survey)
    M.save_models([segments, M.stock_condition_lookup_model(survey)], str(tmp_path))
    loaded = M.load_models(spark, str(tmp_path), ["segment_outlets", "app_stock_condition"])
    again = loaded["segment_outlets"].transform(M.segment_points(survey)).select("sn", "cluster")
    assert sorted(again.collect()) == sorted(segments.predictions.collect())
    scored = loaded["app_stock_condition"].transform(M.app_outlet_features(outlets, links, brands)).select("outlet_id", "predicted_label")
    assert sorted(scored.collect()) == sorted(P.score_stock_condition(spark, small_root).select("outlet_id", "prediction").collect())


def test_unit_keeps_its_smallest_target(spark):
    rows = spark.createDataFrame(
        [(1, 1, "a"), (1, 0, "z"), (2, None, "a"), (2, 1, "b"), (3, None, "c")], "sn long, coca_cola int, other string"
    )
    assert {tuple(r) for r in M.unit_rows(rows, "coca_cola").collect()} == {(1, 0, "z"), (2, 1, "b")}


def test_new_visits_scored_with_stored_forest(spark, small_root):
    # A small forest: the test checks the way through storage, not the quality.
    scored = P.score_new_visits(spark, small_root, trees=5).persist()
    record = M.model_record(spark, P.model_dir(spark), "new_visits")
    assert scored.count() == read_table(spark, small_root, "survey_export").where("line_no >= 3").count()
    assert {r[0] for r in scored.select("prediction").distinct().collect()} <= set(json.loads(record.labels))
    assert {r["name"] for r in json.loads(record.report)} >= {"accuracy", "macro avg"}
