"""Model jobs over the survey and the app tables, taking ``(spark, root)``.

Training jobs return held-out predictions and store the fitted pipeline, with its label mapping and
report, under ``<scratch>/models/<target>`` (the session's shared checkpoint folder). Scoring jobs return
one prediction per app outlet or consumer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.constants import BRAND_COLUMNS, PACKAGE_COLUMNS
from shelfscope.operators import models as M
from shelfscope.operators.cleaning import survey_visits
from shelfscope.operators.geo import nearest_outlets
from shelfscope.operators.preference import fit_preferences, held_out_rank, rank_brands
from shelfscope.operators.prep import classification_report
from shelfscope.operators.recommend import consumer_matches, consumer_recommendations
from shelfscope.session import cut_lineage, new_folder, scratch_dir
from shelfscope.sources.tables import read_table


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlet_survey")


def model_dir(spark: SparkSession) -> str:
    return f"{scratch_dir(spark).rstrip('/')}/models"


def _store(spark: SparkSession, *trained: M.Trained) -> None:
    M.save_models(trained, model_dir(spark))


def _units(spark: SparkSession, root: str, with_stock: bool) -> DataFrame:
    survey = _survey(spark, root)
    return M.survey_units(survey, with_stock=True) if with_stock else M.survey_rows(survey)


def stock_condition_forest(spark: SparkSession, root: str) -> DataFrame:
    """Balanced 200-tree forest for stock condition; held-out predictions."""
    t = M.stock_condition_forest(M.survey_units(_survey(spark, root), with_stock=True, leader=False))
    _store(spark, t)
    return t.predictions


def stock_condition_boosted(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """Grid-searched multiclass boosting for stock condition; held-out predictions."""
    t = M.stock_condition_boosted(_units(spark, root, True), grid or M.BOOST_GRID)
    _store(spark, t)
    return t.predictions


def stock_condition_categorical_boosted(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """Grid-searched balanced boosting on raw categories; held-out predictions."""
    t = M.stock_condition_categorical_boosted(_units(spark, root, True), grid or M.CATEGORICAL_BOOST_GRID)
    _store(spark, t)
    return t.predictions


def dominant_brand_forest(spark: SparkSession, root: str) -> DataFrame:
    """Balanced forest for the shelf-leading label; held-out predictions."""
    t = M.dominant_brand_forest(_units(spark, root, False))
    _store(spark, t)
    return t.predictions


def multi_brand_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic regression for multi-brand outlets; held-out probabilities."""
    t = M.multi_brand_classifier(M.survey_rows(_survey(spark, root)))
    _store(spark, t)
    return t.predictions


def brand_presence_logistic(spark: SparkSession, root: str) -> DataFrame:
    """One balanced logistic presence model per survey brand; held-out probabilities."""
    trained = M.presence_models(M.survey_rows(_survey(spark, root)), BRAND_COLUMNS)
    _store(spark, *trained)
    return M.stack_presence(trained, "brand")


def brand_presence_boosted(spark: SparkSession, root: str) -> DataFrame:
    """One boosted presence model per survey brand, stored as ``<brand>_boosted``; held-out probabilities."""
    trained = M.boosted_presence(M.survey_rows(_survey(spark, root)), BRAND_COLUMNS)
    _store(spark, *[replace(t, target=f"{t.target}_boosted") for t in trained])
    return M.stack_presence(trained, "brand")


def package_presence_logistic(spark: SparkSession, root: str) -> DataFrame:
    """One balanced logistic model per package type; held-out probabilities."""
    trained = M.presence_models(M.survey_rows(_survey(spark, root)), PACKAGE_COLUMNS)
    _store(spark, *trained)
    return M.stack_presence(trained, "package")


def footfall_forest(spark: SparkSession, root: str) -> DataFrame:
    """200-tree forest regressor on the footfall score; held-out predictions."""
    t = M.footfall_forest(_units(spark, root, False))
    _store(spark, t)
    return t.predictions


def footfall_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Squared-error boosted regressor on the footfall score; held-out predictions."""
    t = M.footfall_boosted(_units(spark, root, False))
    _store(spark, t)
    return t.predictions


def segment_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means segments of all surveyed outlets with coordinates; centres, scaling and sizes are stored."""
    t = M.segment_outlets(_survey(spark, root))
    _store(spark, t)
    return t.predictions


def score_new_visits(spark: SparkSession, root: str, trees: int = M.FOREST_TREES) -> DataFrame:
    """Predict the stock condition of every exported visit with the stored forest, and store how well it did.

    The forest is fitted on the clean survey and stored first; scoring uses the copy loaded by name.
    """
    trained = M.stock_condition_forest(M.survey_units(_survey(spark, root), with_stock=True, leader=False), trees=trees)
    _store(spark, trained)
    scored = M.score_visits(
        survey_visits(read_table(spark, root, "survey_export")), M.load_models(spark, model_dir(spark), [trained.target])[trained.target]
    )
    scored = cut_lineage(scored)
    report = classification_report(scored.where(F.col("recorded").isNotNull()).select(F.col("recorded").alias("label"), "prediction"))
    _store(spark, M.Trained("new_visits", None, scored, report, trained.labels))
    return scored


def consumer_preference_model(spark: SparkSession, root: str) -> DataFrame:
    """Every brand ranked for each consumer who accepted alternatives; the model and its report are stored."""
    brands = read_table(spark, root, "brands")
    path = new_folder(spark, "preference-tables")
    model = fit_preferences(read_table(spark, root, "user_interactions"), brands, path)
    ranked = rank_brands(model)
    _store(spark, M.Trained("consumer_preferences", None, ranked, held_out_rank(ranked, model), info={"tables": path}))
    return ranked


def score_stock_condition(spark: SparkSession, root: str) -> DataFrame:
    """Predicted stock condition of every app outlet."""
    outlets, links, brands = (read_table(spark, root, n) for n in ("outlets", "outlet_brands", "brands"))
    return M.score_stock_condition(_survey(spark, root), outlets, links, brands)


def score_brand_availability(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each matched consumer's favourite drink is at their matched outlet."""
    users, outlets, links, brands = (read_table(spark, root, n) for n in ("users", "outlets", "outlet_brands", "brands"))
    matches = nearest_outlets(users, outlets, 1, within_km=2.0).select("user_id", "outlet_id")
    return M.score_brand_availability(_survey(spark, root), matches, users, outlets, links, brands)


def consumer_dashboard_batch(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for every consumer with predicted stock and favourite availability attached."""
    users, outlets, links, brands = (read_table(spark, root, n) for n in ("users", "outlets", "outlet_brands", "brands"))
    survey = _survey(spark, root)
    matches = cut_lineage(consumer_matches(users, outlets))
    recs = consumer_recommendations(users, outlets, links, brands, matches=matches)
    stock = M.score_stock_condition(survey, outlets, links, brands).select("outlet_id", F.col("prediction").alias("predicted_stock"))
    avail = M.score_brand_availability(survey, matches.where(F.col("outlet_id").isNotNull()), users, outlets, links, brands).select(
        "user_id", F.col("probability").alias("availability")
    )
    return recs.join(stock, "outlet_id", "left").join(avail, "user_id", "left").select(
        "user_id", "outlet_id", "distance_km", "status", "brand", "predicted_stock", "availability"
    )


def suite_jobs(spark: SparkSession, root: str) -> dict[str, Callable[[], list[M.Trained]]]:
    """The fits of all survey models, by the name of their job."""
    survey, units, rows = _survey(spark, root), _units(spark, root, True).persist(), _units(spark, root, False).persist()
    return {
        "segment_outlets": lambda: [M.segment_outlets(survey)],
        "multi_brand_classifier": lambda: [M.multi_brand_classifier(rows)],
        "footfall_boosted": lambda: [M.footfall_boosted(rows)],
        "brand_presence_boosted": lambda: [replace(t, target=f"{t.target}_boosted") for t in M.boosted_presence(rows, BRAND_COLUMNS)],
        "package_presence_logistic": lambda: M.presence_models(rows, PACKAGE_COLUMNS),
        "brand_presence_logistic": lambda: M.presence_models(rows, BRAND_COLUMNS),
        "app_scoring": lambda: [M.stock_condition_lookup_model(survey), *M.trained_availability(survey)],
        "stock_condition_boosted": lambda: [M.stock_condition_boosted(units)],
        "stock_condition_categorical_boosted": lambda: [M.stock_condition_categorical_boosted(units)],
        "stock_condition_forest": lambda: [M.stock_condition_forest(units)],
        "dominant_brand_forest": lambda: [M.dominant_brand_forest(rows)],
        "footfall_forest": lambda: [M.footfall_forest(rows)],
    }


def train_model_suite(spark: SparkSession, root: str, jobs: Mapping[str, Callable[[], list[M.Trained]]] | None = None) -> DataFrame:
    """Fit and store every survey model, and return their reports: ``job``, ``target`` and ``report`` as JSON.

    A job's models are stored as soon as they are fitted, followed by a record under the job's name and a digest of the
    survey. A run that was stopped, or that is started again over the same survey, skips the jobs with such a record.
    """
    survey, path = _survey(spark, root), f"{model_dir(spark)}/suite"
    n, mixed = survey.agg(F.count("*"), F.sum(F.xxhash64(*survey.columns).cast("decimal(38,0)"))).first()
    reports = []
    for job, fit in (jobs or suite_jobs(spark, root)).items():
        name = f"{job}-{n}-{mixed}"
        done = M.model_record(spark, path, name)
        if done is None:
            trained = fit()
            for t in trained:
                if t.report is None and t.model is not None and "prediction" in t.predictions.columns:
                    t.report = classification_report(t.predictions)
            M.save_models(trained, path)
            M.save_models([M.Trained(name, None, survey.limit(0), info={"targets": [t.target for t in trained]})], path)
            done = M.model_record(spark, path, name)
        reports += [(job, target, M.model_record(spark, path, target).report) for target in json.loads(done.info)["targets"]]
    return spark.createDataFrame(reports, "job string, target string, report string")
