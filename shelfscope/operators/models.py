"""Survey models on ``pyspark.ml``: stock condition, shelf leader, brand and package presence,
footfall and outlet segments, plus batch scoring of the app's outlets and consumers.

Every trainer builds one ``Pipeline``: missing categories are filled, numbers are standardised
with the population deviation of the training units (a fitted ``SQLTransformer``), categories
are indexed and one-hot encoded (unseen values give all zeros), features are assembled and the
estimator is fitted, with balanced class weights where asked. Labels are indexed in sorted
order before the split. The unit table is persisted once and reused by every fit; independent
fits (one per brand, one per grid point) run as concurrent Spark jobs.
"""

from __future__ import annotations

import json
import math
import pickle
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import product
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.constants import BRAND_COLUMNS, FLAG_COLUMNS, LEADER_ALIASES
from shelfscope.functions.text import strip_ws, title_case
from shelfscope.operators.boosting import (
    TRAINING_ROWS,
    BoostedModel,
    Boosting,
    Trees,
    bounded_sample,
    feature_array,
    fit_trees,
    matrix_of,
    one_hot_features,
    ordered_codes,
    search_grid,
    side_by_side,
    to_predictions,
)
from shelfscope.operators.catalog import brand_lists, outlet_type_code
from shelfscope.operators.features import alias_lookup, with_assortment, with_features
from shelfscope.operators.forest import Forest
from shelfscope.operators.logistic import Logistic, fit_logistic
from shelfscope.operators.prep import (
    DERIVED,
    NUMERIC_BASE,
    SEGMENT_FEATURES,
    balanced_weights,
    categories,
    classification_report,
    last_test_units,
    plain_split,
    population_stats,
    regression_report,
    segment_points,
    split_order,
    standardize,
    stratified_split,
)
from shelfscope.session import broadcast_if_small, cut_lineage

MISSING = "<missing>"

# Default trainer settings: full-size forests and boosted models, and the full search grids.
FOREST_TREES = 200
FOREST_MAX_DEPTH = 30
#: Each tree of a forest draws at most about this many labelled rows, so a model does not grow with the survey.
TREE_ROWS = 20_000
#: Up to so many repeated serial numbers, of a few bytes each, are sent to every task; with more, all rows are shuffled.
SHARED_NUMBERS = 1_000_000
BOOST_GRID = {"trees": [200, 300], "depth": [3, 4, 5], "rate": [0.05, 0.1], "row_share": [0.8, 1.0], "column_share": [0.8, 1.0]}
CATEGORICAL_BOOST_GRID = {"trees": [200, 300], "depth": [4, 6], "rate": [0.03, 0.1]}
PRESENCE_BOOST = {"trees": 300, "depth": 4, "rate": 0.05, "row_share": 0.8, "column_share": 0.8}
SEED = 42


@dataclass
class Trained:
    """A fitted model with its label mapping, held-out predictions and report rows."""

    target: str
    model: PipelineModel | BoostedModel | None
    predictions: DataFrame
    report: DataFrame | None = None
    labels: list[str] = field(default_factory=list)
    info: dict = field(default_factory=dict)


# ------------------------------------------------------------------ units and features


def survey_units(survey: DataFrame, with_stock: bool = False, leader: bool = True) -> DataFrame:
    """One row per sn (its smallest row), with derived features.

    Without ``leader``, the rows lack the shelf leader, whose clean label takes longer to derive than all other features.
    """
    df = with_features(survey)
    if with_stock:
        df = df.where(F.col("stock_condition").isNotNull())
    cols = ["stock_condition", *NUMERIC_BASE, "type_of_outlet", *FLAG_COLUMNS, *DERIVED, *["dominant_brand"] * leader, "footfall_score"]
    return df.groupBy("sn").agg(F.min(F.struct(*cols)).alias("u")).select("sn", "u.*")


def survey_rows(survey: DataFrame) -> DataFrame:
    """Every survey row with its derived features; each model picks its own row per sn by ``unit_rows``."""
    cols = ["stock_condition", *NUMERIC_BASE, "type_of_outlet", *FLAG_COLUMNS, *DERIVED, "dominant_brand", "footfall_score"]
    return with_features(survey).select("sn", *cols)


def unit_rows(rows: DataFrame, target: str) -> DataFrame:
    """One row per sn: the one with the smallest known value of ``target``, so a repeated sn has one label."""
    others = [c for c in rows.columns if c not in ("sn", target)]
    known = rows.where(F.col(target).isNotNull())
    return known.groupBy("sn").agg(F.min(F.struct(target, *others)).alias("u")).select("sn", "u.*")


def feature_stages(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    *,
    scale: bool = True,
    one_hot: bool = True,
) -> list:
    """Stages turning raw columns into a ``features`` vector, fitted statistics baked in."""
    stats = population_stats(train, list(numeric)) if scale and numeric else {}
    exprs = [f"coalesce(`{c}`, '{MISSING}') AS `{c}__c`" for c in categorical]
    for c in numeric:
        if scale:
            m, s = stats[c]
            exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - {m!r}) / {s!r}, 0.0) AS `{c}__z`")
        else:
            exprs.append(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `{c}__z`")
    stages: list = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")]
    inputs = []
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}__c" for c in categorical], outputCols=[f"{c}__i" for c in categorical],
                handleInvalid="keep", stringOrderType="alphabetAsc",
            )
        )
        if one_hot:
            stages.append(
                OneHotEncoder(
                    inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical],
                    dropLast=True, handleInvalid="keep",
                )
            )
            inputs += [f"{c}__v" for c in categorical]
        else:
            inputs += [f"{c}__i" for c in categorical]
    inputs += [f"{c}__z" for c in numeric]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def spread(df: DataFrame, share: int = 1) -> DataFrame:
    """Give a training set its share of the cores as partitions, so iterative fits use them.

    Aggregated unit tables of a small survey come out of adaptive execution as one partition; a
    fit running alone gets one partition per core, and each of ``share`` concurrent fits gets
    cores / share, so concurrent iterations do not queue behind each other's tasks. A large
    survey already has more partitions and is left as it is.
    """
    want = max(1, df.sparkSession.sparkContext.defaultParallelism // max(share, 1))
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def _label_indexer(units: DataFrame, label: str) -> tuple[StringIndexer, list[str]]:
    model = StringIndexer(inputCol=label, outputCol="label_idx", stringOrderType="alphabetAsc").fit(units.where(F.col(label).isNotNull()))
    return model, list(model.labels)


def _with_weights(train: DataFrame, split: DataFrame, label: str) -> DataFrame:
    """Attach the balanced class weight of each training row's label."""
    w = balanced_weights(split, label).select(F.col("label").alias(label), "weight")
    return train.join(broadcast_if_small(w, 1_000_000), label)


def _forest(trees: int, depth: int, tree_rows: int) -> Forest:
    return Forest("label_idx", classes=True, weight="weight", trees=trees, depth=depth, tree_rows=tree_rows, seed=SEED)


def fit_classifier(
    units: DataFrame,
    label: str,
    estimator,
    categorical: Sequence[str],
    numeric: Sequence[str],
    *,
    target: str,
    weighted: bool,
    scale: bool = True,
    one_hot: bool = True,
    split: DataFrame | None = None,
    share: int = 1,
) -> Trained:
    """Split units by label, fit feature stages + estimator on training units, predict test units."""
    units = cut_lineage(units.where(F.col(label).isNotNull()))
    indexer, labels = _label_indexer(units, label)
    if split is None:
        split = cut_lineage(stratified_split(units.select("sn", label), "sn", label))
    train = units.join(split.where(F.col("split") == "train").select("sn", "fold"), "sn")
    test = units.join(split.where(F.col("split") == "test").select("sn"), "sn")
    if train.select(label).distinct().limit(2).count() < 2:
        empty = units.select("sn", F.col(label).alias("label"), F.lit(None).cast("string").alias("prediction")).limit(0)
        return Trained(target, None, empty, labels=labels, info={"skipped": "one class"})
    if weighted:
        train = _with_weights(train, split, label)
    train = spread(train, share).persist()
    stages = [indexer, *feature_stages(train, categorical, numeric, scale=scale, one_hot=one_hot), estimator,
              IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)]
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    scored = model.transform(test)
    pred = cut_lineage(scored.select("sn", F.col(label).alias("label"), F.col("predicted_label").alias("prediction")))
    return Trained(target, model, pred, classification_report(pred.select("label", "prediction")), labels)


STOCK_CATEGORICAL = ["type_of_outlet"]
STOCK_NUMERIC = [*NUMERIC_BASE, *FLAG_COLUMNS, *DERIVED]


def stock_condition_forest(
    units: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_MAX_DEPTH, tree_rows: int = TREE_ROWS
) -> Trained:
    """Class-balanced random forest for stock condition (one-hot type, standardised numbers)."""
    t = fit_classifier(units.withColumnRenamed("stock_condition", "label"), "label", _forest(trees, depth, tree_rows),
                       STOCK_CATEGORICAL, STOCK_NUMERIC, target="stock_condition_forest", weighted=True)
    t.predictions = t.predictions.select("sn", "label", "prediction")
    return t


def score_visits(visits: DataFrame, model: PipelineModel) -> DataFrame:
    """The stock condition that a fitted model predicts for each visit, beside the ``recorded`` one."""
    return model.transform(with_assortment(visits)).select(
        "export_id", "line_no", "recorded", F.col("predicted_label").alias("prediction")
    )


def dominant_brand_forest(units: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_MAX_DEPTH) -> Trained:
    """Balanced forest for the shelf-leading label (aliases not merged); empty with under two labels."""
    rows = unit_rows(units.where(F.col("dominant_brand") != "Unknown"), "dominant_brand").withColumn("label", F.col("dominant_brand"))
    t = fit_classifier(rows, "label", _forest(trees, depth, TREE_ROWS), ["type_of_outlet", "stock_condition"],
                       STOCK_NUMERIC, target="dominant_brand_forest", weighted=True)
    if len(t.labels) < 2:
        t.predictions = t.predictions.limit(0)
    t.predictions = t.predictions.select("sn", "label", "prediction")
    return t


# ------------------------------------------------------------------ grid search


def grid_points(grid: dict[str, list]) -> list[dict]:
    """Grid points in the listed order (first key slowest)."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in product(*[grid[k] for k in keys])]


def class_features(units: DataFrame, columns: Sequence[str]) -> list[str]:
    """SQL expressions of the boosted models' features: the numbers as they are, and one flag per known category."""
    known = {c: [*found, *([None] if with_null else [])] for c in columns for found, with_null in [categories(units, c)]}
    return [*[f"`{c}`" for c in STOCK_NUMERIC], *one_hot_features(known)]


def fitted_trees(spark: SparkSession, *arrays: np.ndarray, settings: Boosting, classes: int = 1) -> Trees:
    """One fit on a bounded sample, as a Spark task."""
    fit = lambda _: {"trees": pickle.dumps(fit_trees(*arrays, settings, classes)[0])}
    return pickle.loads(side_by_side(spark, 1, "trees binary", fit)[0].trees)


def boosted_grid_search(
    units: DataFrame, grid: dict[str, list], target: str, *, one_hot: Sequence[str] = (), coded: Sequence[str] = (), weighted: bool = False,
    most: int = TRAINING_ROWS,
) -> Trained:
    """Multiclass boosting for stock condition: the grid point with the best mean accuracy over three folds, refitted on all.

    Ties go to the first point. Columns in ``one_hot`` enter as flags and those in ``coded`` as each class's share among
    earlier rows of the same category. Fits use at most about ``most`` training units; codes, weights and
    predictions cover all.
    """
    spark = units.sparkSession
    units = cut_lineage(units.withColumnRenamed("stock_condition", "label").where(F.col("label").isNotNull()))
    split = cut_lineage(stratified_split(units.select("sn", "label"), "sn", "label"))
    classes = balanced_weights(split, "label").orderBy("label").collect()  # one row per stock condition
    labels = [r.label for r in classes]
    test = units.join(split.where(F.col("split") == "test").select("sn"), "sn")
    if len(labels) < 2:
        return Trained(target, None, test.select("sn", "label", F.lit(None).cast("string").alias("prediction")).limit(0), labels=labels,
                       info={"skipped": "one class"})
    number = F.array_position(F.array(*[F.lit(label) for label in labels]), F.col("label")).cast("int") - 1
    train = units.join(split.where(F.col("split") == "train").select("sn", "fold"), "sn").withColumn("class", number)
    features, codes = class_features(train, one_hot), {}
    for column in coded:
        train, codes[column] = ordered_codes(train, column, "class", len(labels), "sn")
        codes[column] = cut_lineage(codes[column])
        features += [f"`{column}_codes`[{i}]" for i in range(len(labels))]
    sample = bounded_sample(train, features, "sn", most)
    x, y, fold = matrix_of(sample), sample.column("class").to_numpy(), sample.column("fold").to_numpy()
    weight = np.array([r.weight if weighted else 1.0 for r in classes])[y]
    points = [Boosting("classes", **point) for point in grid_points(grid)]
    means = search_grid(spark, x, y, weight, fold, points, len(labels))
    best = max(range(len(points)), key=lambda i: (means[i], -i))
    model = BoostedModel(fitted_trees(spark, x, y, weight, settings=points[best], classes=len(labels)), "classes", features, labels, codes)
    pred = cut_lineage(model.transform(test).select("sn", "label", F.col("predicted_label").alias("prediction")))
    info = {"best_point": grid_points(grid)[best], "cv_accuracy": means[best], "grid_size": len(points), "training_rows": len(y)}
    return Trained(target, model, pred, classification_report(pred.select("label", "prediction")), labels, info)


def stock_condition_boosted(units: DataFrame, grid: dict[str, list] = BOOST_GRID) -> Trained:
    """Unweighted multiclass boosting with the outlet type as flags."""
    return boosted_grid_search(units, grid, "stock_condition_boosted", one_hot=STOCK_CATEGORICAL)


def stock_condition_categorical_boosted(units: DataFrame, grid: dict[str, list] = CATEGORICAL_BOOST_GRID) -> Trained:
    """Balanced boosting on the categories themselves: outlet type and shelf leader."""
    return boosted_grid_search(units, grid, "stock_condition_categorical_boosted", coded=[*STOCK_CATEGORICAL, "dominant_brand"], weighted=True)


# ------------------------------------------------------------------ binary presence models


def split_flags(units: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Units with ``_label<i>`` and ``_test<i>`` for the i-th flag column, and the training units of each column with two classes.

    Of several rows with one sn, the smallest with the smallest known flag stands for it, so a column may have
    another row than the next one; the label is null where a row does not stand for its sn. Each column is split
    as in ``stratified_split``. Only rows that share their sn are brought together. Rows are written once for all
    columns, and once more with their split, with what the models use.
    """
    others, same, kept = [c for c in units.columns if c != "sn"], Window.partitionBy("sn"), ["sn", *STOCK_CATEGORICAL, *STOCK_NUMERIC]
    labels = [f"_label{i}" for i in range(len(columns))]
    shared = cut_lineage(units.groupBy("sn").count().where("count > 1 OR sn IS NULL").select(F.col("sn").alias("_sn")))
    shared = broadcast_if_small(shared, SHARED_NUMBERS)
    met = F.col("sn").eqNullSafe(F.col("_sn"))
    alone = units.join(shared, met, "left_anti").select(*kept, *[F.col(c).cast("int").alias(x) for c, x in zip(columns, labels)])
    ranked = units.join(shared, met, "left_semi").withColumn("_row", F.row_number().over(same.orderBy(*others)))
    flag = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).cast("int").alias("label"), "_row"))
    ranked = ranked.withColumns({f"_first{i}": F.min(flag(c)).over(same) for i, c in enumerate(columns)})
    stands = [F.when(flag(c) == F.col(f"_first{i}"), F.col(c).cast("int")).alias(x) for i, (c, x) in enumerate(zip(columns, labels))]
    rows = cut_lineage(alone.unionByName(ranked.select(*kept, *stands)).where(F.coalesce(*labels).isNotNull()))
    last = last_test_units(rows, labels)
    ends = {x: [F.when(F.col(x) == v, F.lit(end)) for (c, v), (_, end) in last.items() if c == x and end is not None] for x in labels}
    tests = {f"_test{i}": F.coalesce(F.col("_order") <= F.coalesce(*ends[x], F.lit(None)), F.lit(False)) for i, x in enumerate(labels)}
    rows = cut_lineage(rows.withColumn("_order", split_order("sn")).withColumns(tests).drop("_order"))
    trained = {c: [n - math.floor(n * 0.25 + 0.5) for (of, _), (n, _) in last.items() if of == x] for c, x in zip(columns, labels)}
    return rows, {c: sum(n) for c, n in trained.items() if sum(k > 0 for k in n) == 2}


def presence_rows(units: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Units with ``of``, an entry per flag column that they stand for: its ``place`` in ``columns``, ``label`` and ``test``; see ``split_flags``."""
    rows, _ = split_flags(units, columns)
    entry = lambda i: F.when(F.col(f"_label{i}").isNotNull(), F.struct(F.lit(i).alias("place"), F.col(f"_label{i}").alias("label"), F.col(f"_test{i}").alias("test")))
    return cut_lineage(rows.select(*[c for c in rows.columns if c[0] != "_"], F.array_compact(F.array(*map(entry, range(len(columns))))).alias("of")))


def learnable(rows: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """The flag columns with both classes among their training units, and how many of these they have."""
    known = rows.select(F.inline("of")).where("NOT test").groupBy("place").agg(F.count("*").alias("n"), F.countDistinct("label").alias("classes")).collect()
    return {columns[r.place]: r.n for r in sorted(known) if r.classes == 2}


def logistic_pipeline(fit: Logistic, t: int, features: Sequence[str]) -> PipelineModel:
    """Target ``t`` of a fit as a stored pipeline that adds ``probability`` (of 0 and of 1) and ``predicted_label``."""
    terms = [
        f"{b!r}D * coalesce((CAST({f} AS DOUBLE) - ({m!r}D)) / {s!r}D, 0D)"
        for f, m, s, b in zip(features, fit.centre[t].tolist(), fit.scale[t].tolist(), fit.coefficient[t].tolist(), strict=True) if b
    ]
    margin = " + ".join([f"{float(fit.intercept[t])!r}D", *terms])
    return PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, 1 / (1 + exp(-({margin}))) AS _one FROM __THIS__"),
        SQLTransformer(statement="SELECT * EXCEPT (_one), array(1 - _one, _one) AS probability, if(_one > 0.5, '1', '0') AS predicted_label FROM __THIS__"),
    ])


def presence_models(units: DataFrame, columns: Sequence[str], drop: Sequence[str] = ()) -> list[Trained]:
    """One class-balanced L2 logistic regression per flag column; its numbers exclude the flag itself and ``drop``.

    Columns with a single class among their training units get no model.
    """
    rows, known = split_flags(units, columns)
    names = list(known)
    if not names:
        none = rows.select("sn", F.lit(0).alias("label"), F.lit(0.0).alias("probability"), F.lit(0).alias("prediction")).limit(0)
        return [Trained(c, None, none, info={"skipped": "one class"}) for c in columns]
    place = {c: columns.index(c) for c in names}
    trains = [F.col(f"_label{i}").isNotNull() & ~F.col(f"_test{i}") for i in range(len(columns))]
    features = class_features(rows.where(reduce(or_, trains)), STOCK_CATEGORICAL)
    scaled = np.arange(len(features)) < len(STOCK_NUMERIC)
    means = rows.agg(*[F.avg(c) for c in STOCK_NUMERIC]).first()
    used = np.array([[f not in {f"`{x}`" for x in (c, *drop)} for f in features] for c in names])
    labels = F.array(*[F.when(trains[i], F.col(f"_label{i}")).otherwise(-1) for i in place.values()])
    train = rows.select(feature_array(features).alias("features"), labels.alias("labels"))
    fit = fit_logistic(train, used, scaled, [m or 0.0 for m in means] + [0.0] * int((~scaled).sum()))

    @F.arrow_udf("array<double>")
    def probabilities(values: pa.Array) -> pa.Array:
        found = fit.probabilities(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)), pa.array(found.ravel()))

    tests = {i: F.col(f"_label{i}").isNotNull() & F.col(f"_test{i}") for i in place.values()}
    asked = rows.where(reduce(or_, tests.values())).withColumn("_p", probabilities(feature_array(features)))
    entry = lambda t, i: F.when(tests[i], F.struct(F.lit(i).alias("place"), F.col(f"_label{i}").alias("label"), F.col("_p")[t].alias("probability")))
    scored = cut_lineage(asked.select("sn", F.inline(F.array_compact(F.array(*[entry(t, i) for t, i in enumerate(tests)])))))
    scored = scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).select("place", "sn", "label", "probability", "prediction")
    models = {c: logistic_pipeline(fit, t, features) for t, c in enumerate(names)}
    return [
        Trained(c, models.get(c), scored.where(F.col("place") == i).drop("place"), labels=["0", "1"] if c in models else [])
        for i, c in enumerate(columns)
    ]


def multi_brand_classifier(units: DataFrame) -> Trained:
    """Balanced L2 logistic regression for is_multiple_brands (the brand counts leak the label)."""
    return replace(presence_models(units, ["is_multiple_brands"], ["brand_variety_code"])[0], target="multi_brand_classifier")


def boosted_presence(units: DataFrame, columns: Sequence[str], settings: dict = PRESENCE_BOOST, most: int = TRAINING_ROWS) -> list[Trained]:
    """One boosted model per flag column, each on its own split; all columns share one pass over the units.

    Each column's fit takes at most about ``most`` training units, and runs as one task. Columns with a single class among
    their training units get no model.
    """
    rows = presence_rows(units, columns)
    known = learnable(rows, columns)
    features = class_features(rows.where(F.exists("of", lambda x: ~x["test"])), STOCK_CATEGORICAL)
    share = min(1.0, most / max(known.values(), default=1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "sn"), F.lit(1 << 30)) < int((1 << 30) * share))
    options = Boosting("binary", **settings)
    target = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("place") + 1).alias("target")
    listed = lambda part: part.select("sn", feature_array(features).alias("features"), F.inline("of")).select("sn", target, "label", "features", "test")

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("sn")
        target, x = sample.column("target")[0].as_py(), matrix_of(sample)
        x = np.where(np.arange(len(features)) == features.index(f"`{target}`"), np.nan, x)  # the flag itself is no feature
        trees, _ = fit_trees(x, sample.column("label").to_numpy(), np.ones(len(x)), options)
        return pa.table({"target": [target], "trees": [pickle.dumps(trees)]})

    several = listed(drawn).where(~F.col("test") & F.col("target").isin(list(known))).drop("test")
    # Ranges of equal size put about one target into each task.
    fitted = several.repartitionByRange(max(1, len(known)), "target").groupBy("target").applyInArrow(fit, "target string, trees binary")
    models = {r.target: BoostedModel(pickle.loads(r.trees), "binary", features, ["0", "1"]) for r in fitted.collect()}
    trees = {target: model.trees for target, model in models.items()}

    @F.arrow_udf("double")
    def probability(target: pa.Array, values: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        names, found = target.to_numpy(zero_copy_only=False), np.empty(len(x))
        for name in set(names):
            found[names == name] = to_predictions(trees[name].margins(x[names == name]), "binary")[:, 0]
        return pa.array(found)

    test = listed(rows).where(F.col("test") & F.col("target").isin(list(models)))
    scored = cut_lineage(test.select("sn", "target", "label", probability("target", "features").alias("probability")))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return [
        Trained(c, models.get(c), scored.where(F.col("target") == c).drop("target"), labels=["0", "1"] if c in models else []) for c in columns
    ]


def stack_presence(trained: list[Trained], name: str) -> DataFrame:
    """The predictions of all models in one table; none where no column has two classes."""
    columns = [F.col("sn"), F.col("label").cast("int").alias("label"), F.col("probability").cast("double").alias("probability")]
    parts = [t.predictions.select(F.lit(t.target).alias(name), *columns) for t in trained if t.model is not None]
    if not parts:
        return trained[0].predictions.select(F.lit(None).cast("string").alias(name), "sn", F.lit(0).alias("label"), F.lit(0.0).alias("probability")).limit(0)
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ footfall regression


def footfall_model(units: DataFrame, estimator, target: str) -> Trained:
    """Regressor on the synthetic footfall score; variety code one-hot too; plain 25% split."""
    rows = cut_lineage(unit_rows(units, "footfall_score").withColumn("variety", F.col("brand_variety_code").cast("string")))
    split = cut_lineage(plain_split(rows))
    train = spread(rows.join(split.where(F.col("split") == "train").select("sn"), "sn")).persist()
    test = rows.join(split.where(F.col("split") == "test").select("sn"), "sn")
    stages = [*feature_stages(train, ["type_of_outlet", "variety"], STOCK_NUMERIC), estimator]
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    pred = cut_lineage(model.transform(test).select("sn", F.col("footfall_score").alias("actual"), "prediction"))
    return Trained(target, model, pred, regression_report(pred))


def footfall_forest(units: DataFrame, trees: int = FOREST_TREES) -> Trained:
    rf = Forest("footfall_score", classes=False, trees=trees, depth=FOREST_MAX_DEPTH, tree_rows=TREE_ROWS, seed=SEED)
    return footfall_model(units, rf, "footfall_forest")


def footfall_boosted(units: DataFrame, settings: dict = PRESENCE_BOOST, most: int = TRAINING_ROWS) -> Trained:
    """Squared-error boosting on the footfall score, fitted on at most about ``most`` training units."""
    rows = cut_lineage(unit_rows(units, "footfall_score").withColumn("variety", F.col("brand_variety_code").cast("string")))
    split = cut_lineage(plain_split(rows))
    train, test = (rows.join(split.where(F.col("split") == part).select("sn"), "sn") for part in ("train", "test"))
    features = class_features(train, [*STOCK_CATEGORICAL, "variety"])
    sample = bounded_sample(train, features, "sn", most)
    x, y = matrix_of(sample), sample.column("footfall_score").to_numpy().astype(np.float64)
    trees = fitted_trees(units.sparkSession, x, y, np.ones(len(y)), settings=Boosting("number", **settings))
    model = BoostedModel(trees, "number", features, [])
    pred = cut_lineage(model.transform(test).select("sn", F.col("footfall_score").cast("double").alias("actual"), "prediction"))
    return Trained("footfall_boosted", model, pred, regression_report(pred))


# ------------------------------------------------------------------ segmentation


def segment_outlets(survey: DataFrame, k: int = 5, seed: int = SEED, max_rounds: int = 1000) -> Trained:
    """K-means on the standardised segmentation features, refined until no point changes cluster.

    Spark's k-means|| gives the start; rounds then recompute each centre as the mean of its points and
    reassign every point to the nearest centre (ties to the lower number) until stable. Points that
    still move after ``max_rounds`` are an error. The report holds the cluster sizes, ``info`` the
    centres and the scaling.
    """
    pts = segment_points(survey)
    stats = population_stats(pts, list(SEGMENT_FEATURES.values()))
    z = standardize(pts, stats, SEGMENT_FEATURES).select("sn", *SEGMENT_FEATURES).persist()
    feats = list(SEGMENT_FEATURES)
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(z)
    km = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(assembled)
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    centres += [centres[0]] * (k - len(centres))

    def distance(centre: list[float]) -> Column:
        return reduce(add, [(F.col(f) - F.lit(x)) ** 2 for f, x in zip(feats, centre)])

    def nearest(cs: list[list[float]]) -> Column:
        distances = F.array(*[distance(c) for c in cs])
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    n_points = z.select(*feats).distinct().limit(k).count()
    for _ in range(max_rounds):
        grouped = z.groupBy(nearest(centres).alias("cluster")).agg(*[F.avg(f).alias(f) for f in feats]).collect()
        means = {r["cluster"]: [float(r[f]) for f in feats] for r in grouped}
        new = [means.get(i, centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in means] if n_points >= k else []
        if empty:
            # An empty cluster starts again at the point farthest from its own centre.
            own = F.array_min(F.array(*[distance(c) for c in means.values()]))
            for i, r in zip(empty, z.orderBy(own.desc(), "sn").limit(len(empty)).collect()):
                new[i] = [float(r[f]) for f in feats]
        moved = bool(empty) or bool(z.where(nearest(new) != nearest(centres)).take(1))
        centres = new
        if not moved:
            break
    else:
        raise RuntimeError(f"segments still changed after {max_rounds} rounds")
    labelled = z.select("sn", nearest(centres).alias("cluster"))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    info = {"centres": centres, "scaling": {c: list(v) for c, v in stats.items()}}
    return Trained("segment_outlets", segment_model(centres, stats), labelled, sizes, info=info)


def segment_model(centres: list[list[float]], stats: dict[str, tuple[float, float]]) -> PipelineModel:
    """A pipeline that adds ``cluster``, the number of the nearest centre, to surveyed outlets."""
    scaled = [f"(`{c}` - ({stats[c][0]!r}D)) / {stats[c][1]!r}D" for c in SEGMENT_FEATURES.values()]
    distances = [" + ".join(f"power({z} - ({x!r}D), 2)" for z, x in zip(scaled, centre, strict=True)) for centre in centres]
    squares = f"array({', '.join(distances)})"
    nearest = f"CAST(array_position({squares}, array_min({squares})) - 1 AS INT)"
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {nearest} AS cluster FROM __THIS__")])


# ------------------------------------------------------------------ app scoring


def app_training_rows(survey: DataFrame) -> DataFrame:
    """Survey rows reduced to what the app knows: type code and brand count; packages and displays 0."""
    return with_assortment(survey).select(
        "sn", "stock_condition", *BRAND_COLUMNS,
        outlet_type_code(F.col("type_of_outlet")).alias("type_code"),
        "num_brands_present",
        F.lit(0).alias("num_package_types"),
        F.lit(0).alias("num_display_methods"),
    )


APP_NUMERIC = ["num_brands_present", "num_package_types", "num_display_methods"]


def app_outlet_features(outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    lists = brand_lists(outlet_brands, brands)
    return outlets.join(lists, "outlet_id", "left").select(
        "outlet_id",
        outlet_type_code(F.col("outlet_type")).alias("type_code"),
        F.coalesce(F.col("n_brands"), F.lit(0)).cast("int").alias("n_brands"),
        F.coalesce(F.col("n_brands"), F.lit(0)).cast("int").alias("num_brands_present"),
        F.lit(0).alias("num_package_types"),
        F.lit(0).alias("num_display_methods"),
    )


def stock_condition_lookup(survey: DataFrame) -> tuple[DataFrame, DataFrame, str | None]:
    """Conditional-mode model of stock condition from what the app knows about an outlet.

    For each (type code, brand count) it keeps the most frequent survey stock condition (ties to
    the label that sorts first), with a back-off per type code and one overall label for unseen
    combinations. With two discrete features this is the maximum-likelihood classifier, and it
    is two aggregations whose size is bounded by the number of type codes times brand counts.
    """
    rows = app_training_rows(survey).where(F.col("stock_condition").isNotNull())
    counts = rows.groupBy("type_code", "num_brands_present", "stock_condition").agg(F.count(F.lit(1)).alias("n")).persist()

    def mode(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys, "stock_condition").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
            F.min_by("stock_condition", F.struct(-F.col("n"), F.col("stock_condition"))).alias("mode")
        )

    by_key = mode(counts, ["type_code", "num_brands_present"])
    by_type = mode(counts, ["type_code"])
    overall = counts.groupBy("stock_condition").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "stock_condition").limit(1).collect()
    return by_key, by_type, (overall[0]["stock_condition"] if overall else None)


def stock_condition_lookup_model(survey: DataFrame) -> Trained:
    """``stock_condition_lookup`` as a pipeline over ``type_code`` and ``num_brands_present``, so it can be stored."""
    by_key, by_type, overall = stock_condition_lookup(survey)
    modes = {f"{r.type_code}|{r.num_brands_present}": r.mode for r in by_key.where("type_code IS NOT NULL").collect()}
    modes |= {f"{r.type_code}": r.mode for r in by_type.where("type_code IS NOT NULL").collect()}

    def literal(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    table = f"from_json({literal(json.dumps(modes))}, 'map<string,string>')"
    keys = ("concat(type_code, '|', num_brands_present)", "CAST(type_code AS STRING)")
    found = ", ".join(f"try_element_at({table}, {k})" for k in keys)
    last = "CAST(NULL AS STRING)" if overall is None else literal(overall)
    model = PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, coalesce({found}, {last}) AS predicted_label FROM __THIS__")])
    return Trained("app_stock_condition", model, survey.limit(0), labels=sorted({*modes.values(), *filter(None, [overall])}))


def score_stock_condition(survey: DataFrame, outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame) -> DataFrame:
    """Predicted stock condition of every app outlet from its type code and brand count."""
    by_key, by_type, overall = stock_condition_lookup(survey)
    feats = app_outlet_features(outlets, outlet_brands, brands)
    scored = feats.join(broadcast_if_small(by_key, 1_000_000), ["type_code", "num_brands_present"], "left").join(
        broadcast_if_small(by_type.withColumnRenamed("mode", "type_mode"), 1_000_000), "type_code", "left"
    )
    prediction = F.coalesce(F.col("mode"), F.col("type_mode"), F.lit(overall).cast("string"))
    return scored.select("outlet_id", "type_code", "n_brands", prediction.alias("prediction"))


def availability_models(survey: DataFrame, brands: Sequence[str] = BRAND_COLUMNS, parallelism: int = 4) -> dict[str, PipelineModel]:
    """Per brand column, a logistic presence model on (type code, brand count); single-class brands get none."""
    rows = app_training_rows(survey).persist()

    def one(b: str):
        data = rows.withColumn("label", F.col(b).cast("string"))
        if data.select("label").distinct().limit(2).count() < 2:
            return b, None
        indexer, labels = _label_indexer(data, "label")
        lr = LogisticRegression(labelCol="label_idx", featuresCol="features", maxIter=100, regParam=1e-4)
        stages = [indexer, *feature_stages(data, ["type_code"], APP_NUMERIC, scale=False), lr]
        model = Pipeline(stages=stages).fit(data)
        return b, (model, labels.index("1") if "1" in labels else None)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = dict(pool.map(one, brands))
    rows.unpersist()
    return {b: m for b, m in fitted.items() if m is not None}


def trained_availability(survey: DataFrame) -> list[Trained]:
    """The models of ``availability_models`` under the names ``<brand column>_availability``."""
    return [
        Trained(f"{brand}_availability", model, survey.limit(0), labels=list(model.stages[0].labels))
        for brand, (model, _) in availability_models(survey).items()
    ]


def score_brand_availability(
    survey: DataFrame, matches: DataFrame, users: DataFrame, outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame,
    aliases=LEADER_ALIASES,
) -> DataFrame:
    """Probability that each matched consumer's favourite is available at their matched outlet.

    Each brand model scores the distinct pairs of type code and brand count, and outlets look theirs up.
    """
    models = availability_models(survey)
    outlet_features = app_outlet_features(outlets, outlet_brands, brands)
    feats = outlet_features.drop("outlet_id").distinct()
    scored = []
    for b, (model, one) in models.items():
        prob = vector_to_array("probability")[one] if one is not None else F.lit(0.0)
        scored.append(model.transform(feats).select("type_code", "n_brands", F.lit(b).alias("brand_column"), prob.alias("probability")))
    fav = users.select("user_id", "favourite_drink").where(F.col("favourite_drink").isNotNull())
    fav = fav.withColumn("brand_column", alias_lookup(title_case(strip_ws(F.col("favourite_drink"))), aliases))
    base = matches.join(fav, "user_id")
    if not scored:
        return base.select("user_id", "outlet_id", "favourite_drink", "brand_column", F.lit(None).cast("double").alias("probability"))
    table = scored[0]
    for s in scored[1:]:
        table = table.unionByName(s)
    known = base.join(outlet_features.select("outlet_id", "type_code", "n_brands"), "outlet_id", "left")
    return known.join(table, ["type_code", "n_brands", "brand_column"], "left").select(
        "user_id", "outlet_id", "favourite_drink", "brand_column", "probability"
    )


# ------------------------------------------------------------------ storage


MODEL_RECORD = "target string, version string, saved_at timestamp, fitted boolean, labels string, info string, report string, kind string"


def _model_folder(path: str, target: str) -> str:
    return f"{path.rstrip('/')}/{target.replace('/', '_').replace(' ', '_')}"


def save_models(trained: Sequence[Trained], path: str) -> None:
    """Save each model as a new version under ``path`` by target name (``/`` and spaces become ``_``).

    A version is the fitted pipeline and, written last, its record: labels, settings and report rows as
    JSON. Earlier versions and other models' records stay as they are.
    """

    def save(t: Trained) -> None:
        spark, version = t.predictions.sparkSession, uuid.uuid4().hex
        folder = f"{_model_folder(path, t.target)}/{version}"
        if t.model is not None:
            t.model.save(f"{folder}/pipeline")
        report = [r.asDict() for r in t.report.collect()] if t.report is not None else []
        row = (t.target, version, datetime.now(UTC), t.model is not None, json.dumps(t.labels), json.dumps(t.info, default=str), json.dumps(report), type(t.model).__name__)
        spark.createDataFrame([row], MODEL_RECORD).coalesce(1).write.json(f"{folder}/record")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(save, trained))


def model_record(spark: SparkSession, path: str, target: str) -> Row | None:
    """The record of the newest version of a model, or None if it was never stored."""
    try:
        records = spark.read.schema(MODEL_RECORD).json(f"{_model_folder(path, target)}/*/record")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.orderBy(F.desc("saved_at")).first()


def load_models(spark: SparkSession, path: str, targets: Sequence[str]) -> dict[str, PipelineModel | BoostedModel | None]:
    """The newest stored model of each target; one that was never stored maps to None."""
    found = {}
    for t in targets:
        r = model_record(spark, path, t)
        reader = BoostedModel if r and r.kind == "BoostedModel" else PipelineModel
        found[t] = reader.load(f"{_model_folder(path, t)}/{r.version}/pipeline") if r and r.fitted else None
    return found
