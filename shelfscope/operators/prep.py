"""Model preparation over the survey: training frames, encodings, scaling, splits, weights, reports.

The split is reproducible and independent of partitioning: units are ordered inside their class
by an MD5 hash of ``seed:id``. To avoid ranking a whole class in one task, units are ranked
within (class, first three hex digits of the hash) buckets and the bucket sizes, a small table,
give each bucket's offset; a unit's position is its bucket offset plus its rank in the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.constants import FLAG_COLUMNS
from shelfscope.operators.features import with_assortment, with_features
from shelfscope.session import broadcast_if_small, cut_lineage

DERIVED = ["num_brands_present", "num_package_types", "num_display_methods", "is_multiple_brands", "brand_variety_code"]
NUMERIC_BASE = ["latitude", "longitude"]
SEGMENT_FEATURES = {
    "z_brands": "num_brands_present",
    "z_packages": "num_package_types",
    "z_displays": "num_display_methods",
    "z_latitude": "latitude",
    "z_longitude": "longitude",
}


def training_frame(survey: DataFrame) -> DataFrame:
    """Stock-condition training rows: coordinates, outlet type, the 21 flags, derived counts and label."""
    df = with_assortment(survey).where(F.col("stock_condition").isNotNull())
    return df.select(*NUMERIC_BASE, "type_of_outlet", *FLAG_COLUMNS, *DERIVED, F.col("stock_condition").alias("label"))


def categories(df: DataFrame, col: str) -> tuple[list[str], bool]:
    """Fitted state of a one-hot encoder: the sorted distinct values and whether null occurs.

    The vocabulary of a categorical column is small whatever the row count, so it is the one
    thing collected.
    """
    vals = [r[0] for r in df.select(col).distinct().collect()]
    return sorted(v for v in vals if v is not None), any(v is None for v in vals)


def one_hot(c: Column, cats: Sequence[str], with_null: bool) -> Column:
    """0/1 array with one slot per fitted category (and null last); unseen values give all zeros."""
    slots = [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)) for v in cats]
    if with_null:
        slots.append(c.isNull().cast("int"))
    return F.array(*slots) if slots else F.array().cast("array<int>")


def one_hot_outlet_type(survey: DataFrame) -> DataFrame:
    cats, with_null = categories(survey, "type_of_outlet")
    return survey.select("sn", F.col("type_of_outlet").alias("outlet_type"), one_hot(F.col("type_of_outlet"), cats, with_null).alias("encoded"))


def population_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when it is 0) of each column, in one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (m if m is not None else 0.0, s if s else 1.0)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], names: dict[str, str] | None = None) -> DataFrame:
    """Replace (or add, under ``names``) each column by (x - mean) / deviation."""
    names = names or {c: c for c in stats}
    return df.withColumns({out: (F.col(src) - F.lit(stats[src][0])) / F.lit(stats[src][1]) for out, src in names.items()})


def segment_points(survey: DataFrame) -> DataFrame:
    return with_assortment(survey).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def standardize_features(survey: DataFrame) -> DataFrame:
    """sn and the five standardised segmentation features of every row with coordinates."""
    pts = segment_points(survey)
    stats = population_stats(pts, list(SEGMENT_FEATURES.values()))
    return standardize(pts, stats, SEGMENT_FEATURES).select("sn", *SEGMENT_FEATURES)


def encode_labels(survey: DataFrame, col: str = "stock_condition") -> DataFrame:
    """Distinct non-null labels in code-point order, numbered from 0, with their row counts."""
    counts = survey.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("index"), "n")


# ------------------------------------------------------------------ splits


def _hash(seed: int, id_col: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def stratified_split(
    units: DataFrame, id_col: str = "sn", class_col: str = "label", seed: int = 42, test_share: float = 0.25, folds: int = 3
) -> DataFrame:
    """Reproducible per-class test/train cut with training folds: id, class, split, fold.

    Within each class, units ordered by (md5(seed:id), id): the first floor(test_share * n + 0.5)
    are test, the rest train with fold = position among training units mod ``folds``.
    """
    bucket = F.substring(_hash(seed, id_col), 1, 3)
    # Units travel to their bucket without the hash, which is longer than they are. The number of partitions is given, as adaptive
    # execution would go by the size without it and put too many units into one task.
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = units.select(id_col, class_col).repartition(parts, bucket).withColumns({"_b": bucket, "_h": _hash(seed, id_col)})
    in_bucket = Window.partitionBy(class_col, "_b").orderBy("_h", id_col)
    ranked = cut_lineage(dealt.withColumn("_r", F.row_number().over(in_bucket) - 1).drop("_h"))
    sizes = cut_lineage(ranked.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_size")))
    before = Window.partitionBy(class_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumns(
        {
            "_offset": F.coalesce(F.sum("_size").over(before), F.lit(0)),
            "_n": F.sum("_size").over(Window.partitionBy(class_col)),
        }
    )
    placed = ranked.join(broadcast_if_small(offsets, 2_000_000), [class_col, "_b"])
    n_test = F.floor(F.col("_n") * test_share + 0.5)
    pos = F.col("_offset") + F.col("_r")
    is_test = pos < n_test
    return placed.select(
        F.col(id_col),
        F.col(class_col),
        F.when(is_test, "test").otherwise("train").alias("split"),
        F.when(~is_test, F.pmod(pos - n_test, F.lit(folds))).cast("int").alias("fold"),
    )


def split_order(id_col: str = "sn", seed: int = 42) -> Column:
    """What ``stratified_split`` orders the units of a class by; different ids differ in it, and a missing id comes first."""
    return F.coalesce(_hash(seed, id_col), F.lit(""))


def last_test_units(units: DataFrame, class_cols: Sequence[str], id_col: str = "sn", seed: int = 42, test_share: float = 0.25) -> dict[tuple, tuple]:
    """Per class column and value (``(column, value)``): its number of units, and ``split_order`` of the last test unit.

    Every column is split as by ``stratified_split``: the units up to the last one are test units, so splits by many columns
    need no join. The last one is None where a class has no test units. A unit whose class is null takes no part.
    """
    h = units.select(*class_cols, split_order(id_col, seed).alias("_h")).withColumn("_b", F.substring("_h", 1, 3))
    values = units.select(*class_cols).distinct().agg(*[F.collect_set(c) for c in class_cols]).first()
    classes = [(c, v) for c, found in zip(class_cols, values, strict=True) for v in sorted(found)]
    if not classes:
        return {}
    sizes = h.groupBy("_b").agg(*[F.count_if(F.col(c) == v) for c, v in classes]).orderBy("_b").collect()
    last, near = {}, []
    for k, (c, v) in enumerate(classes):
        n, before = sum(r[k + 1] for r in sizes), 0
        last[c, v], n_test = (n, None), math.floor(n * test_share + 0.5)
        for r in sizes:
            if before < n_test <= before + r[k + 1]:
                near.append((k, r["_b"], n_test - before))
            before += r[k + 1]
    if near:
        asked = [F.when((F.col("_b") == b) & (F.col(classes[k][0]) == classes[k][1]), F.struct(F.lit(k).alias("k"), F.lit(at).alias("_at"))) for k, b, at in near]
        found = h.where(F.col("_b").isin([b for _, b, _ in near])).select("_h", F.inline(F.array_compact(F.array(*asked))))
        placed = found.withColumn("_r", F.row_number().over(Window.partitionBy("k").orderBy("_h"))).where("_r = _at")
        last |= {classes[r.k]: (last[classes[r.k]][0], r["_h"]) for r in placed.collect()}
    return last


def stock_units(survey: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per sn with a stock condition: its smallest condition as ``label`` and that row's features.

    The label is an aggregate of its own, so the features are neither derived nor shuffled where only labels are read.
    """
    df = with_features(survey).where(F.col("stock_condition").isNotNull())
    cols = [*NUMERIC_BASE, "type_of_outlet", *FLAG_COLUMNS, *DERIVED, "dominant_brand", "footfall_score", *extra]
    first = df.groupBy("sn").agg(F.min("stock_condition").alias("label"), F.min(F.struct("stock_condition", *cols)).alias("u"))
    return first.select("sn", "label", *[f"u.{c}" for c in cols])


def stock_split(survey: DataFrame, seed: int = 42) -> DataFrame:
    """The stratified stock-condition split: sn, label, split, fold."""
    return stratified_split(stock_units(survey).select("sn", "label"), "sn", "label", seed)


def balanced_weights(split: DataFrame, class_col: str = "label") -> DataFrame:
    """Class weights n / (K * n_c) over the training units, so every class weighs n / K in total."""
    train = split.where(F.col("split") == "train").groupBy(class_col).agg(F.count(F.lit(1)).alias("n_train"))
    whole = Window.partitionBy()
    return train.select(
        F.col(class_col).alias("label"),
        "n_train",
        (F.sum("n_train").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_train"))).cast("double").alias("weight"),
    )


# ------------------------------------------------------------------ reports


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    pairs = pred.groupBy(F.col(label).cast("string").alias("a"), F.col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    actual = pairs.groupBy(F.col("a").alias("name")).agg(F.sum("c").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("name")).agg(F.sum("c").alias("n_pred"))
    hits = pairs.where(F.col("a") == F.col("p")).groupBy(F.col("a").alias("name")).agg(F.sum("c").alias("tp"))
    per = (
        actual.join(predicted, "name", "full")
        .join(hits, "name", "left")
        .select(
            "name",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        )
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.withColumns({"precision": p, "recall": r})
    per = per.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    )
    total = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("hits"), F.count(F.lit(1)).alias("k"),
        F.sum("precision").alias("sp"), F.sum("recall").alias("sr"), F.sum("f1").alias("sf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n").cast("double")), F.lit(0.0))
    summary = total.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
                F.struct(
                    F.lit("macro avg").alias("name"), (F.col("sp") / F.col("k")).alias("precision"),
                    (F.col("sr") / F.col("k")).alias("recall"), (F.col("sf") / F.col("k")).alias("f1"), F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("name"), F.try_divide(F.col("wp"), F.col("n").cast("double")).alias("precision"),
                    F.try_divide(F.col("wr"), F.col("n").cast("double")).alias("recall"),
                    F.try_divide(F.col("wf"), F.col("n").cast("double")).alias("f1"), F.col("n").alias("support"),
                ),
            )
        )
    )
    return per.select("name", "precision", "recall", "f1", "support").unionByName(
        summary.select("name", "precision", "recall", "f1", F.col("support").cast("bigint"))
    )


def regression_report(pred: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """n_test, R-squared (null when the test scores are constant) and mean absolute error."""
    # Summed deviations from the mean, without a pass of their own for it; rounding must not make those of equal scores differ from 0.
    sst = F.when(F.min(actual) != F.max(actual), F.var_pop(actual) * F.count(actual))
    sse = F.sum(F.pow(F.col(actual) - F.col(prediction), 2))
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        (1 - F.try_divide(sse, sst)).alias("r2"),
        F.avg(F.abs(F.col(actual) - F.col(prediction))).alias("mae"),
    )


def stand_in_stock_predictions(survey: DataFrame) -> DataFrame:
    """A rule prediction on the test units: Well stocked with 3 or more brands, else Partially stocked.

    A unit's brand count is the smallest among its rows that carry its class (its smallest
    stock condition), so repeated serial numbers with differing rows give one answer.
    """
    units = (
        with_assortment(survey).where(F.col("stock_condition").isNotNull()).groupBy("sn")
        .agg(F.min(F.struct("stock_condition", "num_brands_present")).alias("u"))
        .select("sn", F.col("u.stock_condition").alias("label"), F.col("u.num_brands_present").alias("num_brands_present"))
    )
    split = stratified_split(units.select("sn", "label"), "sn", "label")
    test = split.where(F.col("split") == "test").join(units.select("sn", "num_brands_present"), "sn")
    return test.select(
        "sn", "label",
        F.when(F.col("num_brands_present") >= 3, "Well stocked").otherwise("Partially stocked").alias("prediction"),
    )


def footfall_units(survey: DataFrame) -> DataFrame:
    """One row per sn with its smallest footfall score, where a missing score comes first, and that row's features.

    The score is an aggregate of its own, so the features are not shuffled where only scores are read.
    """
    df = with_features(survey)
    cols = [*NUMERIC_BASE, "type_of_outlet", *FLAG_COLUMNS, *DERIVED, "stock_condition"]
    first = df.groupBy("sn").agg(F.min(F.struct("footfall_score")).alias("s"), F.min(F.struct("footfall_score", *cols)).alias("u"))
    return first.select("sn", "s.footfall_score", *[f"u.{c}" for c in cols])


def plain_split(units: DataFrame, id_col: str = "sn", seed: int = 42, test_share: float = 0.25) -> DataFrame:
    """The reproducible plain cut: one class for all units."""
    return stratified_split(units.select(id_col).withColumn("_all", F.lit(0)), id_col, "_all", seed, test_share).drop("_all")


def stand_in_regression(survey: DataFrame) -> DataFrame:
    """Test units with their footfall score and the training mean as the prediction."""
    units = footfall_units(survey)
    split = plain_split(units)
    scored = units.select("sn", F.col("footfall_score").alias("actual")).join(split, "sn")
    mean = scored.where(F.col("split") == "train").agg(F.avg("actual").alias("m")).first()["m"]
    return scored.where(F.col("split") == "test").select("sn", "actual", F.lit(mean).cast("double").alias("prediction"))

