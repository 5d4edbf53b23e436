"""Model-preparation jobs over ``outlet_survey``, taking ``(spark, root)``, with DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.constants import BRAND_COLUMNS, DISPLAY_COLUMNS, FLAG_COLUMNS, PACKAGE_COLUMNS
from shelfscope.operators import prep
from shelfscope.sources.tables import read_table


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlet_survey")


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Stock-condition training rows: features and label, without ids or text answers."""
    return prep.training_frame(_survey(spark, root))


def one_hot_outlet_type(spark: SparkSession, root: str) -> DataFrame:
    """The survey outlet type one-hot encoded over its sorted categories."""
    return prep.one_hot_outlet_type(_survey(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Segmentation features centred and divided by their population deviation."""
    return prep.standardize_features(_survey(spark, root))


def encode_stock_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stock-condition labels numbered 0..K-1 in sorted order."""
    return prep.encode_labels(_survey(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 75/25 split per stock condition, with three training folds."""
    return prep.stock_split(_survey(spark, root))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights balancing the stock-condition classes on the training split."""
    return prep.balanced_weights(prep.stock_split(_survey(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and summary metrics of a rule-based stock prediction on the test split."""
    return prep.classification_report(prep.stand_in_stock_predictions(_survey(spark, root)))


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """R-squared and MAE of the training-mean footfall prediction on the plain test split."""
    return prep.regression_report(prep.stand_in_regression(_survey(spark, root)))


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_NB = " + ".join(BRAND_COLUMNS)
_NP = " + ".join(PACKAGE_COLUMNS)
_ND = " + ".join(DISPLAY_COLUMNS)
_DERIVED = f"""({_NB})::INT AS num_brands_present, ({_NP})::INT AS num_package_types, ({_ND})::INT AS num_display_methods,
       (({_NB}) > 1)::INT AS is_multiple_brands,
       (CASE WHEN {_NB} <= 1 THEN 0 WHEN {_NB} = 2 THEN 1 ELSE 2 END)::INT AS brand_variety_code"""

TRAINING_FRAME_SQL = f"""
SELECT latitude, longitude, type_of_outlet, {", ".join(FLAG_COLUMNS)}, {_DERIVED}, stock_condition AS label
FROM outlet_survey WHERE stock_condition IS NOT NULL
"""

ONE_HOT_OUTLET_TYPE_SQL = """
WITH c AS (SELECT list_sort(list(DISTINCT type_of_outlet) FILTER (WHERE type_of_outlet IS NOT NULL)) AS cats,
                  bool_or(type_of_outlet IS NULL) AS has_null FROM outlet_survey)
SELECT sn, type_of_outlet AS outlet_type,
       list_transform(cats, lambda x: coalesce((x = type_of_outlet)::INT, 0))
       || CASE WHEN has_null THEN [(type_of_outlet IS NULL)::INT] ELSE []::INT[] END AS encoded
FROM outlet_survey, c
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH p AS (SELECT sn, ({_NB})::DOUBLE AS b, ({_NP})::DOUBLE AS pk, ({_ND})::DOUBLE AS d, latitude AS la, longitude AS lo
           FROM outlet_survey WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT avg(b) AS mb, coalesce(nullif(stddev_pop(b), 0), 1) AS sb, avg(pk) AS mp, coalesce(nullif(stddev_pop(pk), 0), 1) AS sp,
             avg(d) AS md, coalesce(nullif(stddev_pop(d), 0), 1) AS sd, avg(la) AS ml, coalesce(nullif(stddev_pop(la), 0), 1) AS sl,
             avg(lo) AS mo, coalesce(nullif(stddev_pop(lo), 0), 1) AS so FROM p)
SELECT sn, (b - mb) / sb AS z_brands, (pk - mp) / sp AS z_packages, (d - md) / sd AS z_displays,
       (la - ml) / sl AS z_latitude, (lo - mo) / so AS z_longitude
FROM p, s
"""

ENCODE_STOCK_LABELS_SQL = """
SELECT stock_condition AS label, (row_number() OVER (ORDER BY stock_condition) - 1)::INT AS index, count(*)::BIGINT AS n
FROM outlet_survey WHERE stock_condition IS NOT NULL GROUP BY 1
"""

_SPLIT = """
u AS (SELECT sn, min(stock_condition) AS label FROM outlet_survey WHERE stock_condition IS NOT NULL GROUP BY sn),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || sn::VARCHAR), sn) - 1 AS pos,
             count(*) OVER (PARTITION BY label) AS n FROM u),
sp AS (SELECT sn, label, CASE WHEN pos < floor(n * 0.25 + 0.5) THEN 'test' ELSE 'train' END AS split,
              CASE WHEN pos >= floor(n * 0.25 + 0.5) THEN ((pos - floor(n * 0.25 + 0.5)) % 3)::INT END AS fold FROM r)
"""

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT} SELECT * FROM sp"

BALANCED_WEIGHTS_SQL = f"""
WITH {_SPLIT},
t AS (SELECT label, count(*) AS n_train FROM sp WHERE split = 'train' GROUP BY 1)
SELECT label, n_train::BIGINT AS n_train, (sum(n_train) OVER ())::DOUBLE / (count(*) OVER () * n_train) AS weight FROM t
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SPLIT},
nb AS (SELECT sn, arg_min(nb, (stock_condition, nb)) AS nb
       FROM (SELECT sn, stock_condition, ({_NB}) AS nb FROM outlet_survey WHERE stock_condition IS NOT NULL) GROUP BY sn),
pr AS (SELECT sp.label AS a, CASE WHEN nb.nb >= 3 THEN 'Well stocked' ELSE 'Partially stocked' END AS p
       FROM sp JOIN nb ON nb.sn = sp.sn WHERE sp.split = 'test'),
cls AS (SELECT a AS name FROM pr UNION SELECT p FROM pr),
per AS (SELECT name, (SELECT count(*) FROM pr WHERE a = name AND p = name) AS tp,
               (SELECT count(*) FROM pr WHERE p = name) AS np, (SELECT count(*) FROM pr WHERE a = name) AS support FROM cls),
m AS (SELECT name, coalesce(tp::DOUBLE / nullif(np, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(support, 0), 0) AS recall,
             support, tp FROM per),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) AS hits, count(*) AS k FROM m2)
SELECT name, precision, recall, f1, support::BIGINT AS support FROM m2
UNION ALL SELECT 'accuracy', hits::DOUBLE / n, hits::DOUBLE / n, hits::DOUBLE / n, n::BIGINT FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot)::BIGINT FROM m2
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM m2
"""

_FOOT = f"({_NB} + {_NP} + {_ND})::DOUBLE + CASE stock_condition WHEN 'Well stocked' THEN 3e0 WHEN 'Partially stocked' THEN 2e0 WHEN 'Almost empty' THEN 1e0 WHEN 'Out of stock' THEN 0e0 ELSE 1e0 END"

REGRESSION_REPORT_SQL = f"""
WITH u AS (SELECT sn, min({_FOOT}) AS y FROM outlet_survey GROUP BY sn),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || sn::VARCHAR), sn) - 1 AS pos, count(*) OVER () AS n FROM u),
s AS (SELECT *, pos < floor(n * 0.25 + 0.5) AS is_test FROM r),
m AS (SELECT avg(y) AS train_mean FROM s WHERE NOT is_test),
t AS (SELECT y, (SELECT train_mean FROM m) AS yhat FROM s WHERE is_test)
SELECT count(*)::BIGINT AS n_test,
       1 - sum(pow(y - yhat, 2)) / nullif(sum(pow(y - (SELECT avg(y) FROM t), 2)), 0) AS r2,
       avg(abs(y - yhat)) AS mae
FROM t
"""
