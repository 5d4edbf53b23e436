"""Dashboard jobs over the ``outlet_survey`` table of a Parquet folder.

Each job takes ``(spark, root)`` plus the dashboard filters (outlet types, stock conditions;
empty means all) and returns a DataFrame. The ``*_SQL`` constants state the same results as
plain SQL over views named after the tables (DuckDB dialect, default filters); the tests run
them side by side with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.constants import BRAND_COLUMNS, DISPLAY_COLUMNS, LEADER_ALIASES, PACKAGE_COLUMNS, SURVEY_TAXONOMY
from shelfscope.operators import features, market
from shelfscope.sources.tables import read_table


def _filtered(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    return features.filter_outlets(read_table(spark, root, "outlet_survey"), outlet_types, stock_conditions)


def _summary(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    return market.dashboard_summary(_filtered(spark, root, outlet_types, stock_conditions))


def _pairs(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    return market.dashboard_pairs(_filtered(spark, root, outlet_types, stock_conditions))


def overview_kpis(spark: SparkSession, root: str, outlet_types: Sequence[str] = (), stock_conditions: Sequence[str] = ()) -> DataFrame:
    """Headline figures: outlets, mean brands, mean package types and multi-brand outlets."""
    return market.overview_kpis(_summary(spark, root, outlet_types, stock_conditions))


def stock_condition_distribution(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets per stock condition with their share of all filtered outlets."""
    return market.stock_condition_distribution(_summary(spark, root, outlet_types, stock_conditions))


def shelf_leader_distribution(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets per stored shelf-leader label with their share of all filtered outlets."""
    return market.shelf_leader_distribution(_summary(spark, root, outlet_types, stock_conditions))


def brand_presence(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets stocking each of the fifteen survey brands, with share and rank."""
    return market.brand_presence(_summary(spark, root, outlet_types, stock_conditions))


def top_brands(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """The three most present brands with display names."""
    return market.top_brands(_summary(spark, root, outlet_types, stock_conditions))


def outlet_type_stock_crosstab(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Zero-filled outlet type x stock condition counts."""
    return market.outlet_type_stock_crosstab(_summary(spark, root, outlet_types, stock_conditions))


def multi_brand_by_outlet_type(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Multi-brand and single-brand outlets per outlet type."""
    return market.multi_brand_by_outlet_type(_summary(spark, root, outlet_types, stock_conditions))


def variety_distribution(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets per brand variety (Single, Double, Multiple) with shares."""
    return market.variety_distribution(_summary(spark, root, outlet_types, stock_conditions))


def package_distribution(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets per package type, as a share of outlets and of all package ticks."""
    return market.package_distribution(_summary(spark, root, outlet_types, stock_conditions))


def package_by_outlet_type(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Package flag sums per outlet type."""
    return market.package_by_outlet_type(_summary(spark, root, outlet_types, stock_conditions))


def package_by_top_brands(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Package types at the outlets stocking each of the five most present brands."""
    return market.package_by_top_brands(
        _summary(spark, root, outlet_types, stock_conditions), _pairs(spark, root, outlet_types, stock_conditions)
    )


def package_by_dominant_brand(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Package types where one of the three most frequent aliased labels leads and its brand is stocked."""
    return market.package_by_dominant_brand(
        _summary(spark, root, outlet_types, stock_conditions), _pairs(spark, root, outlet_types, stock_conditions)
    )


def packages_by_variety(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Mean package types per brand variety, always three rows."""
    return market.packages_by_variety(_summary(spark, root, outlet_types, stock_conditions))


def brand_cooccurrence(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Outlets stocking both brands, for every ordered brand pair."""
    return market.brand_cooccurrence(_pairs(spark, root, outlet_types, stock_conditions))


def presence_vs_dominance(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Presence against shelf dominance (aliases merged) for the five most present brands."""
    return market.presence_vs_dominance(_summary(spark, root, outlet_types, stock_conditions))


def display_by_outlet_type(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Display method sums per outlet type with shares of the type's display ticks."""
    return market.display_by_outlet_type(_summary(spark, root, outlet_types, stock_conditions))


def brand_scorecard(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Per brand: presence, dominance and most frequent co-stocked partner."""
    return market.brand_scorecard(
        _summary(spark, root, outlet_types, stock_conditions), _pairs(spark, root, outlet_types, stock_conditions)
    )


def outlet_type_profile(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Per outlet type: outlets, multi-brand outlets, package and display counts, mean brands."""
    return market.outlet_type_profile(_summary(spark, root, outlet_types, stock_conditions))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct outlet types and stock conditions offered as dashboard filters."""
    return market.filter_options(_summary(spark, root))


def top_combinations(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """The ten most frequent product-combination strings."""
    survey = features.filter_outlets(read_table(spark, root, "outlet_survey"), outlet_types, stock_conditions)
    return market.top_combinations(survey)


def category_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Survey brands ranked within each drink category, the fallback suggestion list."""
    return market.category_suggestions(_summary(spark, root))


def survey_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-outlet assortment counts, variety, shelf leader and footfall score."""
    return features.survey_feature_table(read_table(spark, root, "outlet_survey"))


def canonical_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shelf-leader labels mapped to brand columns, with outlet counts."""
    return features.canonical_leaders(read_table(spark, root, "outlet_survey"))


def market_dashboard(spark: SparkSession, root: str, outlet_types=(), stock_conditions=()) -> DataFrame:
    """Every dashboard figure in one job, as (figure, key_a, key_b, measure, value) facts."""
    from shelfscope.session import cut_lineage

    survey = read_table(spark, root, "outlet_survey")
    return market.dashboard_facts(survey, outlet_types, stock_conditions, materialize=cut_lineage)


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), with default filters.

_NB = " + ".join(BRAND_COLUMNS)
_NP = " + ".join(PACKAGE_COLUMNS)
_ND = " + ".join(DISPLAY_COLUMNS)
_TITLE = "array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), lambda r: upper(r[1]) || lower(r[2:])), '')"
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_LABEL = "coalesce(" + _TITLE.format(x=_STRIP.format(x="higher_presence_product")) + ", 'Unknown')"
_ALIAS_CASE = "CASE {x} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LEADER_ALIASES.items()) + " END"


def _r1(x: str) -> str:
    return f"round_even(({x}) * 10, 0) / 10"


OVERVIEW_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS n_outlets,
       {_r1(f"sum({_NB})::DOUBLE / nullif(count(*), 0)")} AS mean_brands,
       {_r1(f"sum({_NP})::DOUBLE / nullif(count(*), 0)")} AS mean_package_types,
       count(*) FILTER (WHERE {_NB} > 1)::BIGINT AS n_multi_brand
FROM outlet_survey
"""

_DISTRIBUTION_SQL = """
WITH t AS (SELECT count(*) AS total FROM outlet_survey),
g AS (SELECT {col} AS value, count(*) AS n FROM outlet_survey WHERE {col} IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, value))::INT AS rank, value, n::BIGINT AS n,
       round_even(100e0 * n / total * 10, 0) / 10 AS pct
FROM g, t
"""
STOCK_CONDITION_DISTRIBUTION_SQL = _DISTRIBUTION_SQL.format(col="stock_condition")
SHELF_LEADER_DISTRIBUTION_SQL = _DISTRIBUTION_SQL.format(col="higher_presence_product")

_BRAND_SUMS = ", ".join(f"coalesce(sum({b}), 0)::BIGINT AS {b}" for b in BRAND_COLUMNS)
_BRAND_LIST = ", ".join(BRAND_COLUMNS)

BRAND_PRESENCE_SQL = f"""
WITH s AS (SELECT count(*) AS total, {_BRAND_SUMS} FROM outlet_survey),
u AS (UNPIVOT s ON {_BRAND_LIST} INTO NAME brand VALUE n)
SELECT brand, (row_number() OVER (ORDER BY n DESC, brand))::INT AS rank, n::BIGINT AS n,
       round_even(100e0 * n / nullif(total, 0) * 10, 0) / 10 AS pct
FROM u
"""

TOP_BRANDS_SQL = f"""
SELECT rank, replace(brand, '_', ' ') AS brand, n, pct FROM ({BRAND_PRESENCE_SQL}) WHERE rank <= 3
"""

OUTLET_TYPE_STOCK_CROSSTAB_SQL = """
WITH k AS (SELECT type_of_outlet, stock_condition FROM outlet_survey
           WHERE type_of_outlet IS NOT NULL AND stock_condition IS NOT NULL),
t AS (SELECT DISTINCT type_of_outlet FROM k), s AS (SELECT DISTINCT stock_condition FROM k),
c AS (SELECT type_of_outlet, stock_condition, count(*) AS n FROM k GROUP BY 1, 2),
tt AS (SELECT type_of_outlet, count(*) AS type_total FROM k GROUP BY 1),
tr AS (SELECT type_of_outlet, type_total,
              (row_number() OVER (ORDER BY type_total DESC, type_of_outlet))::INT AS type_rank FROM tt)
SELECT t.type_of_outlet AS outlet_type, s.stock_condition, coalesce(c.n, 0)::BIGINT AS n,
       tr.type_total::BIGINT AS type_total, tr.type_rank
FROM t CROSS JOIN s
LEFT JOIN c ON c.type_of_outlet = t.type_of_outlet AND c.stock_condition = s.stock_condition
JOIN tr ON tr.type_of_outlet = t.type_of_outlet
"""

MULTI_BRAND_BY_OUTLET_TYPE_SQL = f"""
SELECT type_of_outlet AS outlet_type,
       count(*) FILTER (WHERE {_NB} > 1)::BIGINT AS multiple_brands,
       count(*) FILTER (WHERE {_NB} <= 1)::BIGINT AS single_brand
FROM outlet_survey WHERE type_of_outlet IS NOT NULL GROUP BY 1
"""

VARIETY_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT CASE WHEN {_NB} <= 1 THEN 'Single' WHEN {_NB} = 2 THEN 'Double' ELSE 'Multiple' END AS variety
           FROM outlet_survey)
SELECT variety, count(*)::BIGINT AS n,
       round_even(100e0 * count(*) / (SELECT count(*) FROM outlet_survey) * 10, 0) / 10 AS pct
FROM v GROUP BY 1
"""

_PKG_SUMS = ", ".join(f"coalesce(sum({p}), 0)::BIGINT AS {p}" for p in PACKAGE_COLUMNS)

PACKAGE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT count(*) AS total, {_PKG_SUMS} FROM outlet_survey),
u AS (UNPIVOT s ON {", ".join(PACKAGE_COLUMNS)} INTO NAME package VALUE n)
SELECT package, n::BIGINT AS n,
       round_even(100e0 * n / nullif(total, 0) * 10, 0) / 10 AS pct_of_outlets,
       round_even(100e0 * n / nullif(sum(n) OVER (), 0) * 10, 0) / 10 AS pct_of_flags
FROM u
"""

PACKAGE_BY_OUTLET_TYPE_SQL = f"""
WITH s AS (SELECT type_of_outlet AS outlet_type, {_PKG_SUMS} FROM outlet_survey
           WHERE type_of_outlet IS NOT NULL GROUP BY 1)
SELECT outlet_type, package, n::BIGINT AS n
FROM (UNPIVOT s ON {", ".join(PACKAGE_COLUMNS)} INTO NAME package VALUE n)
"""

_DISP_SUMS = ", ".join(f"coalesce(sum({d}), 0)::BIGINT AS {d}" for d in DISPLAY_COLUMNS)

DISPLAY_BY_OUTLET_TYPE_SQL = f"""
WITH s AS (SELECT type_of_outlet AS outlet_type, {_DISP_SUMS} FROM outlet_survey
           WHERE type_of_outlet IS NOT NULL GROUP BY 1),
u AS (UNPIVOT s ON {", ".join(DISPLAY_COLUMNS)} INTO NAME display VALUE n)
SELECT outlet_type, display, n::BIGINT AS n,
       round_even(100e0 * n / nullif(sum(n) OVER (PARTITION BY outlet_type), 0) * 10, 0) / 10 AS pct
FROM u
"""

_BP_SUMS = ", ".join(
    f"coalesce(sum({b} * {p}), 0)::BIGINT AS \"{b}|{p}\"" for b in BRAND_COLUMNS for p in PACKAGE_COLUMNS
)
_BP_LIST = ", ".join(f'"{b}|{p}"' for b in BRAND_COLUMNS for p in PACKAGE_COLUMNS)

PACKAGE_BY_TOP_BRANDS_SQL = f"""
WITH top AS (SELECT brand, rank FROM ({BRAND_PRESENCE_SQL}) WHERE rank <= 5),
s AS (SELECT {_BP_SUMS} FROM outlet_survey),
u AS (UNPIVOT s ON {_BP_LIST} INTO NAME pair VALUE n)
SELECT split_part(pair, '|', 1) AS brand, top.rank, split_part(pair, '|', 2) AS package, n::BIGINT AS n
FROM u JOIN top ON top.brand = split_part(pair, '|', 1)
"""

_BRAND_OF_LABEL = "CASE brand_column " + " ".join(f"WHEN '{b}' THEN {b}" for b in BRAND_COLUMNS) + " END"

PACKAGE_BY_DOMINANT_BRAND_SQL = f"""
WITH l AS (SELECT *, {_LABEL} AS label FROM outlet_survey),
a AS (SELECT *, {_ALIAS_CASE.format(x="label")} AS brand_column FROM l),
c AS (SELECT label, count(*) AS n_label,
             {", ".join(f"coalesce(sum(({_BRAND_OF_LABEL}) * {p}), 0) AS {p}" for p in PACKAGE_COLUMNS)}
      FROM a WHERE brand_column IS NOT NULL GROUP BY 1),
top AS (SELECT *, (row_number() OVER (ORDER BY n_label DESC, label))::INT AS rank FROM c),
u AS (UNPIVOT (SELECT label, rank, {", ".join(PACKAGE_COLUMNS)} FROM top WHERE rank <= 3)
      ON {", ".join(PACKAGE_COLUMNS)} INTO NAME package VALUE n)
SELECT label, rank, package, n::BIGINT AS n,
       round_even(100e0 * n / nullif(sum(n) OVER (PARTITION BY label), 0) * 10, 0) / 10 AS pct
FROM u
"""

PACKAGES_BY_VARIETY_SQL = f"""
WITH v AS (SELECT CASE WHEN {_NB} <= 1 THEN 'Single' WHEN {_NB} = 2 THEN 'Double' ELSE 'Multiple' END AS variety,
                  {_NP} AS np FROM outlet_survey),
f AS (SELECT * FROM (VALUES (1, 'Single'), (2, 'Double'), (3, 'Multiple')) t(position, variety))
SELECT f.position::INT AS position, f.variety, avg(v.np)::DOUBLE AS mean_package_types
FROM f LEFT JOIN v ON v.variety = f.variety GROUP BY 1, 2
"""

BRAND_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS brand_a, '{b}' AS brand_b, "
    + ("(0 * count(*))::BIGINT" if a == b else f"coalesce(sum({a} * {b}), 0)::BIGINT")
    + " AS n FROM outlet_survey"
    for a in BRAND_COLUMNS
    for b in BRAND_COLUMNS
)

_DOMINANCE = f"""
SELECT brand_column AS brand, count(*) AS dominance
FROM (SELECT {_ALIAS_CASE.format(x=_LABEL)} AS brand_column FROM outlet_survey)
WHERE brand_column IS NOT NULL GROUP BY 1
"""

PRESENCE_VS_DOMINANCE_SQL = f"""
WITH p AS ({BRAND_PRESENCE_SQL}), d AS ({_DOMINANCE})
SELECT p.brand, p.rank, p.n AS presence, coalesce(d.dominance, 0)::BIGINT AS dominance,
       round_even(100e0 * coalesce(d.dominance, 0) / nullif(p.n, 0) * 10, 0) / 10 AS ratio
FROM p LEFT JOIN d ON d.brand = p.brand WHERE p.rank <= 5
"""

BRAND_SCORECARD_SQL = f"""
WITH p AS ({BRAND_PRESENCE_SQL}), d AS ({_DOMINANCE}),
co AS ({BRAND_COOCCURRENCE_SQL}),
best AS (SELECT brand_a, arg_min(brand_b, (-n, brand_b)) AS partner, max(n) AS partner_n
         FROM co WHERE brand_a <> brand_b GROUP BY 1)
SELECT p.brand, p.n AS presence, p.pct, coalesce(d.dominance, 0)::BIGINT AS dominance,
       round_even(100e0 * coalesce(d.dominance, 0) / nullif(p.n, 0) * 10, 0) / 10 AS ratio,
       best.partner, best.partner_n::BIGINT AS partner_n
FROM p LEFT JOIN d ON d.brand = p.brand LEFT JOIN best ON best.brand_a = p.brand
"""

OUTLET_TYPE_PROFILE_SQL = f"""
SELECT type_of_outlet AS outlet_type, count(*)::BIGINT AS n_outlets,
       count(*) FILTER (WHERE {_NB} > 1)::BIGINT AS multiple_brands,
       sum(pet_bottle_50cl_1l)::BIGINT AS pet, sum(glass_bottle_35cl_60cl)::BIGINT AS glass, sum(can_33cl)::BIGINT AS can,
       sum(on_shelf_carton)::BIGINT AS shelf, sum(in_refrigerator_cooler)::BIGINT AS cooler,
       sum(on_display_stand)::BIGINT AS stand,
       {_r1(f"sum({_NB})::DOUBLE / count(*)")} AS mean_brands
FROM outlet_survey WHERE type_of_outlet IS NOT NULL GROUP BY 1
"""

FILTER_OPTIONS_SQL = """
WITH v AS (SELECT DISTINCT 'type_of_outlet' AS "column", type_of_outlet AS value FROM outlet_survey
           WHERE type_of_outlet IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'stock_condition', stock_condition FROM outlet_survey WHERE stock_condition IS NOT NULL)
SELECT "column", (row_number() OVER (PARTITION BY "column" ORDER BY value))::INT AS position, value FROM v
"""

TOP_COMBINATIONS_SQL = """
WITH c AS (SELECT type_of_product_combined AS combination, count(*) AS n FROM outlet_survey
           WHERE type_of_product_combined IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT (row_number() OVER (ORDER BY n DESC, combination))::INT AS rank, combination, n::BIGINT AS n FROM c)
WHERE rank <= 10
"""

_TAXONOMY_VALUES = ", ".join(
    f"('{cat}', {pos}, '{b}')" for cat, members in SURVEY_TAXONOMY for pos, b in enumerate(members)
)

CATEGORY_SUGGESTIONS_SQL = f"""
WITH s AS (SELECT {_BRAND_SUMS} FROM outlet_survey),
u AS (UNPIVOT s ON {_BRAND_LIST} INTO NAME brand VALUE n),
t AS (SELECT * FROM (VALUES {_TAXONOMY_VALUES}) x(category, position, brand))
SELECT t.category, (row_number() OVER (PARTITION BY t.category ORDER BY u.n DESC, t.position))::INT AS rank,
       t.brand, u.n::BIGINT AS n
FROM t JOIN u ON u.brand = t.brand
"""

_STOCK_SCORE = (
    "CASE stock_condition WHEN 'Well stocked' THEN 3e0 WHEN 'Partially stocked' THEN 2e0 "
    "WHEN 'Almost empty' THEN 1e0 WHEN 'Out of stock' THEN 0e0 WHEN 'Not Applicable' THEN 1e0 ELSE 1e0 END"
)

SURVEY_FEATURE_TABLE_SQL = f"""
SELECT sn, ({_NB})::INT AS num_brands_present, ({_NP})::INT AS num_package_types,
       ({_ND})::INT AS num_display_methods, (({_NB}) > 1)::INT AS is_multiple_brands,
       CASE WHEN {_NB} <= 1 THEN 'Single' WHEN {_NB} = 2 THEN 'Double' ELSE 'Multiple' END AS brand_variety,
       (CASE WHEN {_NB} <= 1 THEN 0 WHEN {_NB} = 2 THEN 1 ELSE 2 END)::INT AS brand_variety_code,
       {_LABEL} AS dominant_brand,
       {_STOCK_SCORE} AS stock_score,
       ({_NB} + {_NP} + {_ND})::DOUBLE + {_STOCK_SCORE} AS footfall_score
FROM outlet_survey
"""

CANONICAL_LEADERS_SQL = f"""
SELECT label, {_ALIAS_CASE.format(x="label")} AS brand_column, count(*)::BIGINT AS n_outlets
FROM (SELECT {_LABEL} AS label FROM outlet_survey) GROUP BY 1
"""
