"""Dashboard jobs agree with their SQL statements, and the edge cases of the figures hold."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shelfscope.operators import market
from shelfscope.plans import dashboard as D

PAIRS = [
    (D.overview_kpis, D.OVERVIEW_KPIS_SQL),
    (D.stock_condition_distribution, D.STOCK_CONDITION_DISTRIBUTION_SQL),
    (D.shelf_leader_distribution, D.SHELF_LEADER_DISTRIBUTION_SQL),
    (D.brand_presence, D.BRAND_PRESENCE_SQL),
    (D.top_brands, D.TOP_BRANDS_SQL),
    (D.outlet_type_stock_crosstab, D.OUTLET_TYPE_STOCK_CROSSTAB_SQL),
    (D.multi_brand_by_outlet_type, D.MULTI_BRAND_BY_OUTLET_TYPE_SQL),
    (D.variety_distribution, D.VARIETY_DISTRIBUTION_SQL),
    (D.package_distribution, D.PACKAGE_DISTRIBUTION_SQL),
    (D.package_by_outlet_type, D.PACKAGE_BY_OUTLET_TYPE_SQL),
    (D.package_by_top_brands, D.PACKAGE_BY_TOP_BRANDS_SQL),
    (D.package_by_dominant_brand, D.PACKAGE_BY_DOMINANT_BRAND_SQL),
    (D.packages_by_variety, D.PACKAGES_BY_VARIETY_SQL),
    (D.brand_cooccurrence, D.BRAND_COOCCURRENCE_SQL),
    (D.presence_vs_dominance, D.PRESENCE_VS_DOMINANCE_SQL),
    (D.display_by_outlet_type, D.DISPLAY_BY_OUTLET_TYPE_SQL),
    (D.brand_scorecard, D.BRAND_SCORECARD_SQL),
    (D.outlet_type_profile, D.OUTLET_TYPE_PROFILE_SQL),
    (D.filter_options, D.FILTER_OPTIONS_SQL),
    (D.top_combinations, D.TOP_COMBINATIONS_SQL),
    (D.category_suggestions, D.CATEGORY_SUGGESTIONS_SQL),
    (D.survey_feature_table, D.SURVEY_FEATURE_TABLE_SQL),
    (D.canonical_leaders, D.CANONICAL_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def _survey(spark, rows):
    """Made-up survey rows: three brand flags and a shelf leader per row."""
    cols = ["coca_cola", "pepsi", "rc_cola"]
    base = {c: 0 for c in market.BRAND_COLUMNS + market.PACKAGE_COLUMNS + market.DISPLAY_COLUMNS}
    data = []
    for i, (flags, leader) in enumerate(rows):
        r = dict(base, sn=i, type_of_outlet="Shop", stock_condition="Well stocked", higher_presence_product=leader)
        r.update(dict(zip(cols, flags)))
        data.append(r)
    return spark.createDataFrame(data)


def test_cooccurrence_example(spark):
    # Outlets {A, B}, {A, B, C}, {A}: AB 2, AC 1, BC 1, mirrored, diagonal 0.
    df = _survey(spark, [((1, 1, 0), "All Equal"), ((1, 1, 1), "All Equal"), ((1, 0, 0), "All Equal")])
    co = market.brand_cooccurrence(market.dashboard_pairs(df))
    got = {(r.brand_a, r.brand_b): r.n for r in co.collect()}
    assert got[("coca_cola", "pepsi")] == 2 and got[("pepsi", "coca_cola")] == 2
    assert got[("coca_cola", "rc_cola")] == 1 and got[("pepsi", "rc_cola")] == 1
    assert got[("coca_cola", "coca_cola")] == 0
    assert len(got) == 225


def test_leader_aliases_split_and_merge(spark):
    # Leaders Coke and Coca-Cola: two rows in the per-label figure, one brand when merged.
    df = _survey(spark, [((1, 0, 0), "Coke"), ((1, 0, 0), "coca-cola"), ((1, 0, 0), "Coca-Cola")])
    s = market.dashboard_summary(df)
    labels = {r.label for r in market.package_by_dominant_brand(s, market.dashboard_pairs(df)).collect()}
    assert labels == {"Coke", "Coca-Cola"}
    dom = {r.brand: r.dominance for r in market.presence_vs_dominance(s).collect()}
    assert dom["coca_cola"] == 3


def test_empty_filter_gives_null_means(spark, root):
    kpi = D.overview_kpis(spark, root, outlet_types=["no such type"]).collect()[0]
    assert kpi.n_outlets == 0 and kpi.mean_brands is None and kpi.n_multi_brand == 0
    bp = D.brand_presence(spark, root, outlet_types=["no such type"]).collect()
    assert len(bp) == 15 and all(r.n == 0 and r.pct is None for r in bp)


def test_filters_apply(spark, root):
    only = D.stock_condition_distribution(spark, root, stock_conditions=["Well stocked"]).collect()
    assert [r.value for r in only] == ["Well stocked"] and only[0].pct == 100.0


def test_dashboard_facts_cover_every_figure(spark, root):
    facts = D.market_dashboard(spark, root)
    figures = {r.figure for r in facts.select("figure").distinct().collect()}
    assert {"overview_kpis", "brand_cooccurrence", "top_combinations", "filter_options"} <= figures
    n = facts.where((F.col("figure") == "overview_kpis") & (F.col("measure") == "n_outlets")).collect()[0].value
    assert n == D.overview_kpis(spark, root).collect()[0].n_outlets


def test_leaders_are_ranked_by_many_tasks(spark):
    # Made-up leaders: many share a count, and some outlets have none.
    rows = [(f"brand {i}", 1 + i % 7) for i in range(500)] + [(None, 40)]
    summary = spark.createDataFrame(rows, "leader string, n bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = market.shelf_leader_distribution(summary)
        got = [(r.rank, r.value, r.n) for r in ranked.orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    best = sorted(rows[:-1], key=lambda r: (-r[1], r[0]))
    assert got == [(i, *row) for i, row in enumerate(best, 1)]
    total = sum(n for _, n in rows)
    assert ranked.where("rank = 1").first().pct == pytest.approx(100 * 7 / total, abs=0.051)
