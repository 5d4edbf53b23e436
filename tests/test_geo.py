"""Grid kNN equals all-pairs search; geographic jobs agree with their SQL statements."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.functions.geo import haversine_km
from shelfscope.operators import geo
from shelfscope.operators import knn as grid
from shelfscope.operators.knn import HAVERSINE, PLANAR, _distance, knn
from shelfscope.plans import geo as G

PAIRS = [
    (G.nearest_outlets, G.NEAREST_OUTLETS_SQL),
    (G.outlet_coverage, G.OUTLET_COVERAGE_SQL),
    (G.outlet_density, G.OUTLET_DENSITY_SQL),
    (G.geocode_signups, G.GEOCODE_SIGNUPS_SQL),
    (G.competitor_neighbours, G.COMPETITOR_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def all_pairs_knn(probes, candidates, k, metric, exclude_self=False):
    """Exact answer by comparing every pair; small inputs only."""
    pairs = probes.dropna().crossJoin(candidates.dropna())
    if exclude_self:
        pairs = pairs.where(F.col("cid") != F.col("pid"))
    pairs = pairs.withColumn("distance", _distance(metric, F.col("px"), F.col("py"), F.col("cx"), F.col("cy")))
    w = Window.partitionBy("pid").orderBy("distance", "cid")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "pid", F.col("rank").cast("int").alias("rank"), "cid", "distance"
    )


def _rows(df):
    return sorted((r.pid, r.rank, r.cid, round(r.distance, 9)) for r in df.collect())


def _points(spark, n, seed, hot_share=0.3, spread=1.0, null_every=17, id_col="cid", x="cx", y="cy"):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % null_every == 0:
            rows.append((i, None, rnd.uniform(-spread, spread)))
        elif rnd.random() < hot_share:
            rows.append((i, 0.25, -0.5))  # one point holding a large share of rows
        else:
            rows.append((i, rnd.uniform(-spread, spread) * 3, rnd.uniform(-spread, spread)))
    return spark.createDataFrame(rows, f"{id_col} long, {x} double, {y} double")


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_grid_knn_equals_all_pairs(spark, metric):
    cands = _points(spark, 300, 1)
    probes = _points(spark, 120, 2, id_col="pid", x="px", y="py")
    got = knn(probes, cands, 5, metric=metric)
    want = all_pairs_knn(probes, cands, 5, metric)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_search_in_tiles_is_exact_at_their_edges(spark, metric, monkeypatch):
    """Tiles of about 40 points, dense and sparse, up to the poles and across 180 degrees."""
    monkeypatch.setattr(grid, "TILE_POINTS", 40)
    rnd = random.Random(5)
    places = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(250)] + [(rnd.gauss(6, 0.1), rnd.gauss(179.95, 0.1)) for _ in range(250)]
    cands = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "cid long, cx double, cy double")
    probes = cands.select(F.col("cid").alias("pid"), F.col("cx").alias("px"), F.col("cy").alias("py"))
    got = knn(probes, cands, 3, metric=metric, exclude_self=True)
    assert _rows(got) == _rows(all_pairs_knn(probes, cands, 3, metric, exclude_self=True))


def test_later_rounds_read_the_pending_probes_from_a_table(spark, monkeypatch):
    """Probes ever farther out, some repeated or without coordinates, need several rounds; none repeats the joins of earlier ones."""
    plans, meet = [], grid._meet
    monkeypatch.setattr(grid, "TILE_POINTS", 40)
    monkeypatch.setattr(grid, "_meet", lambda pending, *a: plans.append(pending._jdf.queryExecution().optimizedPlan().toString()) or meet(pending, *a))
    cands = _points(spark, 300, 7)
    far = [(i, 4.0**i, 0.0) for i in range(8)]
    probes = spark.createDataFrame([*far, *far[:2], (8, None, 0.0), (None, 2.0, 2.0)], "pid long, px double, py double")
    got = knn(probes, cands, 3, metric=PLANAR).collect()
    assert len(plans) > 2 and not any("Join" in p for p in plans)
    assert len(got) == 3 * 11
    one_each = probes.where("pid IS NOT NULL").distinct()
    assert sorted({(r.pid, r.rank, r.cid, round(r.distance, 9)) for r in got if r.pid is not None}) == _rows(all_pairs_knn(one_each, cands, 3, PLANAR))


def test_grid_knn_self_join_excludes_self(spark):
    pts = _points(spark, 250, 3)
    probes = pts.select(F.col("cid").alias("pid"), F.col("cx").alias("px"), F.col("cy").alias("py"))
    got = knn(probes, pts, 4, metric=PLANAR, exclude_self=True)
    want = all_pairs_knn(probes, pts, 4, PLANAR, exclude_self=True)
    assert _rows(got) == _rows(want)


def test_knn_far_probe_and_few_candidates(spark):
    # A probe on the other side of the globe, near a pole, and fewer candidates than k.
    cands = spark.createDataFrame([(1, 6.5, 3.3), (2, 6.6, 3.4), (3, -89.9, 170.0)], "cid long, cx double, cy double")
    probes = spark.createDataFrame([(10, 6.5, 3.31), (11, -6.5, -176.7), (12, 89.99, 0.0)], "pid long, px double, py double")
    got = knn(probes, cands, 5, metric=HAVERSINE)
    want = all_pairs_knn(probes, cands, 5, HAVERSINE)
    assert _rows(got) == _rows(want)
    assert got.where("pid = 11").count() == 3


def test_haversine_examples(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (6.6184, 3.3214, 6.5865, 3.2981)], "a double, b double, c double, d double")
    got = [round(r[0], 4) for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [111.1949, 4.3824]


def test_coverage_boundary_is_inclusive(spark):
    # An outlet placed so that the distance is just under, and one just over, 2 km.
    users = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 10.0)], "user_id long, home_latitude double, home_longitude double")
    deg = 2.0 / 111.19492664455873
    outlets = spark.createDataFrame([(7, deg * 0.999999, 0.0), (8, 10.0 + deg * 1.000001, 10.0)],
                                    "outlet_id long, latitude double, longitude double")
    got = {r.user_id: r.within_2km for r in geo.outlet_coverage(users, outlets).collect()}
    assert got == {1: True, 2: False}


def test_coverage_without_outlets(spark):
    users = spark.createDataFrame([(1, 0.0, 0.0)], "user_id long, home_latitude double, home_longitude double")
    outlets = spark.createDataFrame([(7, None, None)], "outlet_id long, latitude double, longitude double")
    row = geo.outlet_coverage(users, outlets).collect()[0]
    assert row.outlet_id is None and row.within_2km is False


def test_approx_nearest_within_stated_error(spark, root):
    approx = {(r.user_id, r.rank): r.distance_km for r in G.approx_nearest_outlets(spark, root).collect()}
    exact = {(r.user_id, r.rank): r.distance_km for r in G.nearest_outlets(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, d in approx.items():
        assert d <= 1.05 * exact[key] + 0.01
    users = {u for u, _ in exact}
    same_first = sum(1 for u in users if abs(approx[(u, 1)] - exact[(u, 1)]) < 1e-9)
    assert same_first >= 0.95 * len(users)


def test_distance_to_nowhere_is_null(spark):
    assert spark.range(1).select(haversine_km(F.lit(6.5), F.lit(3.3), F.lit(None).cast("double"), F.lit(3.3))).first()[0] is None
