"""Supply jobs agree with all-pairs SQL; counts within a radius near the poles and the date line."""

from __future__ import annotations

import random
import re

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shelfscope.functions.geo import haversine_km
from shelfscope.operators import supply
from shelfscope.operators.knn import count_within
from shelfscope.plans import supply as S

PAIRS = [
    (S.competitor_gaps, S.COMPETITOR_GAPS_SQL),
    (S.unmet_demand, S.UNMET_DEMAND_SQL),
    (S.nearest_favourite, S.NEAREST_FAVOURITE_SQL),
    (lambda spark, root: S.owner_dashboard_batch(spark, root).drop("predicted_stock"), S.OWNER_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=["competitor_gaps", "unmet_demand", "nearest_favourite", "owner_dashboard_batch"])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("latitude,longitude,radius", [(6.5, 3.3, 2.0), (0.0, 180.0, 300.0), (89.5, 0.0, 80.0), (-90.0, 10.0, 500.0)])
def test_counts_equal_all_pairs(spark, latitude, longitude, radius):
    rnd = random.Random(5)
    spread = radius / 60

    def point():
        lat = max(-90.0, min(90.0, latitude + rnd.uniform(-spread, spread)))
        return lat, (longitude + rnd.uniform(-spread, spread) + 180.0) % 360.0 - 180.0

    shared = point()
    cands = spark.createDataFrame([(*(shared if i % 3 else point()), i % 2) for i in range(400)], "cx double, cy double, kind int")
    probes = spark.createDataFrame([point() for _ in range(40)] + [shared, (None, 1.0)], "px double, py double")
    got = count_within(probes, cands, radius, per=["kind"])
    near = haversine_km(F.col("px"), F.col("py"), F.col("cx"), F.col("cy")) <= radius
    want = probes.dropna().distinct().crossJoin(cands).where(near).groupBy("px", "py", "kind").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rivals_by_hand(spark):
    # Made-up outlets: 1 and 2 share an owner and a point, 3 has no owner, 4 is 11 km away.
    outlets = spark.createDataFrame(
        [(1, 7, 0.0, 0.0), (2, 7, 0.0, 0.0), (3, None, 0.01, 0.0), (4, 8, 0.1, 0.0), (5, 9, None, 0.0)],
        "outlet_id long, owner_id long, latitude double, longitude double",
    )
    brands = spark.createDataFrame([(1, "Pepsi"), (2, "Teem")], "brand_id long, name string").withColumn("category", F.lit("cola"))
    links = spark.createDataFrame([(1, 1), (3, 1), (3, 1), (3, 2), (3, 6), (4, 2)], "outlet_id long, brand_id long")
    gaps = {tuple(r) for r in supply.competitor_gaps(outlets, links, brands).collect()}
    assert gaps == {(7, 1, 2, "Teem", 1), (7, 2, 1, "Pepsi", 1), (7, 2, 2, "Teem", 1)}


def test_many_probe_cells_are_not_broadcast(spark):
    # The planner takes these few numbers for a small table, whatever they grow to.
    probes = spark.range(2000).select((F.col("id") / 1e4).alias("px"), (F.col("id") / 1e4).alias("py"), F.lit(1).alias("owner_id"))
    cands = probes.select(F.col("px").alias("cx"), F.col("py").alias("cy"), "owner_id")
    for match in ([], ["owner_id"]):
        plan = count_within(probes, cands, 2.0, match=match, max_broadcast_rows=100)._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if re.search(r"BroadcastHashJoin \[kx#\d+L, ky", line)]
        assert not joins, joins
